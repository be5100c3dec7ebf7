"""File sources and sinks: typed CSV scans with an encoding fallback, raw ingest, table and JSON sinks.

CSV text is read as strings bound to the header by name and then cast to
the declared types, so column order in the file does not matter and a
missing required column fails before any data is read. Comments may be
quoted and span lines; text keeps its case, spaces and accents.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from mercato.functions.columns import parsed_timestamp
from mercato.sources.tables import SCHEMAS, TABLE_NAMES

CSV_TIMESTAMP_WRITE = "yyyy-MM-dd HH:mm:ss.SSSSSS"
UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"


def _csv_reader(spark: SparkSession, encoding: str = UTF8):
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", encoding)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
    )


def csv_header(spark: SparkSession, path: str | list[str], encoding: str = UTF8) -> list[str]:
    """Column names of a headed CSV file or folder (raises FileNotFoundError if it does not exist)."""
    try:
        return _csv_reader(spark, encoding).csv(path).columns
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            raise FileNotFoundError(path) from e
        raise


def _typed(col: str, dtype: T.DataType):
    c = F.col(f"`{col}`")
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return parsed_timestamp(c, fraction=True).alias(col)
    if isinstance(dtype, T.StringType):
        return c.alias(col)
    return F.expr(f"try_cast(`{col}` AS {dtype.simpleString()})").alias(col)


def read_typed_csv(spark: SparkSession, path: str | list[str], schema: T.StructType, encoding: str = UTF8) -> DataFrame:
    """Read headed CSV files with the columns of ``schema`` bound by name and cast to their types.

    ``path`` names a file, a folder or several of them; each file is read by a task of its own and must have the same header.
    Raises FileNotFoundError for a missing path and ValueError for a missing column. Unparseable values become NULL.
    """
    header = csv_header(spark, path, encoding)
    missing = [f.name for f in schema.fields if f.name not in header]
    if missing:
        raise ValueError(f"{path} lacks required columns {missing}")
    text_schema = T.StructType([T.StructField(h, T.StringType(), True) for h in header])
    raw = _csv_reader(spark, encoding).schema(text_schema).csv(path)
    return raw.select(*[_typed(f.name, f.dataType) for f in schema.fields])


def file_encodings(spark: SparkSession, path: str) -> dict[str, str]:
    """Per file under ``path``: UTF-8 if every byte sequence is valid UTF-8, else Latin-1.

    The check runs on the executors over the raw bytes of every line; only
    one flag per file comes back.
    """
    lines = spark.read.text(path).select(F.input_file_name().alias("file"), F.is_valid_utf8("value").alias("ok"))
    flags = lines.groupBy("file").agg(F.bool_and("ok").alias("ok")).collect()
    # Spark reports names as URIs, but takes plain ones.
    return {unquote(r["file"]): (UTF8 if r["ok"] else LATIN1) for r in flags}


def read_csv_any_encoding(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed CSV read where each file is decoded as UTF-8 when valid, otherwise wholly as Latin-1.

    The files of one encoding are read together, so the plan does not grow with their number.
    """
    csv_header(spark, path)
    files = defaultdict(list)
    for file, encoding in sorted(file_encodings(spark, path).items()):
        files[encoding].append(file)
    parts = [read_typed_csv(spark, names, schema, encoding) for encoding, names in files.items()]
    return reduce(DataFrame.unionByName, parts) if parts else read_typed_csv(spark, path, schema)


def ingest_tables(spark: SparkSession, csv_paths: dict[str, str], out_dir: str) -> DataFrame:
    """Read every table's CSV (typed, encoding-checked), write it as Parquet, and report its size.

    Fails on a missing file or required column before writing anything.
    Returns one row per table: table, rows, columns, read back from the
    written Parquet.
    """
    missing = [n for n in TABLE_NAMES if n not in csv_paths]
    if missing:
        raise FileNotFoundError(f"no input for tables {missing}")
    frames = {n: read_csv_any_encoding(spark, csv_paths[n], SCHEMAS[n]) for n in TABLE_NAMES}
    for n, df in frames.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{n}.parquet")
    parts = []
    for n in TABLE_NAMES:
        written = spark.read.parquet(f"{out_dir}/{n}.parquet")
        parts.append(
            written.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(n).alias("table"), "rows", F.lit(len(written.columns)).alias("columns")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as Parquet or headed CSV, chosen by the path's extension; replaces earlier output.

    Any other extension raises ValueError before anything is written. CSV
    keeps leading and trailing spaces and writes timestamps with microseconds.
    """
    low = path.lower().rstrip("/")
    if low.endswith(".parquet"):
        df.write.mode("overwrite").parquet(path)
    elif low.endswith(".csv"):
        (
            df.write.mode("overwrite")
            .option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", CSV_TIMESTAMP_WRITE)
            .csv(path)
        )
    else:
        raise ValueError(f"unknown table format for {path!r}; use .parquet or .csv")
    return path


def read_written_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a table written by :func:`write_table` with its declared schema."""
    low = path.lower().rstrip("/")
    if low.endswith(".parquet"):
        return spark.read.schema(schema).parquet(path)
    if low.endswith(".csv"):
        return read_typed_csv(spark, path, schema)
    raise ValueError(f"unknown table format for {path!r}; use .parquet or .csv")


def save_metrics_json(bundle: DataFrame, path: str) -> str:
    """Write a one-row bundle of nested metric structs as JSON (NULL fields are kept)."""
    bundle.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return path


def load_metrics_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a metric bundle back with a declared schema."""
    return spark.read.schema(schema).json(path)
