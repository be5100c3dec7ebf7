"""The nine marketplace tables, their declared schemas and a lazy loader."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mercato.session import bucketed, output_dir

TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Declared schema of each table; every column listed is required.
SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", T.StringType()),
        ("customer_id", T.StringType()),
        ("order_status", T.StringType()),
        ("order_purchase_timestamp", TS),
        ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    "buyers": _schema(
        ("customer_id", T.StringType()),
        ("customer_unique_id", T.StringType()),
        ("customer_zip_code_prefix", T.IntegerType()),
        ("customer_city", T.StringType()),
        ("customer_state", T.StringType()),
    ),
    "order_items": _schema(
        ("order_id", T.StringType()),
        ("order_item_id", T.IntegerType()),
        ("product_id", T.StringType()),
        ("seller_id", T.StringType()),
        ("shipping_limit_date", TS),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "order_payments": _schema(
        ("order_id", T.StringType()),
        ("payment_sequential", T.IntegerType()),
        ("payment_type", T.StringType()),
        ("payment_installments", T.IntegerType()),
        ("payment_value", MONEY),
    ),
    "order_reviews": _schema(
        ("review_id", T.StringType()),
        ("order_id", T.StringType()),
        ("review_score", T.IntegerType()),
        ("review_comment_message", T.StringType()),
        ("review_creation_date", TS),
        ("review_answer_timestamp", TS),
    ),
    "products": _schema(
        ("product_id", T.StringType()),
        ("product_category_name", T.StringType()),
        ("product_photos_qty", T.IntegerType()),
        ("product_weight_g", T.IntegerType()),
    ),
    "sellers": _schema(
        ("seller_id", T.StringType()),
        ("seller_zip_code_prefix", T.IntegerType()),
        ("seller_city", T.StringType()),
        ("seller_state", T.StringType()),
    ),
    "zip_points": _schema(
        ("geolocation_zip_code_prefix", T.IntegerType()),
        ("geolocation_lat", T.DoubleType()),
        ("geolocation_lng", T.DoubleType()),
        ("geolocation_city", T.StringType()),
        ("geolocation_state", T.StringType()),
    ),
    "category_names": _schema(
        ("product_category_name", T.StringType()),
        ("product_category_name_english", T.StringType()),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)


class Tables:
    """The marketplace tables as lazy DataFrames.

    A table is read (its Parquet footers resolved) only when an operator
    first touches it, so a result that needs two tables never lists the
    files of the other seven.
    """

    _ATTRS = ("orders", "buyers", "items", "payments", "reviews", "products", "sellers", "zips", "categories")

    def __init__(
        self,
        *frames: DataFrame,
        loader=None,
        spark: SparkSession | None = None,
        stored: dict[str, DataFrame] | None = None,
    ):
        self._frames: dict[str, DataFrame] = dict(zip(self._ATTRS, frames)) if frames else {}
        self._loader = loader
        self._spark = spark
        self._stored: dict[str, DataFrame] = dict(stored or {})

    def stored(self, name: str) -> DataFrame | None:
        """A written copy of derived table ``name``, if a job has put one in place."""
        return self._stored.get(name)

    def with_stored(self, **derived: DataFrame) -> "Tables":
        """The same tables, with written copies of derived tables that operators read instead.

        A job writes a fact table once, reads it back and passes it here, so
        every later result scans the written table rather than recomputing
        its joins, and a lost executor recomputes from that table.
        """
        out = Tables(loader=self._loader, spark=self._spark, stored={**self._stored, **derived})
        out._frames = self._frames
        return out

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """The same tables with others in place of some, such as ``orders``."""
        out = self.with_stored()
        out._frames = self._frames | frames
        return out

    def with_buckets(self, **keys: str) -> "Tables":
        """The same tables, with written copies of the named ones in buckets of the given join key.

        For jobs that join the same tables many times: these rows are then shuffled once instead of once per join.
        """
        out, folder = self.with_stored(), output_dir(self.spark, "bucketed-tables")
        attrs = {name: self._ATTRS[TABLE_NAMES.index(name)] for name in keys}
        out._frames = self._frames | {attrs[n]: bucketed(self._get(attrs[n]), key, f"{folder}/{n}") for n, key in keys.items()}
        return out

    def _get(self, attr: str) -> DataFrame:
        if attr not in self._frames:
            self._frames[attr] = self._loader(TABLE_NAMES[self._ATTRS.index(attr)])
        return self._frames[attr]

    orders = property(lambda self: self._get("orders"))
    buyers = property(lambda self: self._get("buyers"))
    items = property(lambda self: self._get("items"))
    payments = property(lambda self: self._get("payments"))
    reviews = property(lambda self: self._get("reviews"))
    products = property(lambda self: self._get("products"))
    sellers = property(lambda self: self._get("sellers"))
    zips = property(lambda self: self._get("zips"))
    categories = property(lambda self: self._get("categories"))

    @property
    def spark(self) -> SparkSession:
        if self._spark is not None:
            return self._spark
        return next(iter(self._frames.values())).sparkSession

    def by_name(self) -> dict[str, DataFrame]:
        return {name: self._get(attr) for name, attr in zip(TABLE_NAMES, self._ATTRS)}

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame]) -> "Tables":
        return cls(*(frames[n] for n in TABLE_NAMES))


def reusable(fn: Callable[[Tables], DataFrame]) -> Callable[[Tables], DataFrame]:
    """Mark a derived table that a job may write once and share: a stored copy is returned instead."""

    @functools.wraps(fn)
    def derived(t: Tables) -> DataFrame:
        hit = t.stored(fn.__name__)
        return hit if hit is not None else fn(t)

    return derived


def check_columns(name: str, df: DataFrame) -> None:
    """Raise if ``df`` lacks a required column of table ``name``."""
    missing = [f.name for f in SCHEMAS[name].fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks required columns {missing}")


def conform(name: str, df: DataFrame) -> DataFrame:
    """Select the declared columns of ``name`` in order, cast to their types."""
    check_columns(name, df)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of ``folder`` with its declared columns.

    Only the declared columns are projected, so the scan's ReadSchema stays
    narrow and Catalyst can prune further per query.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return conform(name, df)


def load_tables(spark: SparkSession, folder: str) -> Tables:
    """Lazy readers over ``folder/<table>.parquet`` for all nine tables."""
    return Tables(loader=lambda name: read_table(spark, folder, name), spark=spark)
