"""CSV folders of several files, each in its own encoding, and paths with spaces."""

import pytest

from mercato.sources.files import read_csv_any_encoding, read_typed_csv
from mercato.sources.tables import SCHEMAS


def _write(folder, name, rows, encoding):
    head = ",".join(SCHEMAS["buyers"].fieldNames())
    (folder / name).write_bytes("\n".join([head, *rows, ""]).encode(encoding))


def test_each_file_keeps_its_encoding(spark, tmp_path):
    folder = tmp_path / "buyers of 2018, 100% raw"
    folder.mkdir()
    _write(folder, "part 1.csv", ["c1,p1,1,São Paulo,SP", "c2,p2,2, Poá ,SP"], "utf-8")
    _write(folder, "part 2.csv", ["c3,p3,3,Maceió,AL"], "latin-1")
    _write(folder, "part 3.csv", ['c4,p4,x,"a ""b""\nc",SP'], "utf-8")
    got = {r["customer_id"]: (r["customer_zip_code_prefix"], r["customer_city"]) for r in read_csv_any_encoding(spark, str(folder), SCHEMAS["buyers"]).collect()}
    assert got == {"c1": (1, "São Paulo"), "c2": (2, " Poá "), "c3": (3, "Maceió"), "c4": (None, 'a "b"\nc')}


def test_missing_file_and_column_fail(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_typed_csv(spark, str(tmp_path / "none.csv"), SCHEMAS["buyers"])
    (tmp_path / "short.csv").write_text("customer_id\nc1\n")
    with pytest.raises(ValueError):
        read_typed_csv(spark, str(tmp_path / "short.csv"), SCHEMAS["buyers"])
