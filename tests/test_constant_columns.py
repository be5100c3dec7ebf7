"""Correlations and times must not depend on constant columns or on the session time zone."""

import datetime

import pytest
from pyspark.sql import functions as F

from mercato.functions.columns import frac_days, parsed_timestamp, pearson
from mercato.operators.matrices import correlation_report
from mercato.operators.stats import _residual_corr


def test_correlation_is_null_for_a_constant_side(spark):
    rows = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.5, 5.0), (3.0, 5.0, 5.0), (9.0, None, 1.0)], "x double, y double, c double")
    found = rows.agg(pearson("x", "y"), pearson("y", "c"), pearson("c", "x")).first()
    assert found[0] == pytest.approx(0.9333, abs=1e-3) and found[1] is None and found[2] == pytest.approx(-0.9733, abs=1e-3)


def test_pruning_skips_constant_features(spark):
    rows = spark.range(20).selectExpr("double(id) as a", "1.0D as b", "double(id * 2 + id % 2) as c")
    found = {r["feature"]: r for r in correlation_report(rows, ("a", "b", "c")).collect()}
    assert found["b"]["max_abs_r"] is None and not found["b"]["dropped"]
    assert found["c"]["dropped"] and found["c"]["max_abs_r"] > 0.99


def test_residual_correlation_of_a_constant_is_undefined(spark):
    rows = spark.range(5).selectExpr("1.0D as x", "double(id) as y", "double(id % 2) as s", "double(id % 3) as m")
    assert _residual_corr(rows, "x", "y", ("s", "m")).first()["r"] is None


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_times_ignore_the_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # Clocks in Sao Paulo skipped the first hour of 2017-10-15.
        rows = spark.createDataFrame([("2017-10-14 12:00:00", "2017-10-15 00:30:00", "2017-10-15 0:30")], "a string, b string, c string")
        start, end, bad = (parsed_timestamp(c) for c in "abc")
        row = rows.select(end.alias("end"), frac_days(end, start).alias("days"), bad.alias("bad")).first()
        assert row["end"] == datetime.datetime(2017, 10, 15, 0, 30) and row["days"] == 12.5 / 24 and row["bad"] is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_pruning_aggregates_do_not_multiply_with_the_features(spark):
    names = tuple(f"f{i}" for i in range(12))
    rows = spark.range(30).selectExpr(*[f"double(id * {i + 1} % 7) as {n}" for i, n in enumerate(names)])
    plans = [correlation_report(rows, some)._jdf.queryExecution().optimizedPlan().toString() for some in (names[:3], names)]
    assert plans[0].count("covar_pop(") == plans[1].count("covar_pop(")
    assert correlation_report(rows, names[:1]).first().asDict() == {"feature": "f0", "position": 1, "max_abs_r": None, "dropped": False}
