"""Column expressions shared by the operators (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
EARTH_RADIUS_KM = 6371.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def frac_days(end: str | Column, start: str | Column) -> Column:
    """Elapsed time ``end - start`` in fractional days (signed, microsecond exact)."""
    seconds = (col(end) - col(start)).cast("interval second").cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("double") / float(MICROS_PER_DAY)


def floor_days(end: str | Column, start: str | Column) -> Column:
    """Whole days of ``end - start``, floored towards minus infinity (-9.5 gives -10)."""
    return F.floor(frac_days(end, start)).cast("int")


def calendar_days(end: str | Column, start: str | Column) -> Column:
    """Signed count of calendar days from the date of ``start`` to the date of ``end``."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


def day_number(ts: str | Column) -> Column:
    """Days since 1970-01-01 of a timestamp without zone."""
    return F.unix_date(F.to_date(col(ts)))


def parsed_timestamp(text: str | Column, fraction: bool = False) -> Column:
    """A timestamp without zone from text like '2018-02-01 00:00:00'; NULL for anything else.

    With ``fraction``, six more digits may follow a point.
    """
    whole = col(text).rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d" + r"(\.\d{6})?" * fraction + r"\z")
    return F.when(whole, col(text).try_cast("timestamp_ntz"))


def pearson(x: str | Column, y: str | Column) -> Column:
    """Aggregate: correlation over rows where both sides are known; NULL if either side is constant there."""
    both = col(x).isNotNull() & col(y).isNotNull()
    spread = [F.stddev_pop(F.when(both, col(c).cast("double"))) for c in (x, y)]
    return F.try_divide(F.covar_pop(col(x), col(y)), spread[0] * spread[1])


def month_label(ts: str | Column) -> Column:
    """'yyyy-MM' of a timestamp."""
    return F.date_format(col(ts), "yyyy-MM")


def month_number(ts: str | Column) -> Column:
    """Months since year 0: 12 * year + month, so differences are month ages."""
    c = col(ts)
    return F.year(c) * 12 + F.month(c)


def shift_days(ts: str | Column, days: int) -> Column:
    return col(ts) + F.make_dt_interval(F.lit(days))


def ts_lit(value: str) -> Column:
    """A timestamp-without-zone literal such as '2018-02-01 00:00:00'."""
    return F.lit(value).cast("timestamp_ntz")


def money(c: str | Column) -> Column:
    """Money as double for results (sums stay decimal until this cast)."""
    return col(c).cast("double")


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def ratio_or_zero(num: Column, den: Column) -> Column:
    return F.coalesce(ratio(num, den), F.lit(0.0))


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlng = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(a))
