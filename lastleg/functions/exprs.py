"""Column expressions shared by the views.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; none needs a Python UDF.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Mean Earth radius used for fix-to-address distances, in metres.
EARTH_RADIUS_M = 6_371_000.0
#: Earth radius used by the rider scorecard's distance to the zone centre, in metres.
SCORECARD_EARTH_RADIUS_M = 6_367_000.0


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode(code: Column | str, book: dict, default: str | None = None) -> Column:
    """Label of a coded column, as a CASE over the book; unknown codes give ``default``."""
    code = col(code)
    expr = None
    for key, label in book.items():
        expr = (F.when(code == F.lit(key), F.lit(label)) if expr is None
                else expr.when(code == F.lit(key), F.lit(label)))
    return expr.otherwise(F.lit(default))


def contains_any(text: Column | str, words, ignore_case: bool = True) -> Column:
    """True when the text contains any of the words (null text gives null)."""
    text = F.lower(col(text)) if ignore_case else col(text)
    return reduce(lambda a, b: a | b, [text.contains(w.lower() if ignore_case else w) for w in words])


def contains_none(text: Column | str, words, ignore_case: bool = True) -> Column:
    """True when the text contains none of the words (null text gives null)."""
    return ~contains_any(text, words, ignore_case)


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first last``; null when either part is null."""
    return F.concat(col(first), F.lit(" "), col(last))


def geo_point(lat: Column | str, lng: Column | str) -> Column:
    """``"lat,lng"`` from the six-decimal coordinates; null when either is null."""
    return F.concat(col(lat).cast("string"), F.lit(","), col(lng).cast("string"))


def great_circle_m(lat1, lng1, lat2, lng2, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres on a sphere, by the haversine formula.

    Null when any coordinate is null.  The haversine term is clamped to 1 so
    rounding can never push ``asin`` out of its domain.
    """
    p1, p2 = F.radians(col(lat1).cast("double")), F.radians(col(lat2).cast("double"))
    dp = p2 - p1
    dl = F.radians(col(lng2).cast("double")) - F.radians(col(lng1).cast("double"))
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(h))


def minutes_truncated(start, end) -> Column:
    """Whole minutes from start to end, truncated toward zero."""
    return F.timestamp_diff("MINUTE", col(start), col(end))


def minutes_rounded(start, end) -> Column:
    """Whole seconds from start to end divided by 60, rounded half away from zero."""
    return F.round(F.timestamp_diff("SECOND", col(start), col(end)) / F.lit(60.0)).cast("bigint")


def minutes_exact(start, end) -> Column:
    """Fractional minutes from start to end."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(60_000_000.0)


def seconds_exact(start, end) -> Column:
    """Fractional seconds from start to end."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(1_000_000.0)


def seconds_truncated(start, end) -> Column:
    """Whole seconds from start to end, truncated toward zero."""
    return F.timestamp_diff("SECOND", col(start), col(end))


def ts_literal(value: datetime | str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal (tables hold naive UTC wall-clock times)."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def day_of(value: datetime | str) -> date:
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    return value.date()


def on_day(ts: Column | str, day: date) -> Column:
    """``ts`` falls on the given UTC day, as a range Parquet can push down."""
    start = datetime(day.year, day.month, day.day)
    return (col(ts) >= ts_literal(start)) & (col(ts) < ts_literal(start + timedelta(days=1)))


def in_range(value: Column | str, low, high) -> Column:
    """0/1 flag for ``low <= value <= high``; null gives 0."""
    return F.when(col(value).between(low, high), F.lit(1)).otherwise(F.lit(0))


def below(value: Column | str, limit) -> Column:
    """0/1 flag for ``value < limit``; null gives 0."""
    return F.when(col(value) < col(limit) if isinstance(limit, (Column, str)) else col(value) < limit,
                  F.lit(1)).otherwise(F.lit(0))


def valid_fix(lat: Column | str, sentinels=(0, 28.47)) -> Column:
    """A pickup latitude that is present and not one of the known placeholder values."""
    lat = col(lat)
    return lat.isNotNull() & ~lat.cast("double").isin(*[float(s) for s in sentinels])


def nonzero_point(lat: Column | str, lng: Column | str) -> Column:
    """Both coordinates present and the point is not (0, 0)."""
    lat, lng = col(lat), col(lng)
    return lat.isNotNull() & lng.isNotNull() & ~((lat == 0) & (lng == 0))
