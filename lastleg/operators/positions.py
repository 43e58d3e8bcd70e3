"""Latest GPS position and duty-session state per rider."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import geo_point, on_day, ts_literal
from .latest import latest_per_key


def latest_ping(pings: DataFrame) -> DataFrame:
    """Each rider's newest ping: greatest ``update_timestamp``, ties by greatest id.

    Repeated deliveries of a ping are identical rows that tie, so the log
    needs no de-duplication first.
    """
    return latest_per_key(pings, "rider_id", ["update_timestamp", "id"])


def latest_fresh_ping(pings: DataFrame, as_of, max_age: timedelta = timedelta(minutes=15)) -> DataFrame:
    """The newest ping of each rider whose newest ping is at most ``max_age`` old.

    Pings later than ``as_of`` count too.  The freshness bound is a plain range
    on the timestamp, so it reaches the Parquet scan as a pushed filter.
    """
    fresh = pings.where(F.col("update_timestamp") >= ts_literal(as_of - max_age))
    return latest_ping(fresh)


def last_ping_today(pings: DataFrame, as_of) -> DataFrame:
    """Each rider's ping of ``as_of``'s UTC day with the greatest id (arrival order, not fix time)."""
    today = pings.where(on_day("update_timestamp", as_of.date()))
    return latest_per_key(today, "rider_id", ["id"])


def latest_session(sessions: DataFrame) -> DataFrame:
    """Per rider: latest start, latest non-null end (maybe of another session),
    and whether the latest-started session (ties: greatest id) is still open.

    One aggregation: ``max_by`` over ``(in_time, id)`` picks the latest
    session's end, so no self-join or window is needed.
    """
    latest_key = F.struct(F.col("in_time"), F.col("id"))
    return sessions.groupBy("rider_id").agg(
        F.max("in_time").alias("in_time"),
        F.max("out_time").alias("out_time"),
        F.max_by(F.col("out_time").isNull(), latest_key).alias("__open"),
    ).select(
        "rider_id", "in_time", "out_time",
        F.when(F.col("__open"), F.lit(1)).otherwise(F.lit(0)).alias("ridersession"),
    )


def with_location(df: DataFrame, lat: str = "latitude", lng: str = "longitude",
                  name: str = "rider_location") -> DataFrame:
    return df.withColumn(name, geo_point(lat, lng))
