"""How many orders each zone will have in each hour of a day."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import REFERENCE_CLOCK
from ..functions.exprs import on_day, ts_literal
from ..sources.tables import Tables
from .common import as_datetime, current_orders

#: Days before the predicted one that count.
HISTORY = 28
#: Orders that the shape of a day is smoothed with, so that few orders don't make sharp peaks.
SMOOTHING = 10


def zone_demand_forecast_view(t: Tables, as_of=REFERENCE_CLOCK) -> DataFrame:
    """Orders of each zone and hour for the day after ``as_of``, and for the day before it as a check.

    A zone's mean number of orders an hour is spread over the day as the orders
    of all zones were.  Each day is predicted from earlier days only.  ``actual``
    tells how many orders the check day had.
    """
    today = as_datetime(as_of).date()
    days = [today - timedelta(days=1), today + timedelta(days=1)]

    def start(day: date) -> F.Column:
        return ts_literal(day.isoformat())

    totals = [F.count(F.when(on_day("scheduled_time", days[0]), 1)).alias("actual")]
    for k, day in enumerate(days):
        counts = (F.col("scheduled_time") >= start(day - timedelta(days=HISTORY))) & (F.col("scheduled_time") < start(day))
        totals += [F.count(F.when(counts, 1)).alias(f"past{k}"), F.min(F.when(counts, F.to_date("scheduled_time"))).alias(f"first{k}")]
    seen = current_orders(t).groupBy("cluster_id", F.hour("scheduled_time").alias("of_day")).agg(*totals)
    grid = t.zones.select(F.col("id").alias("cluster_id"), F.explode(F.sequence(F.lit(0), F.lit(23))).alias("of_day"))
    each = F.inline(F.array(*[
        F.struct(F.lit(day).alias("day"), F.coalesce(f"past{k}", F.lit(0)).alias("past"), F.col(f"first{k}").alias("first"),
                 (F.coalesce("actual", F.lit(0)) if k == 0 else F.lit(None).cast("long")).alias("actual")) for k, day in enumerate(days)]))
    rows = grid.join(seen, ["cluster_id", "of_day"], "left").select("cluster_id", "of_day", each)
    whole, zone, hour = Window.partitionBy("day"), Window.partitionBy("day", "cluster_id"), Window.partitionBy("day", "of_day")
    length = F.coalesce(F.datediff("day", F.min("first").over(whole)), F.lit(1))
    shape = (F.sum("past").over(hour) + SMOOTHING) / (F.sum("past").over(whole) / 24 + SMOOTHING)
    at = F.timestamp_micros((F.unix_date("day") * 24 + F.col("of_day")).cast("long") * 3_600_000_000).cast("timestamp_ntz")
    return rows.select("cluster_id", at.alias("hour"), (F.sum("past").over(zone) / (24 * length) * shape).alias("predicted"), "actual")


def zone_demand_forecast(spark, root: str, as_of=REFERENCE_CLOCK) -> DataFrame:
    """Orders expected in each zone and hour (see :func:`zone_demand_forecast_view`)."""
    return zone_demand_forecast_view(Tables(spark, root), as_of)
