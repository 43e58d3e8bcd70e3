"""Operational KPIs built from the same tables: one row per rider and day,
zone supply against demand per hour, zone hours with demand and no rider on
duty, and open orders that stopped moving."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import REFERENCE_CLOCK
from ..functions import codebooks as cb
from ..functions.exprs import decode, minutes_exact, ts_literal
from ..sources.tables import Tables
from .common import as_datetime, current_orders
from .pings import rider_daily_distance_view

#: Statuses of orders still on their way.
OPEN_STATUSES = (0, 1, 2, 3, 4, 8)
#: An open order without a change for this long is stale.
STALE_AFTER = timedelta(minutes=30)


def rider_daily_kpis_view(t: Tables) -> DataFrame:
    """Per rider and UTC day: orders scheduled, orders delivered, minutes on duty
    and kilometres travelled; one row for every rider-day with any of them."""
    o = current_orders(t).where(F.col("rider_id").isNotNull())
    scheduled = o.groupBy("rider_id", F.to_date("scheduled_time").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"))
    delivered = (o.where((F.col("status") == 5) & F.col("delivered_time").isNotNull())
                 .groupBy("rider_id", F.to_date("delivered_time").alias("day"))
                 .agg(F.count(F.lit(1)).alias("delivered")))
    s = t.duty_sessions
    duty = (s.where(F.col("out_time") >= F.col("in_time"))
            .groupBy("rider_id", F.to_date("in_time").alias("day"))
            .agg(F.sum(minutes_exact("in_time", "out_time")).alias("duty_minutes")))
    dist = rider_daily_distance_view(t).select("rider_id", "day", "distance_km")
    v = (scheduled.join(delivered, ["rider_id", "day"], "full_outer")
         .join(duty, ["rider_id", "day"], "full_outer")
         .join(dist, ["rider_id", "day"], "full_outer"))
    return v.select(
        "rider_id", "day",
        F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"),
        F.coalesce("delivered", F.lit(0).cast("bigint")).alias("delivered"),
        F.coalesce("duty_minutes", F.lit(0.0)).alias("duty_minutes"),
        F.coalesce("distance_km", F.lit(0.0)).alias("distance_km"),
    )


def rider_daily_kpis(spark, root: str) -> DataFrame:
    """One KPI row per rider and day (see :func:`rider_daily_kpis_view`)."""
    return rider_daily_kpis_view(Tables(spark, root))


def _zone_hourly_demand(t: Tables) -> DataFrame:
    """Orders scheduled per zone and UTC hour."""
    return (current_orders(t).where(F.col("cluster_id").isNotNull())
            .groupBy("cluster_id", F.date_trunc("hour", "scheduled_time").cast("timestamp_ntz").alias("hour"))
            .agg(F.count(F.lit(1)).alias("orders")))


def _zone_duty_hours(t: Tables, as_of) -> DataFrame:
    """(rider, zone, UTC hour) for every hour a rider of a zone is on duty at
    any time (open sessions run to the clock).

    Each session is expanded into the hours it overlaps, so the work grows
    with total duty time, never with pairs of riders.
    """
    now = ts_literal(as_datetime(as_of))
    r = t.riders.where(F.col("cluster_id").isNotNull()).select(F.col("id").alias("rider_id"), "cluster_id")
    end = F.coalesce(F.col("out_time"), F.greatest(now, F.col("in_time")))
    s = t.duty_sessions.where(F.col("out_time").isNull() | (F.col("out_time") >= F.col("in_time")))
    # A session that ends on the hour doesn't reach into the next one.
    last = F.greatest("in_time", end - F.expr("INTERVAL 0.000001 SECOND"))
    hours = s.select("rider_id", F.explode(F.sequence(
        F.date_trunc("hour", "in_time").cast("timestamp_ntz"), F.date_trunc("hour", last).cast("timestamp_ntz"),
        F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    return hours.join(r, "rider_id")


def _zone_hourly_supply(t: Tables, as_of) -> DataFrame:
    """Distinct riders of each zone on duty at any time in each UTC hour."""
    return (_zone_duty_hours(t, as_of).groupBy("cluster_id", "hour")
            .agg(F.count_distinct("rider_id").alias("riders_on_duty")))


def zone_hourly_supply_demand_view(t: Tables, as_of=REFERENCE_CLOCK) -> DataFrame:
    """Per zone and UTC hour: orders scheduled in the hour against riders of the
    zone on duty at any time in the hour (open sessions run to the clock)."""
    v = _zone_hourly_demand(t).join(_zone_hourly_supply(t, as_of), ["cluster_id", "hour"], "full_outer")
    orders = F.coalesce("orders", F.lit(0).cast("bigint"))
    riders = F.coalesce("riders_on_duty", F.lit(0).cast("bigint"))
    return v.select("cluster_id", "hour", orders.alias("orders"), riders.alias("riders_on_duty"),
                    F.when(riders == 0, F.lit(None).cast("double")).otherwise(orders / riders)
                    .alias("orders_per_rider"))


def zone_hourly_supply_demand(spark, root: str, as_of=REFERENCE_CLOCK) -> DataFrame:
    """Zone supply against demand per hour (see :func:`zone_hourly_supply_demand_view`)."""
    return zone_hourly_supply_demand_view(Tables(spark, root), as_of)


def stale_open_orders_view(t: Tables, as_of=REFERENCE_CLOCK, stale_after: timedelta = STALE_AFTER) -> DataFrame:
    """Open current orders whose last change is more than ``stale_after`` before the clock."""
    as_of = as_datetime(as_of)
    now = ts_literal(as_of)
    o = current_orders(t).where(F.col("status").isin(*OPEN_STATUSES)
                                & (F.col("last_updated") < ts_literal(as_of - stale_after)))
    return o.select(F.col("id").alias("order_id"), "status", decode("status", cb.ORDER_STATUS).alias("status_str"),
                    "cluster_id", "rider_id", "seller_id", "scheduled_time", "last_updated",
                    minutes_exact("last_updated", now).alias("minutes_since_change"))


def stale_open_orders(spark, root: str, as_of=REFERENCE_CLOCK) -> DataFrame:
    """Open orders that stopped moving (see :func:`stale_open_orders_view`)."""
    return stale_open_orders_view(Tables(spark, root), as_of)


def uncovered_zone_hours_view(t: Tables, as_of=REFERENCE_CLOCK) -> DataFrame:
    """Per zone and UTC hour: hours with orders scheduled but no rider of the
    zone on duty at any time in the hour, with the day and the orders left
    without a local rider.  An anti join on (zone, hour): both sides are
    already aggregated, so only one row per zone-hour is shuffled."""
    covered = _zone_duty_hours(t, as_of).select("cluster_id", "hour").distinct()
    gaps = _zone_hourly_demand(t).join(covered, ["cluster_id", "hour"], "left_anti")
    return gaps.select("cluster_id", F.to_date("hour").alias("day"), "hour", "orders")


def uncovered_zone_hours(spark, root: str, as_of=REFERENCE_CLOCK) -> DataFrame:
    """Zone hours with demand and no rider on duty (see :func:`uncovered_zone_hours_view`)."""
    return uncovered_zone_hours_view(Tables(spark, root), as_of)
