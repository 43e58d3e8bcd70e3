"""Why deliveries were late, and everything that happened to an order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import codebooks as cb
from ..functions.exprs import decode
from ..operators.intervals import running_totals
from ..operators.latest import distinct_by
from ..operators.medians import exact_medians
from ..operators.sequence import day_bucket, with_neighbour
from ..sources.tables import Tables
from .common import current_orders, unique_calls

#: Stages of a delivery in order, and the time that ends each.
STAGES = {"scheduling": "scheduled_time", "allotment": "allot_time", "acceptance": "accept_time", "pickup": "pickup_time", "delivery": "delivered_time"}
#: Minutes from order to delivery for outlets without an SLA.
DEFAULT_SLA = 45
MINUTE_US = 60_000_000
#: Times of an order that are events of their own, in the order in which ties are listed.
EVENTS = {"ordered": "order_time", "scheduled": "scheduled_time", "allotted": "allot_time", "accepted": "accept_time",
          "arrived": "fixes.arrival_time", "picked_up": "pickup_time", "delivered": "delivered_time"}


def stage_lengths() -> F.Column:
    """``(place, length)`` of each stage of an order, in microseconds.

    Times that are missing or out of order are skipped, and the stage that
    follows then begins where the one before began.
    """
    reached, stages = [F.col("order_time")], []
    ends = [F.col(c) for c in STAGES.values()]
    for place, end in enumerate(ends):
        if later := ends[place + 1 :]:
            end = F.when((end >= F.col("order_time")) & (end <= (F.least(*later) if len(later) > 1 else later[0])), end)
        start = F.greatest(*reached) if len(reached) > 1 else reached[0]
        length = F.timestamp_diff("MICROSECOND", start, end)
        stages.append(F.when(end.isNotNull(), F.struct(F.lit(place).alias("place"), length.alias("length"))))
        reached.append(end)
    return F.filter(F.array(*stages), lambda s: s.isNotNull())


def late_delivery_causes_view(t: Tables) -> DataFrame:
    """For each late delivery, the stage that took longest compared with its median in the zone."""
    sla = t.outlets.select(F.col("id").alias("seller_id"), (F.coalesce("delivered_sla", F.lit(DEFAULT_SLA)).cast("long") * MINUTE_US).alias("sla"))
    stages = (current_orders(t).where("status = 5 and delivered_time >= order_time").join(sla, "seller_id")
              .select("id", "cluster_id", (F.timestamp_diff("MICROSECOND", "order_time", "delivered_time") - F.col("sla")).alias("late"),
                      F.inline(stage_lengths()))
              .withColumn("group", F.struct("cluster_id", "place")))
    usual = exact_medians(stages.select("group", "length"), "group", "length", MINUTE_US)
    held_up = F.struct((F.col("length") - F.col("median")).alias("more"), (-F.col("place")).alias("first"), "length", "median", "cluster_id", "late")
    worst = stages.where("late >= 0").join(usual, "group").groupBy("id").agg(F.max(held_up).alias("worst"))
    return worst.select(
        F.col("id").alias("order_id"), "worst.cluster_id", (F.col("worst.late") / 1e6).alias("late_seconds"),
        F.get(F.array(*map(F.lit, STAGES)), -F.col("worst.first")).alias("cause"),
        (F.col("worst.length") / 1e6).alias("stage_seconds"), (F.col("worst.median") / 1e6).alias("usual_seconds"))


def late_delivery_causes(spark, root: str) -> DataFrame:
    """What held up late deliveries (see :func:`late_delivery_causes_view`)."""
    return late_delivery_causes_view(Tables(spark, root))


def order_timeline_view(t: Tables) -> DataFrame:
    """Everything that happened to each order, in one list by time: its stages, changes of status, calls and the code check."""
    times = F.array(*[F.struct(F.col(c).alias("event_time"), F.lit(k).alias("place"), F.lit(name).alias("event"))
                      for k, (name, c) in enumerate(EVENTS.items())])
    none = F.lit(None).cast("string").alias("detail")
    reached = current_orders(t).select("id", F.inline(times)).select("id", "event_time", "place", F.lit(0).cast("long").alias("source"), "event", none)
    log = distinct_by(t.delivery_orders.select("id", "change_id", "last_updated", "status"), "change_id")
    versions = with_neighbour(log, "id", ["last_updated", "change_id"], ["status"], day_bucket("last_updated"))
    label = F.coalesce(decode("status", cb.ORDER_STATUS), F.col("status").cast("string"))
    changes = versions.where("not status <=> prev_status").select(
        "id", F.col("last_updated").alias("event_time"), F.lit(len(EVENTS)).alias("place"), F.col("change_id").alias("source"),
        F.lit("status").alias("event"), label.alias("detail"))
    known = t.delivery_orders.select("id").distinct()
    calls = unique_calls(t).select(
        F.col("order_id").alias("id"), F.col("created").alias("event_time"), F.lit(len(EVENTS) + 1).alias("place"), F.col("id").alias("source"),
        F.lit("call").alias("event"), F.col("call_to").alias("detail"))
    codes = t.code_checks.where("is_verified = 1").select(
        F.col("order_id").alias("id"), F.col("timestamp_verified").alias("event_time"), F.lit(len(EVENTS) + 2).alias("place"),
        F.lit(0).cast("long").alias("source"), F.lit("code_verified").alias("event"), none)
    events = reached.unionByName(changes).unionByName(calls.unionByName(codes).join(known, "id", "left_semi")).where("event_time is not null")
    rows = events.withColumns({"rank": F.struct("event_time", "place", "source"), "position": F.lit(1)})
    return running_totals(rows, "id", "rank", ["position"], day_bucket("event_time")).select(
        F.col("id").alias("order_id"), F.col("position").cast("int"), "event_time", "event", "detail")


def order_timeline(spark, root: str) -> DataFrame:
    """Each order's events by time (see :func:`order_timeline_view`)."""
    return order_timeline_view(Tables(spark, root))
