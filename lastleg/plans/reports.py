"""Order reports over the change log and the current orders: version
history, status transitions, late changes, duplicate audit, funnels, SLA
compliance, load, cancellations, top lists, payments, issues, delivery-code
checks, distances and an incremental read of the log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import codebooks as cb
from ..functions.exprs import (decode, great_circle_m, minutes_exact, nonzero_point,
                               seconds_truncated, ts_literal, valid_fix)
from ..functions.rules import DEFAULT_DELIVERED_SLA, DEFAULT_PICKUP_SLA
from ..operators.aggregates import call_stats as call_stats_agg
from ..operators.latest import distinct_by
from ..operators.sequence import day_bucket, with_neighbour
from ..sources.tables import Tables
from .common import current_orders, unique_calls

#: Default cursor of the incremental read of the order change log.
DEFAULT_CURSOR = datetime(2024, 1, 30, 17, 55, 0)
#: Change ids per bucket when ordering one order's changes by arrival.
ARRIVAL_BUCKET = 1 << 20


def changes(t: Tables) -> DataFrame:
    """The order change log with repeated deliveries of a change removed."""
    return distinct_by(t.delivery_orders, "change_id")


# ---------------------------------------------------------------- change-log reports

def order_version_history_view(t: Tables) -> DataFrame:
    """Each order version with the interval during which it was the order's current state.

    Versions are placed by ``last_updated`` (then ``change_id``), not by arrival.
    """
    c = changes(t).select("change_id", "id", "status", "rider_id", "last_updated")
    c = with_neighbour(c, "id", ["last_updated", "change_id"], ["last_updated"], day_bucket("last_updated"), "next")
    return c.select("change_id", F.col("id").alias("order_id"), "status", "rider_id",
                    F.col("last_updated").alias("valid_from"),
                    F.col("next_last_updated").alias("valid_to"),
                    F.col("next_last_updated").isNull().alias("is_current"))


def order_version_history(spark, root: str) -> DataFrame:
    """Slowly changing history of orders (see :func:`order_version_history_view`)."""
    return order_version_history_view(Tables(spark, root))


def order_status_transitions_view(t: Tables) -> DataFrame:
    """How often orders move from one status to another between consecutive versions."""
    c = changes(t).select("change_id", "id", "status", "last_updated")
    c = with_neighbour(c, "id", ["last_updated", "change_id"], ["status"], day_bucket("last_updated"), "previous")
    steps = c.where(F.col("prev_status").isNotNull() & (F.col("prev_status") != F.col("status")))
    return steps.groupBy(F.col("prev_status").alias("from_status"), F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("id").alias("orders"))


def order_status_transitions(spark, root: str) -> DataFrame:
    """Status transition counts (see :func:`order_status_transitions_view`)."""
    return order_status_transitions_view(Tables(spark, root))


def late_change_report_view(t: Tables) -> DataFrame:
    """Changes that arrived after a newer change of the same order had already arrived.

    The newest ``last_updated`` among earlier arrivals is a running maximum in
    arrival (``change_id``) order, computed within change-id buckets and
    carried across buckets from per-bucket maxima.
    """
    c = changes(t).select("change_id", "id", "last_updated", "ingested_at") \
        .withColumn("__b", F.floor(F.col("change_id") / ARRIVAL_BUCKET))
    w = Window.partitionBy("id", "__b").orderBy("change_id").rowsBetween(Window.unboundedPreceding, -1)
    c = c.withColumn("__local", F.max("last_updated").over(w))
    per_bucket = c.groupBy("id", "__b").agg(F.max("last_updated").alias("__bmax"))
    wk = Window.partitionBy("id").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select("id", "__b", F.max("__bmax").over(wk).alias("__carried"))
    c = c.join(per_bucket, ["id", "__b"], "left")
    newest_before = F.greatest("__local", "__carried")
    c = c.withColumn("__newest", newest_before).where(F.col("__newest") > F.col("last_updated"))
    return c.select("change_id", F.col("id").alias("order_id"), "last_updated", "ingested_at",
                    seconds_truncated("last_updated", "__newest").alias("lag_seconds"),
                    seconds_truncated("last_updated", "ingested_at").alias("arrival_delay_seconds"))


def late_change_report(spark, root: str) -> DataFrame:
    """Late-arriving order changes (see :func:`late_change_report_view`)."""
    return late_change_report_view(Tables(spark, root))


#: Log tables and the key that identifies one logged row.
LOG_KEYS = (("delivery_orders", "change_id"), ("order_calls", "id"), ("rider_pings", "id"),
            ("shipment_states", "id"))


def duplicate_row_audit_view(t: Tables) -> DataFrame:
    """Per log table: rows, distinct keys, surplus copies and keys whose copies disagree.

    Copies are compared over all columns with null equal to null (the
    semantics of ``distinct``).
    """
    parts = []
    for name, key in LOG_KEYS:
        df = t[name]
        sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        totals = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows"), F.count(key).alias("distinct_keys"))
        # Whole rows are shuffled and compared only where a key has several.
        repeated = sizes.where("n > 1").select(F.col(key).alias("_key"))
        copies = df.join(repeated, df[key].eqNullSafe(repeated["_key"]), "left_semi")
        variants = copies.distinct().groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        conflicts = variants.agg(F.count_if(F.col("n") > 1)).scalar()
        parts.append(totals.select(
            F.lit(name).alias("table_name"), "total_rows", "distinct_keys",
            (F.col("total_rows") - F.col("distinct_keys")).alias("surplus_rows"),
            conflicts.alias("conflicting_keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_row_audit(spark, root: str) -> DataFrame:
    """Repeated-row audit of the log tables (see :func:`duplicate_row_audit_view`)."""
    return duplicate_row_audit_view(Tables(spark, root))


def incremental_scan_view(t: Tables, cursor=DEFAULT_CURSOR, inclusive: bool = False) -> DataFrame:
    """Rows of the change log committed after the cursor, with the next cursor.

    ``next_cursor`` is the greatest of the cursor and every returned
    ``last_updated``, so an empty read keeps the cursor and it never moves
    backwards.  It is a scalar subquery: no row goes through the driver.
    """
    lit_cursor = ts_literal(cursor)
    cond = F.col("last_updated") >= lit_cursor if inclusive else F.col("last_updated") > lit_cursor
    rows = t.delivery_orders.where(cond).select("id", "change_id", "last_updated", "status")
    newest = rows.agg(F.max("last_updated")).scalar()
    return rows.withColumn("next_cursor", F.greatest(lit_cursor, F.coalesce(newest, lit_cursor)))


def incremental_scan(spark, root: str, cursor=DEFAULT_CURSOR, inclusive: bool = False) -> DataFrame:
    """One incremental read of the order change log (see :func:`incremental_scan_view`)."""
    return incremental_scan_view(Tables(spark, root), cursor, inclusive)


# ---------------------------------------------------------------- current-order reports

def call_stats_view(t: Tables) -> DataFrame:
    """Per order: calls to the rider, calls to the seller and the last call time."""
    return call_stats_agg(unique_calls(t))


def call_stats(spark, root: str) -> DataFrame:
    """Call counts per order (see :func:`call_stats_view`)."""
    return call_stats_view(Tables(spark, root))


def order_lifecycle_funnel_view(t: Tables) -> DataFrame:
    """Per scheduled date and zone: orders reaching each stage, and cancellations."""
    o = current_orders(t)
    return o.groupBy(F.to_date("scheduled_time").alias("order_date"), "cluster_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("allot_time").alias("allotted"),
        F.count("accept_time").alias("accepted"),
        F.count("pickup_time").alias("picked_up"),
        F.count("delivered_time").alias("delivered"),
        F.count_if(F.col("status") == 302).alias("cancelled"),
    )


def order_lifecycle_funnel(spark, root: str) -> DataFrame:
    """Daily order funnel per zone (see :func:`order_lifecycle_funnel_view`)."""
    return order_lifecycle_funnel_view(Tables(spark, root))


def _with_outlet(t: Tables, o: DataFrame, cols) -> DataFrame:
    s = t.outlets.select(F.col("id").alias("seller_id"), *cols)
    return o.join(s, "seller_id")


def _pickup_sla():
    return F.coalesce(F.col("pickup_sla"), F.lit(DEFAULT_PICKUP_SLA))


def daily_sla_compliance_by_chain_view(t: Tables) -> DataFrame:
    """Per chain and order date: orders meeting the pickup SLA, the delivery SLA and both."""
    o = _with_outlet(t, current_orders(t), ["chain_id", "pickup_sla", "delivered_sla"])
    met_p = minutes_exact("order_time", "pickup_time") < _pickup_sla()
    met_d = minutes_exact("order_time", "delivered_time") < F.coalesce("delivered_sla", F.lit(DEFAULT_DELIVERED_SLA))
    both = F.coalesce(met_p, F.lit(False)) & F.coalesce(met_d, F.lit(False))
    return o.groupBy("chain_id", F.to_date("order_time").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(met_p).alias("met_pickup"),
        F.count_if(met_d).alias("met_delivery"),
        F.count_if(both).alias("met_both"),
        (F.count_if(both) / F.count(F.lit(1))).alias("met_rate"),
    )


def daily_sla_compliance_by_chain(spark, root: str) -> DataFrame:
    """SLA compliance per chain and day (see :func:`daily_sla_compliance_by_chain_view`)."""
    return daily_sla_compliance_by_chain_view(Tables(spark, root))


def cluster_hourly_load_view(t: Tables) -> DataFrame:
    """Per zone and scheduled hour: orders, distinct riders, deliveries and orders per rider."""
    o = current_orders(t).where(F.col("cluster_id").isNotNull())
    agg = o.groupBy("cluster_id", F.date_trunc("hour", "scheduled_time").cast("timestamp_ntz").alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("rider_id").alias("riders"),
        F.count_if(F.col("status") == 5).alias("delivered"),
    )
    return agg.withColumn("orders_per_rider",
                          F.when(F.col("riders") == 0, F.lit(None).cast("double"))
                          .otherwise(F.col("orders") / F.col("riders")))


def cluster_hourly_load(spark, root: str) -> DataFrame:
    """Hourly load per zone (see :func:`cluster_hourly_load_view`)."""
    return cluster_hourly_load_view(Tables(spark, root))


def cancellation_reasons_by_chain_view(t: Tables) -> DataFrame:
    """Cancelled orders per chain and reason, with the reason's share of the chain's cancellations."""
    o = _with_outlet(t, current_orders(t).where(F.col("status") == 302), ["chain_id"])
    per_reason = o.groupBy("chain_id", "cancel_reason").agg(F.count(F.lit(1)).alias("cancelled"))
    per_chain = per_reason.groupBy("chain_id").agg(F.sum("cancelled").alias("__chain_total"))
    return per_reason.join(per_chain, "chain_id").select(
        "chain_id", "cancel_reason", decode("cancel_reason", cb.CANCEL_REASON).alias("reason_str"),
        "cancelled", (F.col("cancelled") / F.col("__chain_total")).alias("share"))


def cancellation_reasons_by_chain(spark, root: str) -> DataFrame:
    """Cancellation reasons per chain (see :func:`cancellation_reasons_by_chain_view`)."""
    return cancellation_reasons_by_chain_view(Tables(spark, root))


def chain_daily_scorecard_view(t: Tables) -> DataFrame:
    """Per chain and order date, in one row: orders, cancellations, the share
    of orders meeting both the pickup and the delivery SLA, and the mean
    minutes from order to delivery over delivered orders (null with none).

    One aggregation over current orders joined to their outlet; every figure
    is a partial-then-final aggregate, so no group is gathered in one task.
    """
    o = _with_outlet(t, current_orders(t), ["chain_id", "pickup_sla", "delivered_sla"])
    met_p = minutes_exact("order_time", "pickup_time") < _pickup_sla()
    met_d = minutes_exact("order_time", "delivered_time") < F.coalesce("delivered_sla", F.lit(DEFAULT_DELIVERED_SLA))
    both = F.coalesce(met_p, F.lit(False)) & F.coalesce(met_d, F.lit(False))
    delivered = (F.col("status") == 5) & F.col("delivered_time").isNotNull()
    return o.groupBy("chain_id", F.to_date("order_time").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("status") == 302).alias("cancelled"),
        (F.count_if(both) / F.count(F.lit(1))).alias("sla_met_share"),
        F.avg(F.when(delivered, minutes_exact("order_time", "delivered_time"))).alias("avg_delivery_minutes"),
    )


def chain_daily_scorecard(spark, root: str) -> DataFrame:
    """Daily scorecard per chain (see :func:`chain_daily_scorecard_view`)."""
    return chain_daily_scorecard_view(Tables(spark, root))


def top_riders_by_deliveries_view(t: Tables, top: int = 5) -> DataFrame:
    """The ``top`` riders of each zone by delivered orders (ties: lower rider id)."""
    o = current_orders(t).where((F.col("status") == 5) & F.col("cluster_id").isNotNull()
                                & F.col("rider_id").isNotNull())
    per_rider = o.groupBy("cluster_id", "rider_id").agg(F.count(F.lit(1)).alias("delivered"))
    w = Window.partitionBy("cluster_id").orderBy(F.col("delivered").desc(), F.col("rider_id").asc())
    ranked = per_rider.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("cluster_id", "rank", "rider_id", "delivered")


def top_riders_by_deliveries(spark, root: str) -> DataFrame:
    """Top riders per zone (see :func:`top_riders_by_deliveries_view`)."""
    return top_riders_by_deliveries_view(Tables(spark, root))


def top_outlets_by_late_pickups_view(t: Tables, top: int = 10) -> DataFrame:
    """The ``top`` outlets by pickup SLA misses (ties: lower outlet id)."""
    o = _with_outlet(t, current_orders(t), ["chain_id", "pickup_sla"])
    miss = F.col("pickup_time").isNull() | (minutes_exact("order_time", "pickup_time") >= _pickup_sla())
    per_outlet = o.groupBy("seller_id", "chain_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(miss).alias("misses"))
    order = [F.col("misses").desc(), F.col("seller_id").asc()]
    best = per_outlet.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "seller_id", "chain_id",
                       "orders", "misses", (F.col("misses") / F.col("orders")).alias("miss_rate"))


def top_outlets_by_late_pickups(spark, root: str) -> DataFrame:
    """Outlets with the most pickup SLA misses (see :func:`top_outlets_by_late_pickups_view`)."""
    return top_outlets_by_late_pickups_view(Tables(spark, root))


def payment_mode_daily_view(t: Tables) -> DataFrame:
    """Per scheduled date and payment mode: orders, total amount and delivered amount."""
    o = current_orders(t)
    zero = F.lit(0).cast("decimal(22,2)")
    return o.groupBy(F.to_date("scheduled_time").alias("order_date"), "payment_mode").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").cast("decimal(22,2)").alias("amount"),
        F.coalesce(F.sum(F.when(F.col("status") == 5, F.col("amount"))), zero).cast("decimal(22,2)")
        .alias("delivered_amount"),
    )


def payment_mode_daily(spark, root: str) -> DataFrame:
    """Order value per day and payment mode (see :func:`payment_mode_daily_view`)."""
    return payment_mode_daily_view(Tables(spark, root))


def rider_issue_counts_view(t: Tables) -> DataFrame:
    """Per zone and issue code: orders and distinct riders involved."""
    o = current_orders(t).where(F.col("issue").isNotNull() & (F.col("issue") != 0))
    return o.groupBy("cluster_id", "issue").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("rider_id").alias("riders"),
    ).select("cluster_id", "issue", decode("issue", cb.ORDER_ISSUE).alias("issue_str"), "orders", "riders")


def rider_issue_counts(spark, root: str) -> DataFrame:
    """Order issues per zone (see :func:`rider_issue_counts_view`)."""
    return rider_issue_counts_view(Tables(spark, root))


def _checks_with_orders(t: Tables) -> DataFrame:
    o = current_orders(t, t.code_checks.select(F.col("order_id").alias("id"))).select(F.col("id").alias("order_id"), "rider_id", "cluster_id", "scheduled_time",
                                 F.col("fixes").getField("delivered_lat").alias("drop_lat"),
                                 F.col("fixes").getField("delivered_lng").alias("drop_lng"))
    return t.code_checks.join(o, "order_id")


def code_verification_rate_view(t: Tables) -> DataFrame:
    """Per zone and scheduled date: code checks, SMS sent, codes verified and the rate."""
    c = _checks_with_orders(t)
    return c.groupBy("cluster_id", F.to_date("scheduled_time").alias("order_date")).agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("is_sms_sent") == 1).alias("sms_sent"),
        F.count_if(F.col("is_verified") == 1).alias("verified"),
        (F.count_if(F.col("is_verified") == 1) / F.count(F.lit(1))).alias("verified_rate"),
    )


def code_verification_rate(spark, root: str) -> DataFrame:
    """Delivery-code verification rate (see :func:`code_verification_rate_view`)."""
    return code_verification_rate_view(Tables(spark, root))


def verification_distance_outliers_view(t: Tables, limit_m: float = 500.0) -> DataFrame:
    """Verified deliveries whose code was confirmed more than ``limit_m`` from the drop fix."""
    c = _checks_with_orders(t).where(
        (F.col("is_verified") == 1) & nonzero_point("latitude", "longitude") & nonzero_point("drop_lat", "drop_lng"))
    c = c.withColumn("distance_m", great_circle_m("latitude", "longitude", "drop_lat", "drop_lng"))
    return c.where(F.col("distance_m") > limit_m).select(
        "order_id", "rider_id", "cluster_id", "timestamp_verified", "distance_m")


def verification_distance_outliers(spark, root: str) -> DataFrame:
    """Codes confirmed far from the drop (see :func:`verification_distance_outliers_view`)."""
    return verification_distance_outliers_view(Tables(spark, root))


def order_stage_distances_view(t: Tables) -> DataFrame:
    """Per delivered order: straight-line pickup-to-drop distance against the invoiced distance."""
    fx = F.col("fixes")
    o = current_orders(t).where(
        (F.col("status") == 5) & F.col("invoice").isNotNull() & fx.isNotNull()
        & fx.getField("pickup_long").isNotNull() & fx.getField("delivered_lng").isNotNull()
        & valid_fix(fx.getField("pickup_lat")) & fx.getField("delivered_lat").isNotNull()
        & (fx.getField("delivered_lat") != 0))
    gps_km = great_circle_m(fx.getField("pickup_lat"), fx.getField("pickup_long"),
                            fx.getField("delivered_lat"), fx.getField("delivered_lng")) / 1000.0
    o = o.select(F.col("id").alias("order_id"), "cluster_id", gps_km.alias("gps_km"),
                 F.col("invoice").getField("distance").alias("invoice_km"))
    return o.withColumn("ratio", F.when(F.col("gps_km") == 0, F.lit(None).cast("double"))
                        .otherwise(F.col("invoice_km") / F.col("gps_km")))


def order_stage_distances(spark, root: str) -> DataFrame:
    """GPS against invoiced distance (see :func:`order_stage_distances_view`)."""
    return order_stage_distances_view(Tables(spark, root))


def pickup_address_drift_view(t: Tables, far_m: float = 200.0) -> DataFrame:
    """Per outlet: pickups, mean and largest distance of pickup fixes from its address, and the far share."""
    fx = F.col("fixes")
    o = current_orders(t).where(valid_fix(fx.getField("pickup_lat")) & fx.getField("pickup_long").isNotNull())
    s = t.outlets.where(F.col("address_lat").isNotNull() & F.col("address_lng").isNotNull()).select(
        F.col("id").alias("seller_id"), "address_lat", "address_lng")
    d = great_circle_m("address_lat", "address_lng", fx.getField("pickup_lat"), fx.getField("pickup_long"))
    v = o.join(s, "seller_id").withColumn("__d", d)
    return v.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("pickups"), F.avg("__d").alias("avg_distance_m"),
        F.max("__d").alias("max_distance_m"),
        (F.count_if(F.col("__d") > far_m) / F.count(F.lit(1))).alias("far_share"))


def pickup_address_drift(spark, root: str) -> DataFrame:
    """Pickup fixes against outlet addresses (see :func:`pickup_address_drift_view`)."""
    return pickup_address_drift_view(Tables(spark, root))


def stage_duration_quantiles_view(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Per chain: delivered orders and approximate median and 90th percentile of delivery minutes.

    ``percentile_approx`` keeps a bounded sketch per chain (rank error about
    1/accuracy of the chain's orders), merged across partitions.
    """
    o = _with_outlet(t, current_orders(t).where((F.col("status") == 5) & F.col("delivered_time").isNotNull()),
                     ["chain_id"])
    x = minutes_exact("order_time", "delivered_time")
    return o.groupBy("chain_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx(x, 0.5, accuracy).alias("p50"),
        F.percentile_approx(x, 0.9, accuracy).alias("p90"))


def stage_duration_quantiles(spark, root: str) -> DataFrame:
    """Delivery-minute quantiles per chain (see :func:`stage_duration_quantiles_view`)."""
    return stage_duration_quantiles_view(Tables(spark, root))

