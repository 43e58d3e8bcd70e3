"""Grouped aggregates shared by several views.

Each is a ``groupBy().agg()``, which Spark plans as a partial aggregation
before the shuffle and a final one after it, so a hot key is combined on the
map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codebooks import ISSUE_COLUMNS


def call_stats(calls: DataFrame) -> DataFrame:
    """Per order: calls to the rider, calls to the seller and the last call time.

    ``calls`` must hold one row per call.  The callee is compared trimmed and
    case-insensitively; other callees count in neither total but their time
    still counts for ``last_called_at``.
    """
    callee = F.lower(F.trim(F.col("call_to")))
    return calls.groupBy("order_id").agg(
        F.count_if(callee == "rider").alias("rider_calls"),
        F.count_if(callee == "seller").alias("seller_calls"),
        F.max("created").alias("last_called_at"),
    )


def rider_order_counts(orders: DataFrame) -> DataFrame:
    """Per rider: orders, and those cancelled or rejected (status 302, 403 or 503)."""
    return (
        orders.where(F.col("rider_id").isNotNull())
        .groupBy("rider_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.count_if(F.col("status").isin(302, 403, 503)).alias("cancelled_order"),
        )
    )


def cluster_load(orders: DataFrame) -> DataFrame:
    """Per zone: orders, distinct riders, and orders per rider to one decimal (half up).

    The ratio is computed as a decimal so it rounds half up exactly; it is
    null when the zone has no rider.
    """
    agg = orders.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("cluster_orders"),
        F.count_distinct("rider_id").alias("cluster_riders"),
    )
    ratio = F.try_divide(F.col("cluster_orders").cast("decimal(20,0)"),
                         F.col("cluster_riders").cast("decimal(20,0)"))
    return agg.withColumn("cluster_avg", F.round(ratio, 1).cast("double"))


def issue_pivot(orders: DataFrame, key="rider_id", date_col: str = "order_date") -> DataFrame:
    """Per key and order-issue code 0-10: ``<issue>_count`` (null when zero) and
    ``<issue>_time`` (latest ``date_col``), always all 22 columns.

    Written as conditional aggregates over the fixed code list, so the pivot
    needs no pass to discover its values and keys with only unknown issues
    still get a row.
    """
    keys = [key] if isinstance(key, str) else list(key)
    aggs = []
    for code, name in enumerate(ISSUE_COLUMNS):
        hit = F.col("issue") == code
        aggs.append(F.max(F.when(hit, F.col(date_col))).alias(f"{name}_time"))
        aggs.append(F.nullif(F.count_if(hit), F.lit(0).cast("bigint")).alias(f"{name}_count"))
    return orders.groupBy(*keys).agg(*aggs)


def state_time_pivot(states: DataFrame, labels: dict, key: str = "delivery_request_id",
                     prefix: str = "at_") -> DataFrame:
    """One row per shipment with the latest ``action_time`` of each known state.

    ``labels`` maps state code to label; the output has exactly one column per
    label (``at_<label in lower case>``) in code order.  Unknown codes are
    ignored but their shipment still gets a row.
    """
    aggs = [
        F.max(F.when(F.col("new_state") == code, F.col("action_time"))).alias(prefix + label.lower())
        for code, label in sorted(labels.items())
    ]
    return states.groupBy(key).agg(*aggs)
