"""E-commerce shipment views: the lifecycle view, the state-log pivot, state
dwell times, delivery attempts and return rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import codebooks as cb
from ..functions.exprs import decode, minutes_exact
from ..operators import aggregates
from ..operators.sequence import day_bucket, with_neighbour
from ..sources.tables import Tables
from .common import unique_states

#: Log states that mean an out-for-delivery attempt, a failed attempt and a delivery.
ATTEMPT_STATE = 3
FAILED_STATES = (13, 14)
DELIVERED_STATE = 4
#: Shipment states that mean the parcel went back to the client.
RETURN_STATES = (16, 17)


def state_time_pivot_view(t: Tables, states: DataFrame | None = None) -> DataFrame:
    """One row per shipment in the log with the latest entry time of each of the twenty states."""
    return aggregates.state_time_pivot(states if states is not None else t.shipment_states, cb.SHIPMENT_STATE)


def state_time_pivot(spark, root: str) -> DataFrame:
    """The shipment state log pivoted to one row per shipment (see :func:`state_time_pivot_view`)."""
    return state_time_pivot_view(Tables(spark, root))


def assigned_shipments(shipments: DataFrame) -> DataFrame:
    """Shipments with a hub, a rider and a dispatch centre."""
    return shipments.where(F.col("hub_id").isNotNull() & F.col("rider_id").isNotNull()
                           & F.col("dispatch_center").isNotNull())


def shipment_lifecycle_view(t: Tables, shipments: DataFrame | None = None) -> DataFrame:
    """One wide row per assigned shipment with decoded state and the latest time it entered each state.

    Only the state log of the shipments in the result is pivoted (a semi-join
    restricts the log before the aggregation).
    """
    s = assigned_shipments(shipments if shipments is not None else t.shipments)
    log = t.shipment_states.join(s.select(F.col("id").alias("delivery_request_id")), "delivery_request_id",
                                 "left_semi")
    pivot = aggregates.state_time_pivot(log, cb.SHIPMENT_STATE).withColumnRenamed("delivery_request_id", "p_id")
    v = s.join(pivot, s.id == pivot.p_id, "left")
    state_cols = ["at_" + label.lower() for _, label in sorted(cb.SHIPMENT_STATE.items())]
    return v.select(
        F.col("id").alias("delivery_request_id"),
        "client_order_id", "awb_number", "customer_city", "customer_state", "cluster_id",
        "order_date", "scheduled_date", "order_status",
        decode("order_status", cb.SHIPMENT_STATE).alias("order_status_str"),
        "order_source",
        decode("order_source", cb.SHIPMENT_SOURCE).alias("order_source_str"),
        "creation_date", "last_updated", "client_id", "dispatch_center", "rider_id", "runsheet_id",
        "hub_name", "dispatch_center_name",
        *state_cols,
    )


def shipment_lifecycle(spark, root: str) -> DataFrame:
    """The shipment lifecycle view (see :func:`shipment_lifecycle_view`)."""
    return shipment_lifecycle_view(Tables(spark, root))


def shipment_state_dwell_view(t: Tables) -> DataFrame:
    """Per state: how long shipments stay in it before the next logged state.

    The next row of a shipment's log is found per day first and across day
    edges second, so a shipment with an enormous log never fills one task.
    """
    log = unique_states(t).select("delivery_request_id", "id", "new_state", "action_time")
    log = with_neighbour(log, "delivery_request_id", ["action_time", "id"], ["action_time"],
                         day_bucket("action_time"), "next")
    dwell = minutes_exact("action_time", "next_action_time")
    return (log.where(F.col("next_action_time").isNotNull())
            .groupBy("new_state").agg(F.count(F.lit(1)).alias("steps"),
                                      F.avg(dwell).alias("avg_dwell_minutes"),
                                      F.max(dwell).alias("max_dwell_minutes")))


def shipment_state_dwell(spark, root: str) -> DataFrame:
    """Dwell time per shipment state (see :func:`shipment_state_dwell_view`)."""
    return shipment_state_dwell_view(Tables(spark, root))


def shipment_attempt_outcomes_view(t: Tables) -> DataFrame:
    """Per shipment: delivery attempts, failed attempts, delivery and first-attempt success."""
    s = F.col("new_state")
    agg = unique_states(t).groupBy("delivery_request_id").agg(
        F.count_if(s == ATTEMPT_STATE).alias("attempts"),
        F.count_if(s.isin(*FAILED_STATES)).alias("failed"),
        F.bool_or(s == DELIVERED_STATE).alias("delivered"),
    )
    return agg.withColumn("first_attempt_success", F.col("delivered") & (F.col("attempts") == 1))


def shipment_attempt_outcomes(spark, root: str) -> DataFrame:
    """Delivery attempts per shipment (see :func:`shipment_attempt_outcomes_view`)."""
    return shipment_attempt_outcomes_view(Tables(spark, root))


def shipment_rto_rate_by_client_view(t: Tables) -> DataFrame:
    """Per client: shipments, those that went back to the client, and the share."""
    returned_log = (t.shipment_states.where(F.col("new_state").isin(*RETURN_STATES))
                    .select(F.col("delivery_request_id").alias("r_id")).distinct())
    s = t.shipments.join(returned_log, t.shipments.id == returned_log.r_id, "left")
    returned = F.col("order_status").isin(*RETURN_STATES) | F.col("r_id").isNotNull()
    return s.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(returned).alias("returned"),
        (F.count_if(returned) / F.count(F.lit(1))).alias("rto_rate"),
    )


def shipment_rto_rate_by_client(spark, root: str) -> DataFrame:
    """Return-to-client rate per client (see :func:`shipment_rto_rate_by_client_view`)."""
    return shipment_rto_rate_by_client_view(Tables(spark, root))
