"""Order views: the live order monitor, stage-time plausibility, SLA
compliance, the grocery slot tracker, the fix-location audit and the
delivery-code verification view.

Views that keep "the latest passing version" of an order evaluate their
filters on every saved version and then keep each order's newest passing
version.  That is exactly what an incremental run produces when it upserts
each batch by order id with the newest ``last_updated`` winning: an order
enters once it passes and is never removed.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import REFERENCE_CLOCK
from ..functions import codebooks as cb
from ..functions.exprs import (contains_any, contains_none, decode, geo_point, great_circle_m, in_range,
                               minutes_exact, minutes_rounded, minutes_truncated, on_day, valid_fix)
from ..functions.rules import (CLEAN_RANGES, DEFAULT_DELIVERED_SLA, DEFAULT_PICKUP_SLA, assigned_flag,
                               delivery_slot, order_tracker)
from ..operators.aggregates import call_stats
from ..operators.latest import current_versions, distinct_by
from ..operators.positions import latest_fresh_ping
from ..sources.tables import Tables
from .common import as_datetime, clock, current_orders, outlets_dim, riders_dim, zones_dim

#: Chains left out of the stage-time plausibility view.
CLEAN_EXCLUDED_CHAINS = (85, 1662, 1717)
#: Zone-name fragments left out of the stage-time plausibility view.
CLEAN_EXCLUDED_ZONES = ("test", "hub", "quikmart")
#: The grocery chain followed by the slot tracker.
SLOT_CHAIN = 85
#: Zone-name fragments the location audit covers by default.
AUDIT_ZONES = ("alder", "birch", "cedar", "dunmore", "elm")
#: Distance limits of the location audit, in metres.
PICKUP_LIMIT_M = 200.0
DROP_LIMIT_M = 1000.0


def _latest_passing(versions: DataFrame) -> DataFrame:
    return current_versions(versions)


def _all_true(conditions):
    out = conditions[0]
    for c in conditions[1:]:
        out = out & c
    return out


def _yes_no(flag: str):
    return F.when(F.col(flag) == 1, F.lit("YES")).otherwise(F.lit("NO"))


def _fix(name: str):
    return F.col("fixes").getField(name)


# ---------------------------------------------------------------- decode

def decode_order_codes_view(t: Tables) -> DataFrame:
    """Every current order's codes with their labels."""
    o = current_orders(t)
    return o.select(
        F.col("id").alias("order_id"),
        "status",
        decode("status", cb.ORDER_STATUS).alias("status_str"),
        decode("payment_mode", cb.PAYMENT_MODE).alias("payment_mode_str"),
        decode("issue", cb.ORDER_ISSUE).alias("issue_str"),
        decode("cancel_reason", cb.CANCEL_REASON).alias("cancel_reason_str"),
        decode("source", cb.ORDER_SOURCE).alias("source_str"),
    )


def decode_order_codes(spark, root: str) -> DataFrame:
    """Decode status, payment mode, issue, cancel reason and source of every current order."""
    return decode_order_codes_view(Tables(spark, root))


# ---------------------------------------------------------------- clean orders

def clean_orders_view(t: Tables, as_of=REFERENCE_CLOCK, versions: DataFrame | None = None) -> DataFrame:
    """Whether each stage of today's orders took a plausible number of minutes.

    Orders scheduled on ``as_of``'s UTC day with status < 10, not e-commerce,
    whose outlet, zone, rider and rider profile exist, outside the excluded
    chains and zones.  Durations are whole minutes after scheduling; each
    stage is clean inside its range and ``cleanorders`` when all four are.
    """
    as_of = as_datetime(as_of)
    o = (versions if versions is not None else t.delivery_orders).where(
        on_day("scheduled_time", as_of.date()) & (F.col("status") < 10) & (F.col("source") != 9))
    s = outlets_dim(t).where(~F.col("s_chain_id").isin(*CLEAN_EXCLUDED_CHAINS))
    z = zones_dim(t).where(contains_none("z_cluster_name", CLEAN_EXCLUDED_ZONES))
    r = riders_dim(t).where(F.col("r_has_profile"))
    v = (o.join(s, o.seller_id == s.s_id)
         .join(z, o.cluster_id == z.z_id)
         .join(r, o.rider_id == r.r_id))
    v = _latest_passing(v)
    dur = {stage: minutes_truncated("scheduled_time", f"{stage}_time") for stage in CLEAN_RANGES}
    flags = {stage: in_range(dur[stage], *CLEAN_RANGES[stage]) for stage in CLEAN_RANGES}
    order_date = F.to_date("scheduled_time")
    return v.select(
        F.col("id").alias("order_id"), "status", "source", "seller_id",
        F.col("s_outlet_name").alias("outlet_name"),
        F.col("z_city").alias("city"),
        F.col("z_operational_city").alias("operational_city"),
        "cluster_id",
        F.col("z_cluster_name").alias("cluster_name"),
        order_date.alias("order_date"),
        F.date_format(order_date, "EEEE").alias("day"),
        "rider_id",
        F.col("r_rider_name").alias("rider_name"),
        F.col("r_allotted_phone").alias("allotted_phone"),
        F.concat("house_number", "locality").alias("address"),
        "amount", "scheduled_time", "allot_time", "accept_time", "pickup_time", "delivered_time", "last_updated",
        *[dur[s_].alias(f"{s_}duration") for s_ in CLEAN_RANGES],
        *[flags[s_].alias(f"{s_}clean") for s_ in CLEAN_RANGES],
        F.when(_all_true([flags[s_] == 1 for s_ in CLEAN_RANGES]), F.lit(1)).otherwise(F.lit(0)).alias("cleanorders"),
    )


def clean_orders(spark, root: str, as_of=REFERENCE_CLOCK) -> DataFrame:
    """Stage-time plausibility flags for today's orders (see :func:`clean_orders_view`)."""
    return clean_orders_view(Tables(spark, root), as_of)


# ---------------------------------------------------------------- SLA

def order_sla_view(t: Tables, as_of=REFERENCE_CLOCK, versions: DataFrame | None = None,
                   calls: DataFrame | None = None) -> DataFrame:
    """SLA compliance of today's orders, with their call counts.

    Orders placed on ``as_of``'s UTC day whose zone and outlet exist; rider,
    SLA and calls are optional.  An order meets an SLA when the stage took
    strictly fewer fractional minutes after ``order_time`` than the chain's
    SLA (15 and 45 minutes when the chain has none).  Calls are aggregated
    per order before the join, and only for the orders in the view.
    """
    as_of = as_datetime(as_of)
    o = (versions if versions is not None else t.delivery_orders).where(on_day("order_time", as_of.date()))
    s = outlets_dim(t)
    z = zones_dim(t)
    r = riders_dim(t)
    v = o.join(s, o.seller_id == s.s_id).join(z, o.cluster_id == z.z_id)
    v = _latest_passing(v)
    v = v.join(r, v.rider_id == r.r_id, "left")
    calls = calls if calls is not None else t.order_calls
    # Only the calls of orders that can be in the view; the keys come from the
    # day's versions (a pushed-down range scan), not from the finished view.
    calls = calls.join(o.select(F.col("id").alias("order_id")).distinct(), "order_id", "left_semi")
    stats = call_stats(distinct_by(calls, "id"))
    v = v.join(stats, v.id == stats.order_id, "left")
    pickup_sla = F.coalesce(F.col("s_pickup_sla"), F.lit(DEFAULT_PICKUP_SLA))
    delivered_sla = F.coalesce(F.col("s_delivered_sla"), F.lit(DEFAULT_DELIVERED_SLA))
    met_p = F.when(minutes_exact("order_time", "pickup_time") < pickup_sla, F.lit(1)).otherwise(F.lit(0))
    met_d = F.when(minutes_exact("order_time", "delivered_time") < delivered_sla, F.lit(1)).otherwise(F.lit(0))
    return v.select(
        v.id.alias("order_id"),
        F.to_date("order_time").alias("order_date"),
        "seller_id",
        F.col("s_outlet_name").alias("outlet_name"),
        F.col("s_chain_id").alias("chain_id"),
        "cluster_id",
        F.col("z_cluster_name").alias("cluster_name"),
        F.col("z_city").alias("city"),
        "rider_id",
        F.col("r_rider_name").alias("rider_name"),
        "order_time", "allot_time", "pickup_time", "delivered_time",
        pickup_sla.alias("pickup_sla"),
        delivered_sla.alias("delivered_sla"),
        "last_updated",
        F.coalesce("rider_calls", F.lit(0).cast("bigint")).alias("rider_calls"),
        F.coalesce("seller_calls", F.lit(0).cast("bigint")).alias("seller_calls"),
        "last_called_at",
        met_p.alias("met_pickup_sla"),
        met_d.alias("met_delivery_sla"),
        F.when((met_p == 1) & (met_d == 1), F.lit(1)).otherwise(F.lit(0)).alias("met_sla"),
    )


def order_sla(spark, root: str, as_of=REFERENCE_CLOCK) -> DataFrame:
    """SLA compliance and call counts of today's orders (see :func:`order_sla_view`)."""
    return order_sla_view(Tables(spark, root), as_of)


# ---------------------------------------------------------------- slot tracker

def slot_tracker_view(t: Tables, chain_id: int = SLOT_CHAIN, versions: DataFrame | None = None) -> DataFrame:
    """One chain's scheduled orders by local delivery slot, assignment and state.

    Orders of the chain whose ``awb`` mentions 'scheduled'; rider, profile and
    zone are optional.
    """
    o = (versions if versions is not None else t.delivery_orders).where(
        F.lower(F.col("awb")).contains("scheduled"))
    s = outlets_dim(t).where(F.col("s_chain_id") == chain_id)
    v = _latest_passing(o.join(s, o.seller_id == s.s_id))
    r = riders_dim(t)
    z = zones_dim(t)
    v = v.join(r, v.rider_id == r.r_id, "left").join(z, v.cluster_id == z.z_id, "left")
    return v.select(
        F.col("id").alias("order_id"),
        F.to_date("scheduled_time").alias("order_date"),
        "scheduled_time", "order_time", "coid",
        F.col("s_outlet_name").alias("outlet_name"),
        F.col("z_city").alias("city"),
        F.col("z_cluster_name").alias("cluster_name"),
        F.lit("--").alias("atl_th"),
        F.col("r_id").alias("rider_id"),
        F.col("r_rider_name").alias("rider_name"),
        F.col("r_allotted_phone").alias("allotted_phone"),
        "pickup_flag", "delivered_flag", "last_updated",
        assigned_flag("r_rider_name").alias("assigned"),
        delivery_slot("scheduled_time").alias("slots"),
        "status",
        decode("status", cb.ORDER_STATUS).alias("order_status_str"),
        order_tracker("status", "pickup_flag", "delivered_flag").alias("tracker"),
    )


def slot_tracker(spark, root: str) -> DataFrame:
    """The grocery chain's scheduled orders by slot and state (see :func:`slot_tracker_view`)."""
    return slot_tracker_view(Tables(spark, root))


# ---------------------------------------------------------------- location audit

def location_audit_view(t: Tables, zone_names=AUDIT_ZONES, versions: DataFrame | None = None) -> DataFrame:
    """Orders whose pickup fix is far from the outlet or whose drop fix is far from the address.

    Seller-sourced orders of active outlets in the audited zones (never hubs),
    with both fixes recorded and valid; distances are great-circle metres
    rounded to 2 decimals.
    """
    o = (versions if versions is not None else t.delivery_orders).where(
        (F.col("source") == 0) & F.col("fixes").isNotNull()
        & valid_fix("fixes.pickup_lat") & valid_fix("fixes.delivered_lat"))
    s = outlets_dim(t).where(F.col("s_status") == 1)
    z = zones_dim(t).where(contains_any("z_cluster_name", zone_names) & contains_none("z_cluster_name", ["hub"]))
    r = riders_dim(t).where(F.col("r_has_profile"))
    v = (o.join(s, o.seller_id == s.s_id).join(z, o.cluster_id == z.z_id).join(r, o.rider_id == r.r_id)
         .where((F.col("s_outlet_name").isNotNull() & contains_none("s_outlet_name", ["basket"]))
                | F.lower(F.col("awb")).contains("express")))
    pickup_m = F.round(great_circle_m("s_address_lat", "s_address_lng", "fixes.pickup_lat", "fixes.pickup_long"), 2)
    drop_m = F.round(great_circle_m("latitude", "longitude", "fixes.delivered_lat", "fixes.delivered_lng"), 2)
    v = (v.withColumn("seller_to_pickup_distance_m", pickup_m)
         .withColumn("locality_to_delivered_distance_m", drop_m)
         .where((F.col("seller_to_pickup_distance_m") > PICKUP_LIMIT_M)
                | (F.col("locality_to_delivered_distance_m") > DROP_LIMIT_M)))
    v = _latest_passing(v)
    return v.select(
        F.col("id").alias("order_id"),
        F.col("s_outlet_name").alias("outlet_name"),
        "source", "amount",
        F.col("z_cluster_name").alias("cluster_name"),
        F.col("z_operational_city").alias("operational_city"),
        "rider_id", "locality",
        F.col("r_rider_name").alias("rider_name"),
        F.col("r_allotted_phone").alias("allotted_phone"),
        "last_updated",
        F.col("scheduled_time").alias("order_time"),
        "allot_time", "pickup_time", "delivered_time",
        "seller_to_pickup_distance_m", "locality_to_delivered_distance_m",
    )


def location_audit(spark, root: str) -> DataFrame:
    """Orders with pickup or drop fixes far from where they should be (see :func:`location_audit_view`)."""
    return location_audit_view(Tables(spark, root))


# ---------------------------------------------------------------- delivery-code verification

def otp_verification_view(t: Tables, as_of=REFERENCE_CLOCK, cursor=None) -> DataFrame:
    """Delivery-code status per order, with the verification distance and stage minutes.

    One row per code check whose order's current version has fixes and whose
    outlet, rider, profile and zone exist.  Minutes are whole seconds / 60
    rounded half away from zero; the clock is ``as_of``.

    With a ``cursor`` the result is what one refresh re-reads: checks changed
    after the cursor, plus today's still-open checks (unverified with app
    version 18-29, or app version 30 and up with the order in status 0-4 or
    8), whose ages keep moving with the clock.
    """
    as_of = as_datetime(as_of)
    now = clock(as_of)
    c = t.code_checks
    o = current_orders(t, c.select(F.col("order_id").alias("id"))).where(F.col("fixes").isNotNull())
    s = outlets_dim(t)
    z = zones_dim(t)
    r = riders_dim(t).where(F.col("r_has_profile"))
    c = c.select(*[F.col(x).alias("c_" + x) for x in c.columns])
    v = (c.join(o, c.c_order_id == o.id).join(s, o.seller_id == s.s_id)
         .join(r, o.rider_id == r.r_id).join(z, o.cluster_id == z.z_id))
    if cursor is not None:
        today = on_day("order_time", as_of.date())
        v = v.where((F.col("c_timestamp_updated") > clock(cursor))
                    | (today & (F.col("c_is_verified") == 0) & F.col("r_version").between(18, 29))
                    | (today & (F.col("r_version") >= 30) & F.col("status").isin(0, 1, 2, 3, 4, 8)))
    return v.select(
        F.col("c_order_id").alias("order_id"),
        F.col("s_outlet_name").alias("outlet_name"),
        "amount", "status", "source",
        F.col("s_chain_id").alias("chain_id"),
        F.col("c_receiver_mobile").alias("receiver_mobile"),
        _yes_no("c_is_sms_sent").alias("sms_sent"),
        _yes_no("c_is_verified").alias("is_verified_str"),
        F.col("c_otp").alias("otp"),
        F.col("c_attempts_total").alias("attempts_total"),
        F.col("c_attempts_resend").alias("attempts_resend"),
        "rider_id",
        F.col("r_rider_name").alias("rider_name"),
        F.col("r_allotted_phone").alias("allotted_phone"),
        F.col("r_personal_phone").alias("personal_phone"),
        F.col("c_is_verified").alias("is_verified"),
        F.col("c_acknowledgement_recvd").alias("acknowledgement_recvd"),
        "cluster_id",
        F.col("z_cluster_name").alias("cluster_name"),
        "scheduled_time", "allot_time", "accept_time", "pickup_time", "delivered_time",
        F.col("c_timestamp_verified").alias("verified_time"),
        F.col("c_timestamp_updated").alias("timestamp_updated"),
        F.col("r_version").alias("app_version"),
        F.round(great_circle_m("c_latitude", "c_longitude", "fixes.delivered_lat", "fixes.delivered_lng"), 2)
        .alias("del_vrfy_dist_m"),
        minutes_rounded("scheduled_time", now).alias("time_past_scheduling"),
        minutes_rounded("scheduled_time", "allot_time").alias("time_to_allot"),
        minutes_rounded("allot_time", "accept_time").alias("time_to_accept"),
        minutes_rounded("scheduled_time", "pickup_time").alias("time_to_pickup"),
        minutes_rounded("scheduled_time", now).alias("time_to_verify"),
        minutes_rounded("scheduled_time", "delivered_time").alias("time_to_deliver"),
    )


def otp_verification(spark, root: str, as_of=REFERENCE_CLOCK) -> DataFrame:
    """Delivery-code verification per order at the clock (see :func:`otp_verification_view`)."""
    return otp_verification_view(Tables(spark, root), as_of)


# ---------------------------------------------------------------- order monitor

MONITOR_FRESHNESS = timedelta(minutes=15)


def order_monitor_view(t: Tables, as_of=REFERENCE_CLOCK, versions: DataFrame | None = None,
                       pings: DataFrame | None = None) -> DataFrame:
    """Wide live view of each order with decoded codes, dimensions, stage fixes,
    invoice and the rider's fresh GPS position.

    Orders whose rider exists and whose zone exists and is not a test zone;
    the outlet is optional.  The live position is the rider's newest ping no
    older than 15 minutes at ``as_of``.
    """
    as_of = as_datetime(as_of)
    o = versions if versions is not None else t.delivery_orders
    r = riders_dim(t)
    z = zones_dim(t).where(contains_none("z_cluster_name", ["test"]))
    v = _latest_passing(o.join(r, o.rider_id == r.r_id).join(z, o.cluster_id == z.z_id))
    s = outlets_dim(t)
    v = v.join(s, v.seller_id == s.s_id, "left")
    # Top-1 needs no de-duplication (copies tie), so the freshness range
    # reaches the ping scan and only the last minutes of pings are read.
    pings = pings if pings is not None else t.rider_pings
    fresh = latest_fresh_ping(pings, as_of, MONITOR_FRESHNESS)
    fresh = fresh.select(F.col("rider_id").alias("p_rider_id"),
                         F.col("update_timestamp").alias("ld_update_timestamp"),
                         geo_point("latitude", "longitude").alias("rider_location"))
    v = v.join(fresh, v.rider_id == fresh.p_rider_id, "left")
    return v.select(
        F.col("id").alias("order_id"),
        F.col("status").alias("order_status"),
        decode("status", cb.ORDER_STATUS).alias("order_status_str"),
        "payment_mode", decode("payment_mode", cb.PAYMENT_MODE).alias("payment_mode_str"),
        "issue", decode("issue", cb.ORDER_ISSUE).alias("issue_str"),
        "cancel_reason", decode("cancel_reason", cb.CANCEL_REASON).alias("cancel_reason_str"),
        "source", decode("source", cb.ORDER_SOURCE).alias("source_str"),
        "amount", "locality", "coid",
        F.to_date("order_time").alias("order_date"),
        "order_time", "scheduled_time", "allot_time", "accept_time", "pickup_time", "delivered_time",
        "last_updated", "accepted_flag", "pickup_flag", "delivered_flag",
        "seller_id",
        F.col("s_outlet_name").alias("outlet_name"),
        F.col("s_status").alias("seller_status"),
        decode("s_status", cb.ACCOUNT_STATUS).alias("seller_status_str"),
        F.col("s_outlet_status").alias("outlet_status"),
        decode("s_outlet_status", cb.OUTLET_STATUS).alias("outlet_status_str"),
        F.col("s_category").alias("seller_category"),
        F.col("s_chain_id").alias("chain_id"),
        F.col("s_chain_name").alias("chain_name"),
        "cluster_id",
        F.col("z_cluster_name").alias("cluster_name"),
        F.col("z_city").alias("seller_city"),
        "rider_id",
        F.col("r_profile_id").alias("rider_profile_id"),
        F.col("r_rider_name").alias("rider_name"),
        F.col("r_allotted_phone").alias("rider_allotted_phone"),
        F.col("r_status").alias("rider_status"),
        decode("r_status", cb.ACCOUNT_STATUS).alias("rider_status_str"),
        F.col("r_rider_status").alias("rider_state"),
        decode("r_rider_status", cb.RIDER_STATE).alias("rider_state_str"),
        geo_point(_fix("pickup_lat"), _fix("pickup_long")).alias("rider_pickup_location"),
        geo_point(_fix("delivered_lat"), _fix("delivered_lng")).alias("rider_delivered_location"),
        geo_point(_fix("arrival_lat"), _fix("arrival_lng")).alias("rider_arrival_location"),
        geo_point(_fix("acceptance_lat"), _fix("acceptance_long")).alias("rider_accept_location"),
        _fix("arrival_time").alias("rider_arrival_time"),
        F.col("invoice").getField("final_charge").alias("final_charge"),
        F.col("invoice").getField("distance").alias("invoice_distance"),
        "ld_update_timestamp", "rider_location",
    )


def order_monitor(spark, root: str, as_of=REFERENCE_CLOCK) -> DataFrame:
    """The wide live order view (see :func:`order_monitor_view`)."""
    return order_monitor_view(Tables(spark, root), as_of)
