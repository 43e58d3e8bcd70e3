"""Support-ticket views: the recently closed ticket monitor, resolution times
and claims per rider."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import REFERENCE_CLOCK
from ..functions import codebooks as cb
from ..functions.exprs import decode, ts_literal
from ..sources.tables import Tables
from .common import as_datetime, outlets_dim, riders_dim, zones_dim

#: How far back the ticket monitor looks: closed after midnight this many days ago.
TICKET_LOOKBACK_DAYS = 7


def ticket_monitor_view(t: Tables, as_of=REFERENCE_CLOCK, lookback_days: int = TICKET_LOOKBACK_DAYS) -> DataFrame:
    """Tickets closed after midnight ``lookback_days`` before ``as_of``'s day, decoded and named."""
    day = as_datetime(as_of).date()
    bound = datetime(day.year, day.month, day.day) - timedelta(days=lookback_days)
    k = t.support_tickets.where(F.col("closed_date") > ts_literal(bound))
    z, s, r = zones_dim(t), outlets_dim(t), riders_dim(t)
    v = (k.join(z, k.cluster_id == z.z_id, "left").join(s, k.seller_id == s.s_id, "left")
         .join(r, k.rider_id == r.r_id, "left"))
    return v.select(
        F.col("id").alias("ticket_id"), "date_raised", F.col("date_raised").alias("order_date"),
        "status", decode("status", cb.TICKET_STATUS).alias("status_str"),
        "approved_date",
        "type_ticket", decode("type_ticket", cb.TICKET_TYPE).alias("type_ticket_str"),
        "flag", decode("flag", cb.TICKET_FLAG).alias("flag_str"),
        "closed_date",
        decode("expired", cb.TICKET_EXPIRED).alias("expired"),
        "rider_id", F.col("r_rider_name").alias("rider_name"),
        "seller_id", F.col("s_outlet_name").alias("outlet_name"),
        "amount", "cluster_id",
        F.col("z_cluster_name").alias("cluster_name"), F.col("z_city").alias("city"),
        "category_id", F.col("category").alias("description"),
    )


def ticket_monitor(spark, root: str, as_of=REFERENCE_CLOCK) -> DataFrame:
    """Recently closed tickets (see :func:`ticket_monitor_view`)."""
    return ticket_monitor_view(Tables(spark, root), as_of)


def category_key(text) -> F.Column:
    """Category text trimmed, inner space runs collapsed and lower-cased."""
    return F.lower(F.regexp_replace(F.trim(text), r" {2,}", " "))


def ticket_resolution_times_view(t: Tables) -> DataFrame:
    """Per category and ticket type: raised, closed, and mean and longest hours to close."""
    k = t.support_tickets
    hours = F.when(F.col("closed_date").isNotNull(),
                   F.timestamp_diff("MICROSECOND", F.col("date_raised"), F.col("closed_date")) / 3_600_000_000.0)
    return k.groupBy(category_key(F.col("category")).alias("category_key"), "type_ticket").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count("closed_date").alias("closed"),
        F.avg(hours).alias("avg_hours_to_close"),
        F.max(hours).alias("max_hours_to_close"),
    )


def ticket_resolution_times(spark, root: str) -> DataFrame:
    """Ticket resolution times (see :func:`ticket_resolution_times_view`)."""
    return ticket_resolution_times_view(Tables(spark, root))


def ticket_claims_by_rider_view(t: Tables) -> DataFrame:
    """Per rider: tickets raised, approved, pending and revoked, and the approved amount."""
    s = F.col("status")
    return t.support_tickets.where(F.col("rider_id").isNotNull()).groupBy("rider_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(s == 2).alias("approved"),
        F.count_if(s == 1).alias("pending"),
        F.count_if(s.isin(3, 4)).alias("revoked"),
        F.coalesce(F.sum(F.when(s == 2, F.col("amount"))), F.lit(0).cast("decimal(22,2)"))
        .cast("decimal(22,2)").alias("approved_amount"),
    )


def ticket_claims_by_rider(spark, root: str) -> DataFrame:
    """Ticket claims per rider (see :func:`ticket_claims_by_rider_view`)."""
    return ticket_claims_by_rider_view(Tables(spark, root))
