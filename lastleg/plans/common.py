"""Shared building blocks of the views: dimension projections and clocks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import full_name, on_day, ts_literal
from ..operators.latest import current_versions, distinct_by
from ..sources.tables import Tables


def as_datetime(as_of) -> datetime:
    return datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of


def clock(as_of) -> F.Column:
    """The view's clock as a timestamp literal; views never read the wall clock."""
    return ts_literal(as_datetime(as_of))


def zones_dim(t: Tables, prefix: str = "z_") -> DataFrame:
    """Zones with prefixed columns.  The planner broadcasts the table from its measured size."""
    z = t.zones
    return z.select(*[F.col(c).alias(prefix + c) for c in z.columns])


def outlets_dim(t: Tables, prefix: str = "s_") -> DataFrame:
    """Outlets with prefixed columns; the planner decides broadcast from their measured size."""
    s = t.outlets
    return s.select(*[F.col(c).alias(prefix + c) for c in s.columns])


def riders_dim(t: Tables, prefix: str = "r_") -> DataFrame:
    """Riders with their profile flattened and prefixed.

    ``r_has_profile`` tells a rider with a profile from one without, and
    ``r_rider_name`` is ``first last`` (null when either part is null).
    """
    r = t.riders
    p = F.col("profile")
    return r.select(
        F.col("id").alias(prefix + "id"),
        F.col("profile_id").alias(prefix + "profile_id"),
        F.col("cluster_id").alias(prefix + "cluster_id"),
        F.col("allotted_phone").alias(prefix + "allotted_phone"),
        F.col("status").alias(prefix + "status"),
        F.col("rider_status").alias(prefix + "rider_status"),
        F.col("version").alias(prefix + "version"),
        F.col("date_of_join").alias(prefix + "date_of_join"),
        p.isNotNull().alias(prefix + "has_profile"),
        p.getField("first_name").alias(prefix + "first_name"),
        p.getField("last_name").alias(prefix + "last_name"),
        p.getField("role").alias(prefix + "role"),
        p.getField("shift_type").alias(prefix + "shift_type"),
        p.getField("personal_phone").alias(prefix + "personal_phone"),
        full_name(p.getField("first_name"), p.getField("last_name")).alias(prefix + "rider_name"),
    )


def current_orders(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """The current version of every order in the change log, or of the orders in ``ids`` (column ``id``).

    Restricting by ids first means only those orders' versions are shuffled
    to find the newest one.  When the tables carry a maintained
    ``current_orders`` table (see :class:`lastleg.streaming.events.CurrentOrdersJob`)
    it is read instead, and no window over the change log is needed.
    """
    if t.has_override("current_orders"):
        current = t["current_orders"]
        return current if ids is None else current.join(ids.select("id").distinct(), "id", "left_semi")
    log = t.delivery_orders
    if ids is not None:
        log = log.join(ids.select("id").distinct(), "id", "left_semi")
    return current_versions(log)


def current_orders_on_day(t: Tables, ts: str, day) -> DataFrame:
    """Current orders whose ``ts`` falls on ``day``.

    An order whose current version falls on the day has some version that
    does, so the log is first narrowed to the ids with a version on the day
    (a range scan Parquet can push down); the result is exact.
    """
    candidates = t.delivery_orders.where(on_day(ts, day)).select("id")
    return current_orders(t, candidates).where(on_day(ts, day))


def unique_calls(t: Tables) -> DataFrame:
    return distinct_by(t.order_calls, "id")


def unique_pings(t: Tables) -> DataFrame:
    return distinct_by(t.rider_pings, "id")


def unique_states(t: Tables) -> DataFrame:
    return distinct_by(t.shipment_states, "id")
