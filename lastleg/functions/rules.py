"""Business rules of the views, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .exprs import col, contains_any, minutes_exact

#: Local delivery slots of the grocery slot tracker: label, first and last
#: local time of day (both inclusive, whole seconds since midnight).
DELIVERY_SLOTS = [
    ("S1 (07:00am-09:30am)", "07:00:00", "09:29:00"),
    ("S2 (09:30am-12:00pm)", "09:30:00", "12:00:00"),
    ("S3 (5:00pm-07:30pm)", "17:00:00", "19:29:00"),
    ("S4 (7:30pm-10:00pm)", "19:30:00", "22:00:00"),
]
SLOT_ZONE = "Asia/Kolkata"

#: Plausible whole minutes after scheduling for each stage, both ends inclusive.
CLEAN_RANGES = {"allot": (0, 30), "accept": (0, 30), "pickup": (3, 50), "delivered": (10, 90)}

#: Default chain SLAs in minutes when a chain has none.
DEFAULT_PICKUP_SLA = 15
DEFAULT_DELIVERED_SLA = 45

#: Placeholder rider names mean the order is not really assigned.
PLACEHOLDER_NAMES = ("dummy", "shadow")


def _seconds(hms: str) -> int:
    h, m, s = (int(p) for p in hms.split(":"))
    return h * 3600 + m * 60 + s


def local_seconds_of_day(ts: Column | str, zone: str = SLOT_ZONE) -> Column:
    """Seconds since local midnight of a UTC wall-clock time."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), col(ts))
    return F.hour(local) * 3600 + F.minute(local) * 60 + F.second(local)


def delivery_slot(ts: Column | str, slots=DELIVERY_SLOTS, zone: str = SLOT_ZONE, other: str = "other") -> Column:
    """Label of the local delivery slot holding ``ts``, else ``other``."""
    t = local_seconds_of_day(ts, zone)
    expr = None
    for label, first, last in slots:
        cond = t.between(_seconds(first), _seconds(last))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(other))


def assigned_flag(rider_name: Column | str) -> Column:
    """'NO' when the rider name is a placeholder, else 'YES' (also for no rider)."""
    name = F.lower(col(rider_name))
    placeholder = contains_any(name, PLACEHOLDER_NAMES) | name.like("%big%basket%")
    return F.when(placeholder, F.lit("NO")).otherwise(F.lit("YES"))


def order_tracker(status: Column | str, pickup_flag: Column | str, delivered_flag: Column | str) -> Column:
    """Where a scheduled order is stuck: undelivered, unpicked or unassigned."""
    s, p, d = col(status), col(pickup_flag), col(delivered_flag)
    return (
        F.when(~s.isin(6, 302) & (p != 0) & (d == 0), F.lit("undelivered"))
        .when(~s.isin(0, 302) & (p == 0), F.lit("unpicked"))
        .when(s == 0, F.lit("unassigned"))
    )


#: Orders a day that a rider of each role is expected to take.
ORDER_QUOTAS = {"FT": 8, "PRT": 4}


def performance_tier(role: Column | str, orders: Column | str, quotas: dict[str, int] = ORDER_QUOTAS) -> Column:
    """Scorecard tier: whether today's orders reach the quota of the rider's role (null count, or a role without one: no orders)."""
    quota = F.create_map(*[F.lit(x) for pair in quotas.items() for x in pair])[col(role)]
    return (F.when(col(orders) >= quota, F.lit("performing"))
            .when(col(orders) < quota, F.lit("low_performing"))
            .otherwise(F.lit("no_orders")))


def shift_adherence(expected: Column | str, actual: Column | str, early: str, late: str,
                    tolerance_min: float = 15.0) -> Column:
    """``early`` when expected - actual >= tolerance, ``late`` when <= -tolerance, else ''."""
    gap = minutes_exact(actual, expected)
    return (F.when(gap >= tolerance_min, F.lit(early))
            .when(gap <= -tolerance_min, F.lit(late))
            .otherwise(F.lit("")))


def overdue_flag(expected: Column | str, actual: Column | str, as_of: Column,
                 grace_seconds: int = 15) -> Column:
    """'Not marked yet' when the clock is past the expected time by more than the grace and no punch exists."""
    late = F.timestamp_diff("MICROSECOND", col(expected), as_of) > grace_seconds * 1_000_000
    return F.when(late & col(actual).isNull(), F.lit("Not marked yet")).otherwise(F.lit(""))
