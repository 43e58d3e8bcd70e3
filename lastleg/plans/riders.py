"""Courier views: daily attendance, the performance scorecard, order counts,
zone load, issue pivots, attendance and shift reports, utilisation, tenure
and the rider-outlet pools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import REFERENCE_CLOCK
from ..functions import codebooks as cb
from ..functions.exprs import (contains_none, decode, geo_point, minutes_exact, on_day)
from ..functions.rules import overdue_flag, performance_tier, shift_adherence
from ..operators import aggregates
from ..operators.latest import latest_per_key
from ..operators.positions import last_ping_today
from ..sources.tables import Tables
from .common import as_datetime, clock, current_orders, current_orders_on_day, outlets_dim, riders_dim, zones_dim
from .pings import scorecard_distance_m

#: Zones left out of the attendance view by id.
ATTENDANCE_EXCLUDED_ZONES = (1, 19)
#: City covered by the scorecard and the zone-load figures.
SCORECARD_CITY = "NGT"
#: Late clock-in / early clock-out tolerance, minutes.
ADHERENCE_MINUTES = 15.0


def _day_marks(marks: DataFrame) -> DataFrame:
    """One attendance mark per rider and date: latest ``timestamp_updated``, then greatest id."""
    return latest_per_key(marks, ["rider_id", "attendancedate"], ["timestamp_updated", "id"])


# ---------------------------------------------------------------- counts and load

def todays_orders(t: Tables, as_of) -> DataFrame:
    """Current orders scheduled on ``as_of``'s UTC day."""
    return current_orders_on_day(t, "scheduled_time", as_datetime(as_of).date())


def rider_order_counts_view(t: Tables, as_of=REFERENCE_CLOCK, today: DataFrame | None = None) -> DataFrame:
    """Per rider: today's orders and how many were cancelled or rejected."""
    return aggregates.rider_order_counts(today if today is not None else todays_orders(t, as_of))


def rider_order_counts(spark, root: str, as_of=REFERENCE_CLOCK) -> DataFrame:
    """Today's order counts per rider (see :func:`rider_order_counts_view`)."""
    return rider_order_counts_view(Tables(spark, root), as_of)


def eligible_load_orders(t: Tables, as_of, city: str = SCORECARD_CITY, today: DataFrame | None = None) -> DataFrame:
    """Today's orders that count toward a zone's load.

    Zone in the city and not a test or hub zone; not e-commerce; outlet of a
    chain other than 85 with a name that does not mention 'reverse'; status
    0-6 or 8.
    """
    today = today if today is not None else todays_orders(t, as_of)
    o = today.where((F.col("source") != 9) & F.col("status").isin(0, 1, 2, 3, 4, 5, 6, 8))
    z = zones_dim(t).where((F.col("z_city") == city) & contains_none("z_cluster_name", ["test", "hub"]))
    s = outlets_dim(t).where((F.col("s_chain_id") != 85) & F.col("s_outlet_name").isNotNull()
                             & contains_none("s_outlet_name", ["reverse"]))
    return o.join(z, o.cluster_id == z.z_id, "left_semi").join(s, o.seller_id == s.s_id, "left_semi")


def cluster_load_view(t: Tables, as_of=REFERENCE_CLOCK, city: str = SCORECARD_CITY,
                      today: DataFrame | None = None) -> DataFrame:
    """Per zone: today's eligible orders, distinct riders and orders per rider."""
    return aggregates.cluster_load(eligible_load_orders(t, as_of, city, today))


def cluster_load(spark, root: str, as_of=REFERENCE_CLOCK) -> DataFrame:
    """Today's load per zone (see :func:`cluster_load_view`)."""
    return cluster_load_view(Tables(spark, root), as_of)


def issue_pivot_view(t: Tables, as_of=REFERENCE_CLOCK) -> DataFrame:
    """Per rider: today's count and latest date of orders for each issue code."""
    o = todays_orders(t, as_of).where(F.col("rider_id").isNotNull())
    return aggregates.issue_pivot(o.withColumn("order_date", F.to_date("scheduled_time")))


def issue_pivot(spark, root: str, as_of=REFERENCE_CLOCK) -> DataFrame:
    """Per-rider order-issue pivot for today (see :func:`issue_pivot_view`)."""
    return issue_pivot_view(Tables(spark, root), as_of)


# ---------------------------------------------------------------- attendance view

def rider_attendance_view(t: Tables, as_of=REFERENCE_CLOCK) -> DataFrame:
    """Today's attendance of each active rider.

    Status, adherence of the duty session's clock-in and clock-out to the
    expected shift, alerts for unpunched times, and today's order issues.
    """
    as_of = as_datetime(as_of)
    day = as_of.date()
    now = clock(as_of)
    marks = _day_marks(t.attendance_marks.where(F.col("attendancedate") == F.lit(day)))
    r = riders_dim(t).where((F.col("r_status") == 1) & contains_none("r_first_name", ["dummy"]))
    z = zones_dim(t).where(contains_none("z_cluster_name", ["hub"]) & ~F.col("z_id").isin(*ATTENDANCE_EXCLUDED_ZONES))
    sessions = latest_per_key(t.duty_sessions.where(on_day("in_time", day)), "rider_id", ["in_time", "id"])
    sessions = sessions.select(F.col("rider_id").alias("d_rider_id"), F.col("in_time").alias("onduty_time"),
                               F.col("out_time").alias("offduty_time"), "geofence_flag")
    v = (r.join(z, r.r_cluster_id == z.z_id).join(marks, r.r_id == marks.rider_id)
         .join(sessions, r.r_id == sessions.d_rider_id, "left"))
    issues = issue_pivot_view(t, as_of).withColumnRenamed("rider_id", "i_rider_id")
    v = v.join(issues, v.rider_id == issues.i_rider_id, "left")
    issue_cols = [c for name in cb.ISSUE_COLUMNS for c in (f"{name}_time", f"{name}_count")]
    return v.select(
        F.concat(F.col("rider_id").cast("string"), F.date_format("attendancedate", "yyyy-MM-dd")).alias("doc_id"),
        "rider_id",
        F.col("attendancedate").alias("order_date"),
        F.col("z_operational_city").alias("operational_city"),
        F.col("z_city").alias("seller_city"),
        F.col("z_cluster_name").alias("cluster_name"),
        F.col("r_rider_name").alias("rider_name"),
        F.col("r_allotted_phone").alias("allotted_phone"),
        "expected_intime", "actual_intime", "onduty_time", "expected_outtime", "actual_outtime", "offduty_time",
        decode("status", cb.ATTENDANCE_STATUS, cb.ATTENDANCE_DEFAULT).alias("attendance_status"),
        shift_adherence("expected_intime", "onduty_time", "Early Intime", "Late Intime").alias("intime_adherence"),
        shift_adherence("expected_outtime", "offduty_time", "Early outtime", "Late outtime").alias("outtime_adherence"),
        overdue_flag("expected_intime", "onduty_time", now).alias("intime_not_marked"),
        overdue_flag("expected_outtime", "offduty_time", now).alias("outtime_not_marked"),
        F.col("r_version").alias("app_version"),
        "geofence_flag", "timestamp_updated",
        *issue_cols,
    )


def rider_attendance(spark, root: str, as_of=REFERENCE_CLOCK) -> DataFrame:
    """Today's attendance view (see :func:`rider_attendance_view`)."""
    return rider_attendance_view(Tables(spark, root), as_of)


# ---------------------------------------------------------------- scorecard

def rider_performance_view(t: Tables, as_of=REFERENCE_CLOCK, city: str = SCORECARD_CITY,
                           team_leads: DataFrame | None = None) -> DataFrame:
    """Scorecard of each active rider of one city.

    Today's orders and tier, session state, today's attendance, the zone's
    load and the distance of today's last-arrived ping from the zone centre.
    ``team_leads`` (``cluster_name``, ``team_lead``) assigns zones to team
    leads by case-insensitive name; zones without one get null, and of several the
    first in the alphabet counts.
    """
    as_of = as_datetime(as_of)
    day = as_of.date()
    r = riders_dim(t).where((F.col("r_status") == 1) & contains_none("r_first_name", ["dummy"]))
    z = zones_dim(t).where((F.col("z_city") == city) & contains_none("z_cluster_name", ["test", "hub"]))
    v = r.join(z, r.r_cluster_id == z.z_id)
    # Today's current orders feed both the rider's counts and the zone's load:
    # built once, so both branches share one shuffle of the change log.
    today = todays_orders(t, as_of)
    counts = rider_order_counts_view(t, as_of, today).withColumnRenamed("rider_id", "c_rider_id")
    open_today = (t.duty_sessions.where(on_day("in_time", day) & F.col("out_time").isNull())
                  .select(F.col("rider_id").alias("o_rider_id")).distinct())
    marks = _day_marks(t.attendance_marks.where(F.col("attendancedate") == F.lit(day))).select(
        F.col("rider_id").alias("m_rider_id"), F.col("status").alias("m_status"), "total_working_hours")
    load = cluster_load_view(t, as_of, city, today).withColumnRenamed("cluster_id", "l_cluster_id")
    ping = last_ping_today(t.rider_pings, as_of).select(
        F.col("rider_id").alias("p_rider_id"), F.col("latitude").alias("rider_lat"),
        F.col("longitude").alias("rider_lng"))
    v = (v.join(counts, v.r_id == counts.c_rider_id, "left")
         .join(open_today, v.r_id == open_today.o_rider_id, "left")
         .join(marks, v.r_id == marks.m_rider_id, "left")
         .join(load, v.z_id == load.l_cluster_id, "left")
         .join(ping, v.r_id == ping.p_rider_id, "left"))
    if team_leads is not None:
        leads = team_leads.groupBy(F.lower("cluster_name").alias("t_name")).agg(F.min("team_lead").alias("team_lead"))
        v = v.join(leads, F.lower(v.z_cluster_name) == leads.t_name, "left")
        lead = F.col("team_lead")
    else:
        lead = F.lit(None).cast("string")
    attendance = F.when(F.col("m_rider_id").isNull(), F.lit(None).cast("string")).otherwise(
        decode("m_status", cb.SCORECARD_ATTENDANCE, cb.SCORECARD_ATTENDANCE_DEFAULT))
    return v.select(
        F.col("r_id").alias("rider_id"),
        F.col("r_rider_name").alias("rider_name"),
        F.col("r_role").alias("role"),
        F.col("r_date_of_join").alias("date_of_join"),
        decode("r_shift_type", cb.SHIFT_TYPE).alias("shift_type"),
        F.col("r_allotted_phone").alias("allotted_phone"),
        F.col("z_id").alias("cluster_id"),
        F.col("z_cluster_name").alias("cluster_name"),
        lead.alias("team_lead"),
        F.col("z_city").alias("city"),
        F.col("z_latitude").alias("cluster_lat"),
        F.col("z_longitude").alias("cluster_lng"),
        geo_point("z_latitude", "z_longitude").alias("cluster_location"),
        performance_tier("r_role", "order_count").alias("performance"),
        F.when(F.col("o_rider_id").isNotNull(), F.lit("Session_ON")).otherwise(F.lit("Session_OFF")).alias("session"),
        F.coalesce("order_count", F.lit(0).cast("bigint")).alias("order_count"),
        F.coalesce("cancelled_order", F.lit(0).cast("bigint")).alias("cancelled_order"),
        attendance.alias("attendance_status"),
        "total_working_hours", "cluster_orders", "cluster_riders", "cluster_avg",
        "rider_lat", "rider_lng",
        geo_point("rider_lat", "rider_lng").alias("rider_location"),
        scorecard_distance_m("rider_lat", "rider_lng", "z_latitude", "z_longitude").alias("distance_m"),
    )


def rider_performance(spark, root: str, as_of=REFERENCE_CLOCK) -> DataFrame:
    """The rider scorecard (see :func:`rider_performance_view`)."""
    return rider_performance_view(Tables(spark, root), as_of)


# ---------------------------------------------------------------- attendance reports

def _late_in(minutes: float = ADHERENCE_MINUTES):
    return minutes_exact("expected_intime", "actual_intime") >= minutes


def _early_out(minutes: float = ADHERENCE_MINUTES):
    return minutes_exact("actual_outtime", "expected_outtime") >= minutes


def attendance_summary_view(t: Tables) -> DataFrame:
    """Per rider over the whole period: days present, on leave, off and unmarked,
    late clock-ins and mean hours worked."""
    m = _day_marks(t.attendance_marks)
    s = F.col("status")
    return m.groupBy("rider_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(s == 0).alias("present"),
        F.count_if(s.between(1, 4)).alias("leave"),
        F.count_if(s == 5).alias("weekly_off"),
        F.count_if(s.isNull() | ~s.between(0, 5)).alias("not_marked"),
        F.count_if(_late_in()).alias("late_in"),
        F.avg("total_working_hours").alias("avg_hours"),
    )


def attendance_summary(spark, root: str) -> DataFrame:
    """Attendance summary per rider (see :func:`attendance_summary_view`)."""
    return attendance_summary_view(Tables(spark, root))


def shift_adherence_rates_view(t: Tables) -> DataFrame:
    """Per zone and day: marks, present riders, late clock-ins, early clock-outs
    and present riders with no clock-in."""
    m = _day_marks(t.attendance_marks)
    r = t.riders.select(F.col("id").alias("rider_id"), "cluster_id")
    m = m.join(r, "rider_id")
    present = F.col("status") == 0
    return m.groupBy("cluster_id", "attendancedate").agg(
        F.count(F.lit(1)).alias("marked"),
        F.count_if(present).alias("present"),
        F.count_if(_late_in()).alias("late_in"),
        F.count_if(_early_out()).alias("early_out"),
        F.count_if(present & F.col("actual_intime").isNull()).alias("missing_in"),
    )


def shift_adherence_rates(spark, root: str) -> DataFrame:
    """Shift adherence per zone and day (see :func:`shift_adherence_rates_view`)."""
    return shift_adherence_rates_view(Tables(spark, root))


# ---------------------------------------------------------------- utilisation and tenure

def rider_utilisation_view(t: Tables) -> DataFrame:
    """Per rider and day: minutes on duty, open and inverted sessions, deliveries
    and deliveries per duty hour."""
    s = t.duty_sessions
    closed = F.col("out_time") >= F.col("in_time")
    duty = s.groupBy("rider_id", F.to_date("in_time").alias("day")).agg(
        F.sum(F.when(closed, minutes_exact("in_time", "out_time"))).alias("duty_minutes"),
        F.count_if(F.col("out_time").isNull()).alias("open_sessions"),
        F.count_if(F.col("out_time") < F.col("in_time")).alias("bad_sessions"),
    )
    delivered = (current_orders(t).where((F.col("status") == 5) & F.col("rider_id").isNotNull()
                                         & F.col("delivered_time").isNotNull())
                 .groupBy("rider_id", F.to_date("delivered_time").alias("day"))
                 .agg(F.count(F.lit(1)).alias("delivered")))
    v = duty.join(delivered, ["rider_id", "day"], "full_outer")
    minutes = F.coalesce("duty_minutes", F.lit(0.0))
    return v.select(
        "rider_id", "day", minutes.alias("duty_minutes"),
        F.coalesce("open_sessions", F.lit(0).cast("bigint")).alias("open_sessions"),
        F.coalesce("bad_sessions", F.lit(0).cast("bigint")).alias("bad_sessions"),
        F.coalesce("delivered", F.lit(0).cast("bigint")).alias("delivered"),
        F.when(minutes == 0, F.lit(None).cast("double"))
        .otherwise(F.coalesce("delivered", F.lit(0)) / (minutes / 60.0)).alias("per_hour"),
    )


def rider_utilisation(spark, root: str) -> DataFrame:
    """Rider utilisation per day (see :func:`rider_utilisation_view`)."""
    return rider_utilisation_view(Tables(spark, root))


def rider_tenure_activity_view(t: Tables) -> DataFrame:
    """Per joining month: riders who joined, and how many pinged or delivered."""
    pinging = t.rider_pings.select(F.col("rider_id").alias("p_id")).distinct()
    delivering = (current_orders(t).where((F.col("status") == 5) & F.col("rider_id").isNotNull())
                  .select(F.col("rider_id").alias("d_id")).distinct())
    r = t.riders.select("id", F.trunc("date_of_join", "month").alias("join_month"))
    v = r.join(pinging, r.id == pinging.p_id, "left").join(delivering, r.id == delivering.d_id, "left")
    pings, delivers = F.col("p_id").isNotNull(), F.col("d_id").isNotNull()
    return v.groupBy("join_month").agg(
        F.count(F.lit(1)).alias("riders"),
        F.count_if(pings).alias("pinging"),
        F.count_if(delivers).alias("delivering"),
        (F.count_if(pings | delivers) / F.count(F.lit(1))).alias("active_share"),
    )


def rider_tenure_activity(spark, root: str) -> DataFrame:
    """Activity by joining month (see :func:`rider_tenure_activity_view`)."""
    return rider_tenure_activity_view(Tables(spark, root))
