"""GPS views: latest positions, distances travelled, jumps, activity
sessions, geofence checks and the courier location view."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import REFERENCE_CLOCK
from ..functions.exprs import (SCORECARD_EARTH_RADIUS_M, geo_point, great_circle_m, nonzero_point,
                               seconds_exact, seconds_truncated)
from ..operators import positions
from ..operators.sequence import gap_sessions, hour_bucket, with_neighbour
from ..sources.tables import Tables
from .common import as_datetime, riders_dim, unique_pings, zones_dim

#: Implied speed above which consecutive fixes are a GPS jump, km/h.
JUMP_SPEED_KMH = 120.0
#: Silence that ends an activity session.
SESSION_GAP = timedelta(minutes=10)
#: Distance from the zone centre beyond which a fix is outside the zone, metres.
GEOFENCE_M = 10_000.0


def latest_ping_view(t: Tables) -> DataFrame:
    """Every rider's newest ping over all history (repeated rows count once)."""
    p = positions.latest_ping(t.rider_pings)
    return p.select("rider_id", F.col("id").alias("ping_id"), "update_timestamp", "latitude", "longitude")


def latest_ping(spark, root: str) -> DataFrame:
    """Newest GPS ping of every rider (see :func:`latest_ping_view`)."""
    return latest_ping_view(Tables(spark, root))


def latest_fresh_ping_view(t: Tables, as_of=REFERENCE_CLOCK, max_age: timedelta = timedelta(minutes=15)) -> DataFrame:
    """Newest ping per rider, for riders whose newest ping is at most ``max_age`` old."""
    p = positions.latest_fresh_ping(t.rider_pings, as_datetime(as_of), max_age)
    return p.select("rider_id", F.col("id").alias("ping_id"), "update_timestamp",
                    geo_point("latitude", "longitude").alias("rider_location"))


def latest_fresh_ping(spark, root: str, as_of=REFERENCE_CLOCK) -> DataFrame:
    """Fresh newest ping per rider (see :func:`latest_fresh_ping_view`)."""
    return latest_fresh_ping_view(Tables(spark, root), as_of)


def last_ping_today_view(t: Tables, as_of=REFERENCE_CLOCK) -> DataFrame:
    """Each rider's ping of the day with the greatest id (arrival order, not fix time)."""
    p = positions.last_ping_today(t.rider_pings, as_datetime(as_of))
    return p.select("rider_id", F.col("id").alias("ping_id"), "update_timestamp",
                    F.col("latitude").alias("rider_lat"), F.col("longitude").alias("rider_lng"),
                    geo_point("latitude", "longitude").alias("rider_location"))


def last_ping_today(spark, root: str, as_of=REFERENCE_CLOCK) -> DataFrame:
    """Last-arrived ping of the day per rider (see :func:`last_ping_today_view`)."""
    return last_ping_today_view(Tables(spark, root), as_of)


def latest_session_view(t: Tables) -> DataFrame:
    """Per rider: latest session start, latest end and whether the latest session is open."""
    return positions.latest_session(t.duty_sessions)


def latest_session(spark, root: str) -> DataFrame:
    """Latest duty-session state per rider (see :func:`latest_session_view`)."""
    return latest_session_view(Tables(spark, root))


def rider_location_view(t: Tables, pings: DataFrame | None = None) -> DataFrame:
    """Each rider's last known position with zone, rider details and session state.

    The enrichment is one inner-joined block (rider with profile, its zone,
    and at least one duty session); a rider lacking any part gets nulls in
    all of it.
    """
    pos = positions.latest_ping(pings if pings is not None else t.rider_pings)
    r = riders_dim(t).where(F.col("r_has_profile"))
    z = zones_dim(t)
    sess = positions.latest_session(t.duty_sessions).withColumnRenamed("rider_id", "sess_rider_id")
    enrich = (r.join(z, r.r_cluster_id == z.z_id).join(sess, r.r_id == sess.sess_rider_id)
              .select(F.col("r_id").alias("e_rider_id"),
                      F.col("z_id").alias("cluster_id"), F.col("z_cluster_name").alias("cluster_name"),
                      F.col("z_city").alias("city"), F.col("z_fk_city_id").alias("fk_city_id"),
                      F.col("r_allotted_phone").alias("allotted_phone"), F.col("r_status").alias("status"),
                      F.col("r_version").alias("version"), F.col("r_rider_name").alias("rider_name"),
                      "in_time", "out_time", "ridersession"))
    v = pos.join(enrich, pos.rider_id == enrich.e_rider_id, "left")
    return v.select("rider_id", "update_timestamp", "latitude", "longitude",
                    geo_point("latitude", "longitude").alias("rider_location"),
                    "cluster_id", "cluster_name", "city", "fk_city_id", "allotted_phone", "status", "version",
                    "rider_name", "in_time", "out_time", "ridersession")


def rider_location(spark, root: str) -> DataFrame:
    """Courier location view (see :func:`rider_location_view`)."""
    return rider_location_view(Tables(spark, root))


def valid_pings(t: Tables) -> DataFrame:
    """Distinct pings with both coordinates present and not (0, 0)."""
    return unique_pings(t).where(nonzero_point("latitude", "longitude"))


def rider_daily_distance_view(t: Tables) -> DataFrame:
    """Distance each rider covered per UTC day, summed over consecutive valid fixes."""
    p = valid_pings(t).withColumn("day", F.to_date("update_timestamp"))
    p = with_neighbour(p.select("rider_id", "day", "update_timestamp", "id", "latitude", "longitude"), ["rider_id", "day"],
                       ["update_timestamp", "id"], ["latitude", "longitude"], hour_bucket("update_timestamp"))
    step = F.coalesce(great_circle_m("prev_latitude", "prev_longitude", "latitude", "longitude"), F.lit(0.0))
    return p.withColumn("__step_m", step).groupBy("rider_id", "day").agg(
        F.count(F.lit(1)).alias("pings"), (F.sum("__step_m") / 1000.0).alias("distance_km"))


def rider_daily_distance(spark, root: str) -> DataFrame:
    """Daily distance per rider (see :func:`rider_daily_distance_view`)."""
    return rider_daily_distance_view(Tables(spark, root))


def ping_speed_anomalies_view(t: Tables, limit_kmh: float = JUMP_SPEED_KMH) -> DataFrame:
    """Consecutive valid fixes of a rider implying more than ``limit_kmh``.

    A fix at the same time as its predecessor is not a candidate but still
    serves as the predecessor of the next fix.
    """
    p = valid_pings(t).select("rider_id", "id", "update_timestamp", "latitude", "longitude")
    p = with_neighbour(p, "rider_id", ["update_timestamp", "id"],
                       ["id", "update_timestamp", "latitude", "longitude"], hour_bucket("update_timestamp"))
    p = p.where(F.col("prev_update_timestamp") < F.col("update_timestamp"))
    gap = seconds_exact("prev_update_timestamp", "update_timestamp")
    dist = great_circle_m("prev_latitude", "prev_longitude", "latitude", "longitude")
    out = p.select("rider_id", F.col("id").alias("ping_id"), F.col("prev_id").alias("prev_ping_id"),
                   gap.alias("gap_seconds"), dist.alias("distance_m"))
    out = out.withColumn("speed_kmh", F.col("distance_m") / F.col("gap_seconds") * 3.6)
    return out.where(F.col("speed_kmh") > limit_kmh)


def ping_speed_anomalies(spark, root: str) -> DataFrame:
    """GPS jumps (see :func:`ping_speed_anomalies_view`)."""
    return ping_speed_anomalies_view(Tables(spark, root))


def ping_activity_sessions_view(t: Tables, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Each rider's pings split into activity sessions at silences longer than ``gap``."""
    s = gap_sessions(unique_pings(t), "rider_id", "update_timestamp", "id", gap)
    return s.select("rider_id", "session_start", "session_end", F.col("rows").alias("pings"),
                    seconds_truncated("session_start", "session_end").alias("duration_seconds"))


def ping_activity_sessions(spark, root: str) -> DataFrame:
    """Activity sessions from pings (see :func:`ping_activity_sessions_view`)."""
    return ping_activity_sessions_view(Tables(spark, root))


def zone_geofence_violations_view(t: Tables, limit_m: float = GEOFENCE_M) -> DataFrame:
    """Per rider and day: valid fixes, those over ``limit_m`` from the rider's zone centre, and the farthest."""
    r = t.riders.select(F.col("id").alias("rider_id"), "cluster_id")
    z = zones_dim(t).where(F.col("z_latitude").isNotNull() & F.col("z_longitude").isNotNull())
    home = r.join(z, r.cluster_id == z.z_id).select("rider_id", "cluster_id", "z_latitude", "z_longitude")
    p = valid_pings(t).join(home, "rider_id")
    d = great_circle_m("z_latitude", "z_longitude", "latitude", "longitude")
    return (p.withColumn("__d", d).groupBy("rider_id", F.to_date("update_timestamp").alias("day"), "cluster_id")
            .agg(F.count(F.lit(1)).alias("pings"), F.count_if(F.col("__d") > limit_m).alias("outside"),
                 F.max("__d").alias("max_distance_m")))


def zone_geofence_violations(spark, root: str) -> DataFrame:
    """Fixes far from the rider's own zone (see :func:`zone_geofence_violations_view`)."""
    return zone_geofence_violations_view(Tables(spark, root))


def distinct_active_riders_approx_view(t: Tables, rsd: float = 0.02) -> DataFrame:
    """Per UTC day: exact ping rows and an estimate of distinct pinging riders.

    The estimate is a HyperLogLog++ sketch merged across partitions, so its
    memory stays fixed however many riders there are.
    """
    return t.rider_pings.groupBy(F.to_date("update_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("pings"), F.approx_count_distinct("rider_id", rsd).alias("riders"))


def distinct_active_riders_approx(spark, root: str) -> DataFrame:
    """Approximate distinct riders pinging per day (see :func:`distinct_active_riders_approx_view`)."""
    return distinct_active_riders_approx_view(Tables(spark, root))


def scorecard_distance_m(lat1, lng1, lat2, lng2) -> F.Column:
    """Haversine metres on the scorecard's sphere (radius 6,367,000 m), unrounded."""
    return great_circle_m(lat1, lng1, lat2, lng2, SCORECARD_EARTH_RADIUS_M)
