"""What riders' GPS tracks and stops tell about their deliveries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import great_circle_m, nonzero_point, seconds_exact, valid_fix
from ..operators.intervals import by_hour, hour_number, left_over, points_within, running_totals
from ..operators.sequence import day_bucket, with_neighbour
from ..sources.tables import Tables
from .common import current_orders, unique_pings

#: Pings this long before and after a delivery are evidence for or against it.
PROOF_WINDOW = timedelta(minutes=15)
#: How far from the address a ping may be at the moment of delivery, and how fast a rider may get there.
NEAR_M = 1_000
FASTEST_KMH = 120
#: What a track is made of, in this order where times are equal.
PICKUP, ENTRY, PING, EXIT, DROP = range(5)


def carried_orders(t: Tables) -> DataFrame:
    """Delivered orders with a rider who had them in hand for some time."""
    return current_orders(t).where("status = 5 and rider_id is not null and pickup_time < delivered_time")


def located(pings: DataFrame) -> DataFrame:
    """``(rider_id, ping_id, at, lat, lng)`` of every ping with a position."""
    return pings.where(nonzero_point("latitude", "longitude")).select(
        "rider_id", F.col("id").alias("ping_id"), F.col("update_timestamp").alias("at"),
        F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lng"))


def located_pings(t: Tables) -> DataFrame:
    """Every ping with a position (see :func:`located`), repeated rows once."""
    return located(unique_pings(t))


def path_lengths(points: DataFrame, keys: list[str], order: list[str], bucket: Column) -> DataFrame:
    """``(keys, metres)``: distance from point to point (``lat``, ``lng``) in order; null for a single point."""
    steps = with_neighbour(points, keys, order, ["lat", "lng"], bucket)
    return steps.groupBy(*keys).agg(F.sum(great_circle_m("prev_lat", "prev_lng", "lat", "lng")).alias("metres"))


def summed_path_lengths(points: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """``(keys, metres, pings)``: as :func:`path_lengths`, where some points are :func:`hourly_ends` that stand for all pings between."""
    steps = with_neighbour(points, keys, order, ["hour", "lat", "lng", "way", "seen"], None)
    same_hour, more = F.col("hour") == F.col("prev_hour"), F.col("seen") - F.col("prev_seen")
    covered = F.when(more > 0, F.col("way") - F.col("prev_way"))
    metres = F.when(same_hour, covered).otherwise(great_circle_m("prev_lat", "prev_lng", "lat", "lng"))
    return steps.groupBy(*keys).agg(F.sum(metres).alias("metres"), F.sum(F.when(same_hour, more + 1)).alias("pings"))


def hourly_ends(pings: DataFrame, spans: DataFrame) -> DataFrame:
    """The first and the last ping of each order in every hour, with what the rider had covered by then.

    ``pings`` are located pings, where repeated rows count once; ``spans`` has ``rider_id``, ``order_id``, ``pickup_time``
    and ``delivered_time``.  Returns ``(order_id, hour, at, place, lat, lng, way, seen)``: ``place`` is ENTRY or EXIT, ``way``
    the metres and ``seen`` the pings of the rider from the start of the hour up to this ping.  The difference of two ends
    is what lies between them, so a ping is read once, however many orders its rider carries.
    """
    edges = by_hour(spans, "pickup_time", "delivered_time", "hour").select("*", F.inline(F.array(
        F.struct(F.col("pickup_time").alias("at"), F.lit(ENTRY).alias("place")),
        F.struct(F.col("delivered_time").alias("at"), F.lit(EXIT).alias("place")))))
    rows = pings.withColumns({"hour": hour_number("at"), "place": F.lit(PING)}).unionByName(edges, allowMissingColumns=True)
    track = Window.partitionBy("rider_id", "hour").orderBy("at", "place", "ping_id")
    is_ping = F.col("place") == PING
    before = F.last(F.when(is_ping, F.struct("ping_id", "at", "lat", "lng")), ignorenulls=True)
    rows = rows.withColumn("last", before.over(track.rowsBetween(Window.unboundedPreceding, -1)))
    upto = track.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({
        "way": F.coalesce(F.sum(F.when(is_ping, great_circle_m("last.lat", "last.lng", "lat", "lng"))).over(upto), F.lit(0.0)),
        "seen": F.count(F.when(is_ping & ~F.col("ping_id").eqNullSafe(F.col("last.ping_id")), 1)).over(upto)})
    rows = rows.withColumn("here", F.when(is_ping, F.struct("at", "lat", "lng", "way", "seen")))
    rows = rows.withColumn("next", F.expr("lead(here) ignore nulls").over(track)).where(~is_ping)
    end = F.when(F.col("place") == ENTRY, F.col("next")).otherwise(F.struct("last.at", "last.lat", "last.lng", "way", "seen"))
    return (rows.select("order_id", "hour", "place", "pickup_time", "delivered_time", end.alias("end"))
            .where("end.at between pickup_time and delivered_time").select("order_id", "hour", "place", "end.*"))


def delivery_track_audit_view(t: Tables) -> DataFrame:
    """The invoiced distance of each delivery beside the one its rider covered between pickup and drop.

    The track runs from the pickup fix over the rider's pings to the delivery
    fix; positions that are missing or placeholders are left out.
    """
    orders = carried_orders(t)
    spans = orders.select("rider_id", F.col("id").alias("order_id"), "pickup_time", "delivered_time")

    def fix(at: str, place: int, lat: str, lng: str) -> Column:
        return F.struct(F.col(at).alias("at"), F.lit(place).alias("place"),
                        F.col(f"fixes.{lat}").cast("double").alias("lat"), F.col(f"fixes.{lng}").cast("double").alias("lng"))

    ends = F.inline(F.array(fix("pickup_time", PICKUP, "pickup_lat", "pickup_long"), fix("delivered_time", DROP, "delivered_lat", "delivered_lng")))
    fixes = orders.select(F.col("id").alias("order_id"), ends).where(valid_fix("lat") & F.col("lng").isNotNull())
    points = fixes.unionByName(hourly_ends(located(t.rider_pings), spans), allowMissingColumns=True)
    track = summed_path_lengths(points, ["order_id"], ["at", "place"])
    km = F.col("metres") / 1000
    found = orders.select(F.col("id").alias("order_id"), "rider_id", F.col("invoice.distance").alias("invoice_km"))
    return found.join(track, "order_id", "left").select(
        "order_id", "rider_id", F.coalesce("pings", F.lit(0)).alias("pings"), km.alias("track_km"), "invoice_km",
        F.when(km > 0, F.col("invoice_km") / km).alias("ratio"))


def delivery_track_audit(spark, root: str) -> DataFrame:
    """Invoiced distances against GPS tracks (see :func:`delivery_track_audit_view`)."""
    return delivery_track_audit_view(Tables(spark, root))


def delivery_proof_view(t: Tables, window: timedelta = PROOF_WINDOW) -> DataFrame:
    """Whether each delivery can have happened as reported, by its rider's pings around it and the delivery code.

    A ping contradicts a delivery if the rider could not have come from there to
    the address, or gone there from it, in the time between.
    """
    orders = current_orders(t).where("status = 5 and rider_id is not null and delivered_time is not null").select(
        "rider_id", F.col("id").alias("order_id"), "delivered_time",
        F.col("latitude").cast("double").alias("to_lat"), F.col("longitude").cast("double").alias("to_lng"))
    spans = orders.withColumns({"from": F.col("delivered_time") - F.lit(window), "until": F.col("delivered_time") + F.lit(window)})
    away = great_circle_m("lat", "lng", "to_lat", "to_lng")
    reach = NEAR_M + F.abs(seconds_exact("at", "delivered_time")) * (FASTEST_KMH / 3.6)
    seen = points_within(located_pings(t), spans, "rider_id", "at", "from", "until").groupBy("order_id").agg(
        F.count("*").alias("pings"), F.min(away).alias("nearest_m"), F.count(F.when(away > reach, 1)).alias("contradicting"))
    codes = t.code_checks.where("is_verified = 1").select("order_id", F.lit(True).alias("verified")).distinct()
    finding = (F.when(F.col("contradicting") > 0, "contradicted").when(F.col("verified"), "confirmed")
               .when(F.col("nearest_m").isNotNull(), "possible").otherwise("unknown"))
    return (orders.join(seen, "order_id", "left").join(codes, "order_id", "left").fillna(0, ["pings", "contradicting"])
            .select("order_id", "rider_id", "pings", "nearest_m", "contradicting", finding.alias("finding")))


def delivery_proof(spark, root: str) -> DataFrame:
    """Deliveries against pings and codes (see :func:`delivery_proof_view`)."""
    return delivery_proof_view(Tables(spark, root))


def rider_trips_view(t: Tables) -> DataFrame:
    """Riders' trips: unbroken times with at least one order in hand, their orders and the way from stop to stop.

    A pickup at the very moment of the last drop continues the trip.
    """
    orders = carried_orders(t).select(
        "rider_id", F.col("id").alias("order_id"), "seller_id", F.col("pickup_time").alias("start"), F.col("delivered_time").alias("end"),
        F.col("latitude").cast("double").alias("drop_lat"), F.col("longitude").cast("double").alias("drop_lng"))
    address = t.outlets.select(F.col("id").alias("seller_id"), F.col("address_lat").cast("double").alias("from_lat"),
                               F.col("address_lng").cast("double").alias("from_lng"))
    trips = left_over(orders, orders.limit(0), "rider_id").select("rider_id", F.col("start").alias("trip_start"), F.col("end").alias("trip_end"))
    edges = F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("held")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("held"))))
    moments = orders.select("rider_id", edges).groupBy("rider_id", "at").agg(F.sum("held").alias("held"))
    held = running_totals(moments, "rider_id", "at", ["held"], day_bucket("at"))
    known = orders.join(address, "seller_id", "left").join(held.withColumnRenamed("at", "start"), ["rider_id", "start"])
    parts = points_within(known, trips, "rider_id", "start", "trip_start", "trip_end")
    keys = ["rider_id", "trip_start"]
    by_drop = F.array_sort(F.collect_list(F.struct("end", "order_id")))
    found = parts.groupBy(*keys, "trip_end").agg(by_drop["order_id"].alias("order_ids"), F.max("held").alias("most_together"))

    def stop(at: str, place: int, lat: str, lng: str) -> Column:
        return F.struct(F.col(at).alias("at"), F.lit(place).alias("place"), F.col(lat).alias("lat"), F.col(lng).alias("lng"))

    stops = parts.select(*keys, "order_id", F.inline(F.array(stop("start", 0, "from_lat", "from_lng"), stop("end", 1, "drop_lat", "drop_lng"))))
    way = path_lengths(stops.where("lat is not null and lng is not null"), keys, ["at", "place", "order_id"], day_bucket("at"))
    return found.join(way, keys, "left").select(*keys, "trip_end", "order_ids", "most_together", (F.col("metres") / 1000).alias("route_km"))


def rider_trips(spark, root: str) -> DataFrame:
    """Riders' trips from pickups and drops (see :func:`rider_trips_view`)."""
    return rider_trips_view(Tables(spark, root))
