"""Spatial and network jobs: nearest zone of each drop, zone centres refitted
to where deliveries land, and rider pools connected through shared outlets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.clustering import kmeans
from ..operators.graph import bipartite_components
from ..operators.nearest import with_nearest
from ..session import work_root
from ..sources.tables import Tables
from .common import current_orders

#: City whose zone centres are refitted by default.
RECENTRE_CITY = "NGT"
KMEANS_MAX_ROUNDS = 50


def delivered_drops(t: Tables) -> DataFrame:
    """Drop fixes (present and not (0, 0)) of delivered current orders."""
    lat, lng = F.col("fixes").getField("delivered_lat"), F.col("fixes").getField("delivered_lng")
    return (current_orders(t).where((F.col("status") == 5) & lat.isNotNull() & lng.isNotNull()
                                    & ~((lat == 0) & (lng == 0)))
            .select(F.col("id").alias("order_id"), "cluster_id", lat.alias("lat"), lng.alias("lng")))


def nearest_zone_mismatch_view(t: Tables) -> DataFrame:
    """For each delivered order, the zone whose centre is nearest the drop fix, and
    whether that differs from the order's zone."""
    centres = t.zones.select("id", F.col("latitude").alias("lat"), F.col("longitude").alias("lng"))
    v = with_nearest(delivered_drops(t), "lat", "lng", centres, "__n")
    return v.select(
        "order_id", "cluster_id",
        F.col("__n.id").alias("nearest_cluster_id"),
        F.col("__n.distance").alias("distance_m"),
        (F.col("cluster_id").isNull() | (F.col("cluster_id") != F.col("__n.id"))).alias("is_mismatch"),
    )


def nearest_zone_mismatch(spark, root: str) -> DataFrame:
    """Drops closer to another zone's centre (see :func:`nearest_zone_mismatch_view`)."""
    return nearest_zone_mismatch_view(Tables(spark, root))


def zone_recentre_kmeans_view(t: Tables, city: str = RECENTRE_CITY, max_rounds: int = KMEANS_MAX_ROUNDS) -> DataFrame:
    """Zone centres of one city refitted by k-means to the delivered drop fixes.

    Seeds are the city's registered zone centres; every drop is assigned to
    the nearest centre by Euclidean distance in degrees.  One row per seed
    zone: the final centre, the drops assigned and the rounds run.
    """
    spark = t.spark
    work_root(spark)
    own = t.zones.where((F.col("city") == city) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    seeds = [(r[0], r[1], r[2]) for r in own.select("id", F.col("latitude").cast("double"), F.col("longitude").cast("double")).collect()]
    centres, counts, rounds = kmeans(delivered_drops(t), seeds, max_rounds=max_rounds)
    rows = [(cid, float(c[0]), float(c[1]), int(counts.get(cid, 0)), int(rounds)) for cid, c in sorted(centres.items())]
    return spark.createDataFrame(rows, "cluster_id bigint, center_lat double, center_lng double, points bigint, rounds int")


def zone_recentre_kmeans(spark, root: str) -> DataFrame:
    """Refitted zone centres (see :func:`zone_recentre_kmeans_view`)."""
    return zone_recentre_kmeans_view(Tables(spark, root))


def rider_outlet_components_view(t: Tables) -> DataFrame:
    """Rider pools: riders connected through the outlets they served.

    Edges are (rider, outlet) pairs of current orders with a rider.  Each
    rider gets its component's smallest rider id and the numbers of distinct
    riders and outlets in the component.
    """
    work_root(t.spark)
    edges = current_orders(t).where(F.col("rider_id").isNotNull()).select("rider_id", "seller_id")
    riders, outlets = bipartite_components(edges, "rider_id", "seller_id")
    sizes_r = riders.groupBy("label").agg(F.count(F.lit(1)).alias("riders"))
    sizes_o = outlets.groupBy("label").agg(F.count(F.lit(1)).alias("outlets"))
    return (riders.join(sizes_r, "label").join(sizes_o, "label")
            .select("rider_id", F.col("label").alias("component_id"), "riders", "outlets"))


def rider_outlet_components(spark: SparkSession, root: str) -> DataFrame:
    """Rider pools connected through shared outlets (see :func:`rider_outlet_components_view`)."""
    return rider_outlet_components_view(Tables(spark, root))
