"""Delivery-time model: learn delivery minutes from distance, zone, chain and
hour on delivered orders, then score every open order.

A few orders take a day, which would drag means along.  So the model is built
from medians: the median of all orders, times a factor for each hour, chain,
zone and range of distance, each learnt from what the factors before it leave.
Factors of rare values are drawn towards 1.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import great_circle_m, minutes_exact
from ..session import work_root
from ..sources.tables import Tables
from .common import current_orders

#: Statuses of orders still on their way.
OPEN_STATUSES = (0, 1, 2, 3, 4, 8)
#: Inputs, in the order in which their factors are learnt.
INPUTS = ("hour", "chain", "zone", "reach")
#: Orders that a value needs for half of its factor to count.
HALF_AT = 5


def features(t: Tables) -> DataFrame:
    """Current orders with the model's inputs: zone, chain, hour of ordering and
    great-circle km from the outlet's address to the drop address (null if either is missing).

    ``reach`` is the range of that distance, each twice as wide as the one before.
    """
    s = t.outlets.select(F.col("id").alias("seller_id"), "chain_id", "address_lat", "address_lng")
    o = current_orders(t).join(s, "seller_id", "left")
    km = great_circle_m("address_lat", "address_lng", "latitude", "longitude") / 1000.0
    return o.select(
        F.col("id").alias("order_id"), "status", "order_time", "delivered_time",
        F.coalesce(F.col("cluster_id").cast("string"), F.lit("none")).alias("zone"),
        F.coalesce(F.col("chain_id").cast("string"), F.lit("none")).alias("chain"),
        F.coalesce(F.hour("order_time").cast("string"), F.lit("none")).alias("hour"),
        km.alias("distance_km"),
        F.coalesce(F.floor(F.log2(km + 1)).cast("string"), F.lit("none")).alias("reach"),
    )


def training_rows(t: Tables) -> DataFrame:
    """Delivered orders with their delivery minutes as the label."""
    f = features(t).where((F.col("status") == 5) & F.col("delivered_time").isNotNull())
    return f.withColumn("label", minutes_exact("order_time", "delivered_time")).where("label is not null")


def median(of: Column | str) -> Column:
    return F.percentile_approx(of, 0.5)


@dataclass
class DeliveryTimes:
    """Logarithms of the median minutes and of the factors, one small table for each input."""

    middle: float | None
    factors: dict[str, DataFrame]

    def predict(self, orders: DataFrame) -> DataFrame:
        """``orders`` with ``prediction``, in minutes; null if there was nothing to learn from."""
        total = F.lit(self.middle).cast("double")
        for name, factor in self.factors.items():
            orders = orders.join(factor, name, "left")
            total = total + F.coalesce(f"{name}_factor", F.lit(0.0))
        return orders.withColumn("prediction", F.exp(total)).drop(*[f"{name}_factor" for name in self.factors])


def fit(train: DataFrame) -> DeliveryTimes:
    """Learn from rows with the inputs and ``label``; minutes below 1 count as 1."""
    work_root(train.sparkSession)
    rows = train.select(*INPUTS, F.log(F.greatest("label", F.lit(1.0))).alias("rest")).checkpoint()
    middle = rows.agg(median("rest")).first()[0]
    rows = rows.withColumn("rest", F.col("rest") - F.lit(middle).cast("double"))
    factors = {}
    for name in INPUTS:
        weight = F.count("*") / (F.count("*") + HALF_AT)
        factors[name] = rows.groupBy(name).agg((median("rest") * weight).alias(f"{name}_factor")).checkpoint()
        rows = rows.join(factors[name], name).withColumn("rest", F.col("rest") - F.col(f"{name}_factor")).drop(f"{name}_factor")
    return DeliveryTimes(middle, factors)


def held_out_error(t: Tables) -> tuple[float, float]:
    """Mean absolute error in minutes, of the model and of the plain median, on a fifth of the delivered orders."""
    rows = training_rows(t)
    held = F.pmod(F.xxhash64("order_id"), F.lit(5)) == 0
    train, test = rows.where(~held), rows.where(held)
    plain = train.agg(median("label")).first()[0]
    found = fit(train).predict(test).agg(F.avg(F.abs(F.col("prediction") - F.col("label"))), F.avg(F.abs(F.col("label") - plain)))
    return tuple(found.first())


def delivery_time_model_view(t: Tables) -> DataFrame:
    """Every open order scored with its predicted delivery minutes."""
    open_orders = features(t).where(F.col("status").isin(*OPEN_STATUSES) & F.col("delivered_time").isNull())
    return fit(training_rows(t)).predict(open_orders).select(
        "order_id", "zone", "chain", "hour", "distance_km", F.col("prediction").alias("predicted_minutes"))


def delivery_time_model(spark, root: str) -> DataFrame:
    """Predicted delivery minutes of open orders (see :func:`delivery_time_model_view`)."""
    return delivery_time_model_view(Tables(spark, root))
