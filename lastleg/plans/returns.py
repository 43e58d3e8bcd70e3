"""How likely each open e-commerce shipment is to go back to the client.

The estimate starts from the share of all finished shipments that went back.
Client, customer's state and city, source and zone each move it by what they leave
unexplained, less for values with few shipments.  Only what is known when
a shipment is created counts, and only inputs whose values differ by more than chance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import ts_literal
from ..session import work_root
from ..sources.tables import Tables
from .common import as_datetime

RETURNED, DELIVERED, LOST_OR_CANCELLED = (16, 17), (4, 6), (8, 12)
#: Shipments created from then on aren't learnt from, but show how good the estimates are.
CHECK_FROM = "2024-01-27 00:00:00"
#: Inputs, in the order in which their effects are learnt.
INPUTS = ("client", "state", "city", "source", "zone")


def shipments_with_outcome(t: Tables) -> DataFrame:
    """Shipments with the inputs and ``returned``: whether they went back, or null while they are on their way."""
    back = t.shipment_states.where(F.col("new_state").isin(*RETURNED)).select(F.col("delivery_request_id").alias("id"), F.lit(True).alias("back")).distinct()
    rows = t.shipments.join(back, "id", "left")
    returned = F.col("back").isNotNull() | F.col("order_status").isin(*RETURNED)

    def value(column: str):
        return F.coalesce(F.lower(F.trim(F.regexp_replace(F.col(column).cast("string"), r"\s+", " "))), F.lit(""))

    return rows.where(returned | ~F.col("order_status").isin(*LOST_OR_CANCELLED)).select(
        F.col("id").alias("delivery_request_id"), "creation_date",
        F.when(returned, True).when(F.col("order_status").isin(*DELIVERED), False).alias("returned"),
        value("client_id").alias("client"), value("customer_state").alias("state"),
        F.concat_ws("/", value("customer_state"), value("customer_city")).alias("city"),
        value("order_source").alias("source"), value("cluster_id").alias("zone"))


def shipments_for_half(sums: DataFrame) -> float | None:
    """How many shipments a value needs for half of its effect to count; None if values differ no more than by chance.

    That is the variance among shipments, divided by the variance of the values' true means.
    """
    between, squares, values, n = sums.agg(F.sum(F.col("sum") ** 2 / F.col("n")), F.sum("squares"), F.count("*"), F.sum("n")).first()
    if not n:
        return None
    within = squares / n
    excess = between - values * within
    chance = within * (2 * values) ** 0.5  # how much the excess of equal values varies
    return within * n / excess if excess > 3 * chance else None


def return_risk_view(t: Tables, check_from=CHECK_FROM) -> DataFrame:
    """``(delivery_request_id, risk, returned)`` of shipments on their way and of finished ones created from ``check_from`` on.

    Without any shipment to learn from, every risk is a half.
    """
    work_root(t.spark)
    rows = shipments_with_outcome(t)
    recent = F.col("creation_date") >= ts_literal(as_datetime(check_from))
    learnt = rows.where(F.col("returned").isNotNull() & ~recent).select(*INPUTS, F.col("returned").cast("double").alias("rest")).checkpoint()
    share = learnt.agg(F.avg("rest")).first()[0]
    share = 0.5 if share is None else share
    learnt = learnt.withColumn("rest", F.col("rest") - share)
    scored, risk = rows.where(F.col("returned").isNull() | recent), F.lit(share)
    for name in INPUTS:
        sums = learnt.groupBy(name).agg(F.sum("rest").alias("sum"), F.count("*").alias("n"), F.sum(F.col("rest") ** 2).alias("squares")).checkpoint()
        half_at = shipments_for_half(sums)
        if half_at is None:
            continue
        effect = sums.select(name, (F.col("sum") / (F.col("n") + half_at)).alias(f"{name}_effect"))
        learnt = learnt.join(effect, name).withColumn("rest", F.col("rest") - F.col(f"{name}_effect")).drop(f"{name}_effect")
        scored = scored.join(effect, name, "left")
        risk = risk + F.coalesce(f"{name}_effect", F.lit(0.0))
    return scored.select("delivery_request_id", F.least(F.greatest(risk, F.lit(0.0)), F.lit(1.0)).alias("risk"), "returned")


def return_risk(spark, root: str) -> DataFrame:
    """The risk of return of every shipment on its way (see :func:`return_risk_view`)."""
    return return_risk_view(Tables(spark, root))
