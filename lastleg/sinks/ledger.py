"""Daily billing of chains for delivered orders, as a ledger that is only added to.

Each run books the difference between what a chain owes for an order by now and
what was booked before, so later changes of an order show up as corrections.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..operators.latest import current_versions
from ..session import run_folder
from ..sources.tables import Tables

DELIVERED = 5
BOOKINGS = "chain_id long, order_id long, kind string, amount decimal(13,2), run_date date"


def charges_owed(versions: DataFrame, outlets: DataFrame) -> DataFrame:
    """``(chain_id, order_id, amount)``: what is owed for each order, by the newest of its ``versions``."""
    known = current_versions(versions.select("id", "change_id", "last_updated", "status", "seller_id", F.col("invoice.final_charge").alias("amount")))
    chains = outlets.select(F.col("id").alias("seller_id"), "chain_id")
    return (known.where((F.col("status") == DELIVERED) & F.col("amount").isNotNull())
            .join(chains, "seller_id").select("chain_id", F.col("id").alias("order_id"), "amount"))


class ChainLedger:
    """Bookings in ``folder``, divided by the day on whose first moment the run took place."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def bookings(self) -> DataFrame:
        try:
            return self.spark.read.schema(BOOKINGS).parquet(self.folder)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], BOOKINGS)

    def run(self, t: Tables, day: date, recheck: bool = False) -> None:
        """Book what the changes that came in before ``day`` call for.

        Only orders that changed since the last run that booked anything are
        looked at.  ``recheck`` looks at all of them, as is needed once outlets have
        moved to another chain.  A run that is repeated books nothing; one that
        broke off is to be repeated before the next, and books what is missing.
        """
        midnight = F.lit(day).cast("timestamp_ntz")
        versions = t.delivery_orders.where(F.col("ingested_at") < midnight)
        booked = self.bookings().where(F.col("run_date") <= F.lit(day))
        last = booked.where(F.col("run_date") < F.lit(day)).agg(F.max("run_date")).first()[0]
        if last is not None and not recheck:
            changed = versions.where(F.col("ingested_at") >= F.lit(last).cast("timestamp_ntz")).select("id").distinct()
            versions = versions.join(changed, "id", "left_semi")
            booked = booked.join(changed.withColumnRenamed("id", "order_id"), "order_id", "left_semi")
        owed = charges_owed(versions, t.outlets).withColumn("booked", F.lit(False))
        before = booked.select("chain_id", "order_id", (-F.col("amount")).alias("amount"), F.lit(True).alias("booked"))
        open_sums = owed.unionByName(before).groupBy("chain_id", "order_id").agg(
            F.sum("amount").cast("decimal(13,2)").alias("amount"), F.max("booked").alias("booked")).where("amount <> 0")
        new = open_sums.select("chain_id", "order_id", F.when(F.col("booked"), "correction").otherwise("charge").alias("kind"), "amount", F.lit(day).alias("run_date"))
        new.write.mode("append").partitionBy("run_date").parquet(self.folder)

    def read(self) -> DataFrame:
        """Every booking, with the time of its run."""
        return self.bookings().select(F.col("run_date").cast("timestamp_ntz").alias("run_at"), "chain_id", "order_id", "kind", "amount")


def chain_billing(spark: SparkSession, root: str) -> DataFrame:
    """The ledger after a run at each midnight that the order change log spans."""
    t, ledger = Tables(spark, root), ChainLedger(spark, run_folder(spark, "chain-billing"))
    first, last = t.delivery_orders.agg(F.min(F.to_date("ingested_at")), F.max(F.to_date("ingested_at"))).first()
    if first is not None:
        for k in range((last - first).days + 1):
            ledger.run(t, first + timedelta(days=k + 1))
    return ledger.read()
