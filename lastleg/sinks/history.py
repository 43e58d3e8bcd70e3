"""A checked history of the order change log, and a quarantine for changes that fail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions.codebooks import ORDER_STATUS
from ..operators.latest import distinct_by
from ..session import run_folder
from ..sources.tables import Tables


def checked_changes(t: Tables) -> DataFrame:
    """Every change of the log once, with ``order_date`` and ``reasons``: what is wrong with it, or null."""
    log = distinct_by(t.delivery_orders, "change_id")
    for column, table in (("seller_id", "outlets"), ("rider_id", "riders"), ("cluster_id", "zones")):
        ids = t[table].select(F.col("id").alias(column), F.lit(True).alias(f"__{table}")).distinct()
        log = log.join(ids, column, "left")

    def differs(flag: str, time: str):
        return (F.col(flag) == 0) == F.col(time).isNotNull()

    checks = {
        "unknown_outlet": F.col("__outlets").isNull(),
        "unknown_rider": F.col("rider_id").isNotNull() & F.col("__riders").isNull(),
        "unknown_zone": F.col("cluster_id").isNotNull() & F.col("__zones").isNull(),
        "unknown_status": ~F.coalesce(F.col("status").isin(*ORDER_STATUS), F.lit(False)),
        "pickup_mismatch": differs("pickup_flag", "pickup_time"),
        "delivery_mismatch": differs("delivered_flag", "delivered_time"),
    }
    reasons = F.concat_ws(",", *[F.when(failed, name) for name, failed in checks.items()])
    return log.select(*t.delivery_orders.columns, F.to_date("scheduled_time").alias("order_date"),
                      F.when(reasons != "", reasons).alias("reasons"))


class OrderHistory:
    """Accepted changes by ``order_date`` in ``<folder>/history``; the others, with their reasons, in ``<folder>/quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.history, self.quarantine = spark, f"{folder}/history", f"{folder}/quarantine"

    def stored(self, path: str) -> DataFrame:
        """``(change_id, order_date)`` of the changes in one of the two tables."""
        columns = "change_id long, order_date date"
        try:
            return self.spark.read.schema(columns).parquet(path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], columns)

    def load(self, t: Tables) -> None:
        """Add the changes that neither table has.

        A load that broke off is simply run again.  A change keeps its place,
        even if an outlet, rider or zone that it lacked is known by now.  One
        load runs at a time.
        """
        known = self.stored(self.history).unionByName(self.stored(self.quarantine))
        new = checked_changes(t).join(known, ["order_date", "change_id"], "left_anti").select(*t.delivery_orders.columns, "order_date", "reasons")
        for rows, path in ((new.where("reasons is null").drop("reasons"), self.history), (new.where("reasons is not null"), self.quarantine)):
            # Days are gathered to write few files; Spark splits those that are too large for one task.
            rows.hint("rebalance", "order_date").write.mode("append").partitionBy("order_date").parquet(path)

    def outcome(self) -> DataFrame:
        """``(change_id, order_id, order_date, reasons)`` of every change loaded so far."""
        columns = "change_id long, id long, order_date date, reasons string"
        both = [self.spark.read.schema(columns).parquet(path) for path in (self.history, self.quarantine)]
        return both[0].unionByName(both[1]).select("change_id", F.col("id").alias("order_id"), "order_date", "reasons")


def order_log_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the order change log into new tables in the shared folder, and tell what became of each change."""
    tables = OrderHistory(spark, run_folder(spark, "order-log"))
    tables.load(Tables(spark, root))
    return tables.outcome()
