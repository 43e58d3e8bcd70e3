"""Keyed tables as one Parquet folder for each batch; of all rows with a key the newest counts.

Writing only adds files.  A batch that runs again after a crash adds its rows once
more, and the rows of its last attempt count, so nothing is lost or doubled.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

#: Folder levels, read back as columns.
BATCH, ATTEMPT = "batch", "attempt"


def batch_folder(path: str, batch_id: int) -> str:
    """A new folder for an attempt to write a batch."""
    return f"{path}/{BATCH}={batch_id}/{ATTEMPT}={time.time_ns()}"


def newest(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The row of each key that is greatest by ``order``, then from the latest batch and attempt."""
    last = Window.partitionBy(*key).orderBy(*[F.col(c).desc_nulls_last() for c in (*order, BATCH, ATTEMPT)])
    return rows.withColumn("__place", F.row_number().over(last)).where("__place = 1").drop("__place")


class KeyedBatches:
    """A table with the key columns ``key``; ``order`` names columns that tell which of two rows is newer."""

    def __init__(self, spark: SparkSession, path: str, key: list[str], order: list[str] | None = None):
        self.spark, self.path, self.key, self.order = spark, path.rstrip("/"), key, order or []

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.parquet(batch_folder(self.path, batch_id))

    def versions(self, before: int | None = None) -> DataFrame | None:
        """All rows written, or those of batches before ``before``, with their batch; None if there is no batch at all."""
        try:
            rows = self.spark.read.parquet(self.path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return rows if before is None else rows.where(F.col(BATCH) < before)

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest row of each key; None if there is no batch at all."""
        rows = self.versions(before)
        return None if rows is None else newest(rows, self.key, self.order).drop(BATCH, ATTEMPT)

    def changed(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Those of ``rows`` that differ from the row stored before this batch and aren't older.  Keys may be null."""
        stored = self.read(before=batch_id)
        if stored is None:
            return rows
        old = stored.select(F.struct(*rows.columns).alias("__old"))
        same_key = [F.col(k).eqNullSafe(F.col(f"__old.{k}")) for k in self.key]
        both = rows.join(old, same_key, "left")
        differs = F.col("__old").isNull() | ~F.struct(*[F.col(c) for c in rows.columns]).eqNullSafe(F.col("__old"))
        if self.order:
            now, then = F.struct(*self.order), F.struct(*[F.col(f"__old.{c}") for c in self.order])
            differs = differs & (F.col("__old").isNull() | (now >= then))
        return both.where(differs).drop("__old")

    def merge_into(self, path: str) -> None:
        """Write only the rows that count to a new folder, with which a job can go on; to be run while the job is stopped."""
        newest(self.versions(), self.key, self.order).write.partitionBy(BATCH, ATTEMPT).parquet(path)
