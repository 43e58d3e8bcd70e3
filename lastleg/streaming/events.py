"""Streaming operators over the raw logs: de-duplication, windowed counts,
latest positions and activity sessions.

None of them drops a row for arriving late: state is kept per key (or per
window) for as long as late rows may come, and the final result equals the
same computation over the whole table.  The one exception is
:class:`PingWindowsJob`, whose purpose is to show event-time windows that
close at a watermark and discard what arrives after it.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.latest import current_versions
from ..session import run_folder
from ..sinks.batches import KeyedBatches
from ..sources.streams import stream_table
from .runner import run_to_end, start_batches

SESSION_GAP = timedelta(minutes=10)
#: Size of the files that go into one micro-batch where its state has to be bounded.
BATCH_BYTES = 128 * 1024 * 1024


# ---------------------------------------------------------------- de-duplicated change log

class ChangeDedupJob:
    """The order change log with repeated deliveries of a change removed.

    Seen change ids live in checkpointed operator state; the output is a
    file sink, whose own commit log makes every change appear exactly once
    across replays and restarts.
    """

    def __init__(self, spark: SparkSession, root: str, folder: str, max_files_per_trigger=None):
        self.spark, self.root, self.folder, self.max_files = spark, root, folder, max_files_per_trigger

    def start(self, trigger: dict | None = None):
        s = stream_table(self.spark, self.root, "delivery_orders", self.max_files)
        s = s.dropDuplicates(["change_id"])
        return (s.writeStream.format("parquet").option("path", f"{self.folder}/log")
                .option("checkpointLocation", f"{self.folder}/_checkpoint")
                .trigger(**(trigger or {"availableNow": True})).start())

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/log")


def order_change_dedup_stream(spark, root: str) -> DataFrame:
    """Every order change exactly once, from the streamed change log with a restart."""
    job = ChangeDedupJob(spark, root, run_folder(spark, "order_change_dedup_stream"))
    run_to_end(job.start)
    return job.read().select("change_id", "id", "last_updated", "ingested_at", "status")


# ---------------------------------------------------------------- windowed change counts

class WindowedChangesJob:
    """Order changes per zone in 15-minute event-time windows, kept exact.

    Spark's streaming state holds for each window which changes and orders it has
    seen, so repeated deliveries count once.  Windows never close: a late change still lands
    in its window, which is then written anew.
    """

    def __init__(self, spark: SparkSession, root: str, folder: str, width: str = "15 minutes",
                 max_files_per_trigger=None):
        self.spark, self.root, self.folder, self.width, self.max_files = spark, root, folder, width, \
            max_files_per_trigger
        self.windows = KeyedBatches(spark, f"{folder}/windows", ["cluster_id", "window_start"])

    def start(self, trigger: dict | None = None):
        w = F.window("last_updated", self.width)
        seen = stream_table(self.spark, self.root, "delivery_orders", self.max_files).groupBy("cluster_id", w.alias("w")).agg(
            F.collect_set("change_id").alias("changes"), F.collect_set("id").alias("orders"),
            F.collect_set(F.when(F.col("status") == 5, F.col("change_id"))).alias("delivered"))
        counts = seen.select("cluster_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                             *[F.size(c).cast("long").alias(c) for c in ("changes", "orders", "delivered")])
        return start_batches(counts, self.folder, self.windows.write, output_mode="update", trigger=trigger)


def order_changes_windowed(spark, root: str) -> DataFrame:
    """Order changes per zone and 15-minute window, from the streamed change log with a restart."""
    job = WindowedChangesJob(spark, root, run_folder(spark, "order_changes_windowed"))
    run_to_end(job.start)
    return job.windows.read().select("cluster_id", "window_start", "window_end", "changes", "orders", "delivered")


# ---------------------------------------------------------------- latest position per rider

class LatestPingJob:
    """Each rider's current position, as a stateful streaming aggregation.

    The state holds one row per rider (the newest ping by time, then id);
    each micro-batch writes the riders it updated.
    """

    def __init__(self, spark: SparkSession, root: str, folder: str, max_files_per_trigger=None):
        self.spark, self.root, self.folder, self.max_files = spark, root, folder, max_files_per_trigger
        self.store = KeyedBatches(spark, f"{folder}/view", ["rider_id"], ["update_timestamp", "ping_id"])

    def process(self, updated: DataFrame, batch_id: int) -> None:
        rows = updated.select("rider_id", F.col("p.id").alias("ping_id"), "p.update_timestamp",
                              "p.latitude", "p.longitude")
        self.store.write(rows, batch_id)

    def start(self, trigger: dict | None = None):
        s = stream_table(self.spark, self.root, "rider_pings", self.max_files)
        latest = s.groupBy("rider_id").agg(
            F.max_by(F.struct("id", "update_timestamp", "latitude", "longitude"),
                     F.struct("update_timestamp", "id")).alias("p"))
        return start_batches(latest, self.folder, self.process, output_mode="update", trigger=trigger)


def ping_stream_latest(spark, root: str) -> DataFrame:
    """Current position per rider from the streamed pings, with a restart."""
    job = LatestPingJob(spark, root, run_folder(spark, "ping_stream_latest"))
    run_to_end(job.start)
    return job.store.read()


# ---------------------------------------------------------------- activity sessions

def merge_intervals(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Merge ``(rider_id, session_start, session_end, pings)`` intervals of each
    rider whose gap to everything before them is at most ``gap``.

    Those that start within the same hour are merged first, so a rider with
    very many pings is spread over tasks.
    """
    hourly = intervals.withColumn("__hour", F.date_trunc("hour", "session_start"))
    return _merged(_merged(hourly, ["rider_id", "__hour"], gap).drop("__hour"), ["rider_id"], gap)


def _merged(intervals: DataFrame, keys: list[str], gap: timedelta) -> DataFrame:
    gap_us = int(gap.total_seconds() * 1_000_000)
    order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_end = F.max("session_end").over(before)
    brk = F.when(prev_end.isNull() | (F.timestamp_diff("MICROSECOND", prev_end, F.col("session_start")) > gap_us),
                 F.lit(1)).otherwise(F.lit(0))
    tagged = intervals.withColumn("__brk", brk).withColumn("__sid", F.sum("__brk").over(running))
    return tagged.groupBy(*keys, "__sid").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("pings").alias("pings")).drop("__sid")


class PingSessionsJob:
    """Activity sessions of riders kept current from the ping stream.

    Pings are de-duplicated by id in operator state.  Each micro-batch merges its
    pings with the sessions they can touch, so late pings extend, split nothing and
    bridge sessions exactly as a batch recomputation would.  ``closed`` gets a
    session once no ping in order can extend it, and again if a late one changes it.
    Sessions that went into another one have no pings.
    """

    def __init__(self, spark: SparkSession, root: str, folder: str, gap: timedelta = SESSION_GAP,
                 max_files_per_trigger=None):
        self.spark, self.root, self.folder, self.gap, self.max_files = spark, root, folder, gap, \
            max_files_per_trigger
        key = ["rider_id", "session_start"]
        self.sessions = KeyedBatches(spark, f"{folder}/sessions", key)
        self.closed = KeyedBatches(spark, f"{folder}/closed", key)

    def process(self, pings: DataFrame, batch_id: int) -> None:
        pings = pings.select("rider_id", "update_timestamp").persist()
        try:
            if not pings.isEmpty():
                self._add(pings, batch_id)
        finally:
            pings.unpersist()

    def _add(self, pings: DataFrame, batch_id: int) -> None:
        key, gap = self.sessions.key, F.expr(f"INTERVAL {int(self.gap.total_seconds())} SECONDS")
        new = pings.select("rider_id", F.col("update_timestamp").alias("session_start"),
                           F.col("update_timestamp").alias("session_end"), F.lit(1).cast("bigint").alias("pings"))
        stored = self.sessions.read(before=batch_id)
        near = new.limit(0)
        if stored is not None:
            first_new = pings.groupBy("rider_id").agg(F.min("update_timestamp").alias("first"))
            near = stored.where("pings > 0").join(first_new, "rider_id").where(F.col("session_end") >= F.col("first") - gap).select(*new.columns)
        merged = merge_intervals(new.unionByName(near), self.gap).select(*new.columns)
        gone = near.join(merged, key, "left_anti").withColumn("pings", F.lit(0).cast("bigint"))
        self.sessions.write(merged.unionByName(gone), batch_id)
        every = self.sessions.read()
        newest = every.agg(F.max("session_end").alias("newest"))
        ended = every.join(F.broadcast(newest), F.col("session_end") < F.col("newest") - gap).drop("newest")  # one row
        self.closed.write(self.closed.changed(ended, batch_id), batch_id)

    def read(self) -> DataFrame:
        """All sessions so far, the open ones included."""
        return self.sessions.read().where("pings > 0")

    def start(self, trigger: dict | None = None):
        s = stream_table(self.spark, self.root, "rider_pings", self.max_files).dropDuplicates(["id"])
        return start_batches(s, self.folder, self.process, trigger=trigger)


def ping_sessions_stream(spark, root: str) -> DataFrame:
    """Activity sessions from the streamed pings, with a restart."""
    job = PingSessionsJob(spark, root, run_folder(spark, "ping_sessions_stream"))
    run_to_end(job.start)
    return job.read().select("rider_id", "session_start", "session_end", "pings")


# ---------------------------------------------------------------- windows closed by a watermark

class PingWindowsJob:
    """Five-minute ping counts per rider in event-time windows closed by a watermark.

    A window is emitted once the watermark (newest event time seen minus
    ``delay``) passes its end; pings for a window already closed are
    discarded.  State is bounded by the delay and the size of a micro-batch: it
    holds the ids of each open window's pings, so repeated rows count once.
    """

    def __init__(self, spark: SparkSession, root: str, folder: str, width: str = "5 minutes",
                 delay: str = "10 minutes", max_files_per_trigger=None, max_bytes_per_trigger=None):
        self.spark, self.root, self.folder = spark, root, folder
        self.width, self.delay, self.max_files, self.max_bytes = width, delay, max_files_per_trigger, max_bytes_per_trigger

    def start(self, trigger: dict | None = None):
        s = stream_table(self.spark, self.root, "rider_pings", self.max_files, self.max_bytes)
        # The watermark needs a zoned timestamp; the session time zone is UTC.
        s = s.withColumn("event_time", F.col("update_timestamp").cast("timestamp")).withWatermark("event_time", self.delay)
        w = F.window("event_time", self.width)
        counts = (s.groupBy("rider_id", w.alias("w"))
                  .agg(F.collect_set("id").alias("ids"))
                  .select("rider_id", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                          F.col("w.end").cast("timestamp_ntz").alias("window_end"), F.size("ids").cast("long").alias("pings")))
        return (counts.writeStream.outputMode("append").format("parquet").option("path", f"{self.folder}/windows")
                .option("checkpointLocation", f"{self.folder}/_checkpoint")
                .trigger(**(trigger or {"availableNow": True})).start())

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/windows")


def ping_windows_late_drop(spark, root: str) -> DataFrame:
    """Closed five-minute ping windows per rider from the streamed pings.

    Files that are there already may be read in any order, so many go into one
    micro-batch: their pings are not late.
    """
    job = PingWindowsJob(spark, root, run_folder(spark, "ping_windows_late_drop"), max_bytes_per_trigger=BATCH_BYTES)
    run_to_end(job.start)
    return job.read()


# ---------------------------------------------------------------- current orders

class CurrentOrdersJob:
    """The current version of every order, maintained from the change log.

    Pass it to the plans as ``Tables.with_tables(current_orders=job.read())``: they
    read it instead of ranking the whole log.  A version that arrives late never
    replaces a newer one.
    """

    def __init__(self, spark: SparkSession, root: str, folder: str, max_files_per_trigger=None):
        self.spark, self.root, self.folder, self.max_files = spark, root, folder, max_files_per_trigger
        self.rows = KeyedBatches(spark, f"{folder}/rows", ["id"], ["last_updated", "change_id"])

    def process(self, changes: DataFrame, batch_id: int) -> None:
        self.rows.write(current_versions(changes), batch_id)

    def start(self, trigger: dict | None = None):
        return start_batches(stream_table(self.spark, self.root, "delivery_orders", self.max_files), self.folder, self.process, trigger=trigger)

    def read(self) -> DataFrame:
        return self.rows.read()
