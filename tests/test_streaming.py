"""Streams equal batch: the streaming jobs, fed the logs as several files in
several micro-batches with a stop and a restart in between, end with the
same view as the batch query.  Replayed and empty batches change nothing."""

import os
import tempfile
import time
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lastleg import REFERENCE_CLOCK
from lastleg.plans import orders, pings, shipments
from lastleg.sources.tables import TABLE_NAMES
from lastleg.streaming import events, live

from .conftest import tables

LOGS = {"delivery_orders": "change_id", "order_calls": "id", "rider_pings": "id", "shipment_states": "id",
        "shipments": "id"}


def split_copy(spark, source, target, parts, first_parts=None, staged=("delivery_orders",)):
    """Copy the tables into ``target``; logs become ``parts`` files in key order.

    With ``first_parts`` only that many files of each ``staged`` log are
    written; the rest follow in :func:`add_rest`.
    """
    for name in TABLE_NAMES:
        df = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        path = os.path.join(target, f"{name}.parquet")
        if name not in LOGS:
            df.write.parquet(path)
            continue
        key = LOGS[name]
        bounds = df.agg(F.min(key), F.max(key)).first()
        width = (bounds[1] - bounds[0]) // parts + 1
        written = first_parts if first_parts is not None and name in staged else parts
        for i in range(written):
            chunk = df.where(((F.col(key) - bounds[0]) / width).cast("int") == i)
            chunk.coalesce(1).write.mode("append").parquet(path)
    return bounds


def add_rest(spark, source, target, parts, done, staged=("delivery_orders",)):
    for name in staged:
        key = LOGS[name]
        df = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        bounds = df.agg(F.min(key), F.max(key)).first()
        width = (bounds[1] - bounds[0]) // parts + 1
        for i in range(done, parts):
            chunk = df.where(((F.col(key) - bounds[0]) / width).cast("int") == i)
            chunk.coalesce(1).write.mode("append").parquet(os.path.join(target, f"{name}.parquet"))


def rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda r: tuple((v is not None, str(v)) for v in r))


@pytest.fixture(scope="module")
def split_tables(spark):
    """Tables whose logs arrive in two steps of files: half, then the rest."""
    source = tables("sf0.001")
    target = tempfile.mkdtemp(prefix="split-")
    split_copy(spark, source, target, parts=4, first_parts=2)
    return source, target


def run(job, **kw):
    q = job.start(**kw)
    q.awaitTermination()
    assert q.exception() is None


def test_order_monitor_stream_equals_batch(spark, split_tables):
    source, target = split_tables
    folder = tempfile.mkdtemp(prefix="om-")
    job = live.LiveView(spark, target, folder, "order_monitor", REFERENCE_CLOCK, max_files_per_trigger=1)
    run(job)
    first, documents = job.read().count(), job.documents().collect()
    assert first
    # A batch that runs again, an empty one and one of old versions change nothing.
    log = spark.read.parquet(os.path.join(source, "delivery_orders.parquet"))
    last = job.rows.versions().agg(F.max("batch")).first()[0]
    for again, batch_id in ((log.limit(5), last), (log.limit(0), last + 1), (log.where("change_id = 1"), last + 2)):
        job.process(again, batch_id)
    assert sorted(job.documents().collect()) == sorted(documents)
    # The rest of the log arrives; a restarted job picks it up from its checkpoint.
    add_rest(spark, source, target, 4, 2)
    job2 = live.LiveView(spark, target, folder, "order_monitor", REFERENCE_CLOCK, max_files_per_trigger=1)
    run(job2)
    expected = orders.order_monitor(spark, source)
    assert rows(job2.read(), expected.columns) == rows(expected, expected.columns)
    assert job2.documents().count() == expected.count() > first


def test_sla_and_lifecycle_streams_equal_batch(spark):
    source = tables("sf0.001")
    target = tempfile.mkdtemp(prefix="split-")
    split_copy(spark, source, target, parts=3)
    for name, expected in (("order_sla", orders.order_sla(spark, source)), ("shipment_lifecycle", shipments.shipment_lifecycle(spark, source))):
        job = live.LiveView(spark, target, tempfile.mkdtemp(prefix="live-"), name, REFERENCE_CLOCK, max_files_per_trigger=1)
        run(job)
        assert job.status.versions().count() > 1
        assert rows(job.read(), expected.columns) == rows(expected, expected.columns)


def test_ping_streams_equal_batch(spark):
    source = tables("sf0.001")
    target = tempfile.mkdtemp(prefix="split-")
    split_copy(spark, source, target, parts=4)
    latest = events.LatestPingJob(spark, target, tempfile.mkdtemp(prefix="lp-"), max_files_per_trigger=1)
    run(latest)
    cols = ["rider_id", "ping_id", "update_timestamp", "latitude", "longitude"]
    assert rows(latest.store.read(), cols) == rows(pings.latest_ping(spark, source), cols)
    sess = events.PingSessionsJob(spark, target, tempfile.mkdtemp(prefix="ps-"), max_files_per_trigger=1)
    run(sess)
    cols = ["rider_id", "session_start", "session_end", "pings"]
    assert rows(sess.read(), cols) == rows(pings.ping_activity_sessions(spark, source), cols)


def test_late_ping_joins_two_sessions(spark, tmp_path):
    # Pings made up for the test: minutes after ten o'clock, by id.
    ten = datetime(2024, 1, 30, 10)

    def arrived(minutes):
        return spark.createDataFrame([(i, 7, ten + timedelta(minutes=m)) for i, m in minutes],
                                     "id long, rider_id long, update_timestamp timestamp_ntz")

    job = events.PingSessionsJob(spark, str(tmp_path), str(tmp_path / "out"))
    def closed():
        return rows(job.closed.read().where("pings > 0"), ["session_start", "pings"])

    job.process(arrived([(1, 50), (2, 55), (3, 70), (4, 95)]), 0)
    assert [n for _, n in closed()] == [2, 1]  # the last one is still open
    for _ in range(2):  # a batch that runs again changes nothing
        job.process(arrived([(5, 62)]), 1)
        assert closed() == [(ten + timedelta(minutes=50), 4)]
        assert job.read().count() == 2
    job.process(arrived([(6, 200)]), 2)
    assert [n for _, n in closed()] == [4, 1]


def test_change_log_streams_equal_batch(spark):
    source = tables("sf0.001")
    target = tempfile.mkdtemp(prefix="split-")
    split_copy(spark, source, target, parts=3)
    dedup = events.ChangeDedupJob(spark, target, tempfile.mkdtemp(prefix="dd-"), max_files_per_trigger=1)
    run(dedup)
    run(dedup)
    log = spark.read.parquet(os.path.join(source, "delivery_orders.parquet"))
    cols = ["change_id", "id", "last_updated", "ingested_at", "status"]
    assert rows(dedup.read(), cols) == rows(log.dropDuplicates(["change_id"]), cols)
    win = events.WindowedChangesJob(spark, target, tempfile.mkdtemp(prefix="wc-"), max_files_per_trigger=1)
    run(win)
    w = F.window("last_updated", "15 minutes")
    expected = (log.dropDuplicates(["change_id"])
                .groupBy("cluster_id", w.start.alias("window_start"), w.end.alias("window_end"))
                .agg(F.count(F.lit(1)).alias("changes"), F.count_distinct("id").alias("orders"),
                     F.count_if(F.col("status") == 5).alias("delivered")))
    cols = ["cluster_id", "window_start", "window_end", "changes", "orders", "delivered"]
    assert rows(win.windows.read(), cols) == rows(expected, cols)


def test_watermark_windows_drop_late_pings(spark):
    # Hand-built pings of one rider.  The second file moves the watermark
    # past the first windows, which are then emitted; the third file brings a
    # ping for one of those closed windows, and it is discarded.
    root = tempfile.mkdtemp(prefix="wm-")
    path = os.path.join(root, "rider_pings.parquet")
    schema = "id bigint, rider_id bigint, latitude decimal(9,6), longitude decimal(9,6), update_timestamp timestamp_ntz"
    base = __import__("datetime").datetime(2024, 1, 30, 10, 0)
    minute = __import__("datetime").timedelta(minutes=1)
    first = [(i, 7, None, None, base + i * minute) for i in range(0, 25, 2)]
    second = [(101, 7, None, None, base + 60 * minute)]
    third = [(100, 7, None, None, base + 2 * minute)]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(path)
    for rows_ in (second, third):
        time.sleep(1.1)
        spark.createDataFrame(rows_, schema).coalesce(1).write.mode("append").parquet(path)
    job = events.PingWindowsJob(spark, root, tempfile.mkdtemp(prefix="wmout-"), max_files_per_trigger=1)
    run(job)
    got = {r.window_start: r.pings for r in job.read().collect()}
    assert got[base] == 3
    assert got[base + 5 * minute] == 2


def test_files_of_a_backlog_are_not_late(spark, tmp_path):
    # Pings made up for the test: the oldest come in the last file, and one is delivered twice.
    for hour, ids in ((14, (5, 6)), (13, (3, 4)), (9, (1, 2, 2))):
        rows_ = [(i, 7, datetime(2024, 1, 30, hour, i)) for i in ids]
        spark.createDataFrame(rows_, "id long, rider_id long, update_timestamp timestamp_ntz").coalesce(1).write.mode("append").parquet(
            str(tmp_path / "rider_pings.parquet"))
        time.sleep(1.1)
    got = {r.window_start.hour: r.pings for r in events.ping_windows_late_drop(spark, str(tmp_path)).collect() if r.window_start.hour < 14}
    assert got == {9: 2, 13: 2}
