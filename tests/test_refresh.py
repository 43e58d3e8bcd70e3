"""Views that follow the clock, published documents, and the tables of batches that hold them."""

import json
import tempfile
import time
from datetime import datetime, timedelta

from lastleg import REFERENCE_CLOCK
from lastleg.__main__ import main
from lastleg.plans import orders, reports, riders, tickets
from lastleg.sinks.batches import KeyedBatches
from lastleg.sinks.documents import write_bulk_files
from lastleg.sinks.schemas import conform, declared_schema, field_types
from lastleg.sources.tables import Tables
from lastleg.streaming import live
from lastleg.streaming.events import CurrentOrdersJob

from .conftest import tables


def rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda r: tuple((v is not None, str(v)) for v in r))


def test_batches_keep_the_newest_row(spark, tmp_path):
    def some(*values):
        return spark.createDataFrame(values, "k int, t int, v string")

    store = KeyedBatches(spark, str(tmp_path / "v"), ["k"], ["t"])
    assert store.read() is None
    first = some((1, 10, "a"), (None, 1, "n"))
    assert store.changed(first, 0).count() == 2
    store.write(first, 0)
    more = some((1, 5, "late"), (None, 2, "n2"), (2, 1, None))
    assert rows(store.changed(more, 1), ["k", "v"]) == [(None, "n2"), (2, None)]
    for _ in range(2):  # the second time after a crash
        store.write(more, 1)
        assert rows(store.changed(more, 1), ["k", "v"]) == [(None, "n2"), (2, None)]
    assert store.changed(more, 2).count() == 0
    expected = [(None, 2, "n2"), (1, 10, "a"), (2, 1, None)]
    assert rows(store.read(), ["k", "t", "v"]) == expected
    store.merge_into(str(tmp_path / "merged"))
    merged = KeyedBatches(spark, str(tmp_path / "merged"), ["k"], ["t"])
    assert rows(merged.read(), ["k", "t", "v"]) == expected and merged.versions().count() == 3
    merged.write(some((1, 11, "b")), 2)
    assert rows(merged.read(), ["k", "v"]) == [(None, "n2"), (1, "b"), (2, None)]


def test_clock_view_publishes_changes_only(spark, tmp_path):
    root = tables("sf0.001")
    job = live.LiveView(spark, root, str(tmp_path), "ticket_monitor", REFERENCE_CLOCK)
    job.process(None, 0)
    expected = tickets.ticket_monitor(spark, root)
    assert rows(job.read(), expected.columns) == rows(expected, expected.columns)
    documents = sorted(job.documents().collect())
    # Six days later some tickets left the view; their documents stay.
    later = live.LiveView(spark, root, str(tmp_path), "ticket_monitor", REFERENCE_CLOCK + timedelta(days=6))
    later.process(None, 1)
    assert sorted(later.documents().collect()) == documents
    status = later.status.read().first()
    assert (status.view, status.run_time, status.row_count) == ("ticket_monitor", REFERENCE_CLOCK + timedelta(days=6), 0)
    types = json.loads(spark.read.text(f"{tmp_path}/types").first().value)["properties"]
    assert types["status_str"] == {"type": "keyword"} and types["description"] == {"type": "text"} and types["ticket_id"] == {"type": "bigint"}


def test_bulk_files_are_packed(spark, tmp_path):
    docs = spark.range(5_000).selectExpr("cast(id as string) AS doc_id", """concat('{"order_id":', id, ',"rider_name":null}') AS body""")
    write_bulk_files(docs.coalesce(1), str(tmp_path / "bulk"), "orders")
    lines = [r.value for r in spark.read.text(str(tmp_path / "bulk")).collect()]
    assert len(lines) == 10_000 and json.loads(lines[0]) == {"index": {"_index": "orders", "_id": "0"}}
    assert sum(f.stat().st_size for f in (tmp_path / "bulk").glob("part-*")) < sum(map(len, lines)) / 4


def test_live_documents_of_all_views(spark):
    root = tables("sf0.001")
    got = {}
    for r in live.live_view_documents(spark, root).collect():
        assert got.setdefault(r.view, {}).setdefault(r.doc_id, r.body) == r.body
    assert set(got) <= set(live.VIEWS)
    for name in live.VIEWS:
        expected = {r.doc_id: r.body for r in live.documents_of(Tables(spark, root), name).collect()}
        assert {k: json.loads(v) for k, v in got.get(name, {}).items()} == {k: json.loads(v) for k, v in expected.items()}


def test_fields_have_kinds(spark):
    view = orders.order_monitor(spark, tables("sf0.001"))
    out = conform(view, declared_schema(view))
    meta = {f.name: f.metadata for f in out.schema.fields}
    assert meta["rider_location"] == {"kind": "geo_point"} and meta["outlet_name"] == {"kind": "keyword"}
    assert out.columns == view.columns
    codes = orders.otp_verification(spark, tables("sf0.001"))
    assert "otp" not in field_types(declared_schema(codes))


def test_maintained_current_orders_give_the_same_reports(spark, tmp_path):
    root = tables("sf0.001")
    job = CurrentOrdersJob(spark, root, str(tmp_path))
    live.run_to_end(job.start)
    base = Tables(spark, root)
    kept = base.with_tables(current_orders=job.read())
    for view in (reports.payment_mode_daily_view, reports.order_lifecycle_funnel_view, riders.issue_pivot_view):
        a, b = view(base), view(kept)
        assert rows(a, a.columns) == rows(b, b.columns)


def test_watch_refreshes_until_stopped(spark, monkeypatch):
    folder, started = tempfile.mkdtemp(prefix="watch-"), []

    def awaited(query, timeout=None):
        started.append(query)
        end = time.time() + 60
        while query.isActive and time.time() < end and (query.lastProgress or {"batchId": 0})["batchId"] < 2:
            time.sleep(0.2)
        query.stop()

    monkeypatch.setattr("pyspark.sql.streaming.StreamingQuery.awaitTermination", awaited)
    main(["watch", "rider_attendance", "--tables", tables("sf0.001"), "--out", folder, "--period", "1 second"])
    job = live.LiveView(spark, tables("sf0.001"), folder, "rider_attendance")
    assert len(started) == 1 and job.status.versions().count() >= 2
    assert job.status.read().first().run_time > datetime(2024, 2, 1)
