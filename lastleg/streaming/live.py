"""Dashboard views kept live: each change is written once, as a row and as a document.

A view is refreshed by batches of a stream.  Views of orders, of calls and of
shipments follow the tables that they are made from.  Views that depend on the
clock or on whole tables are worked out anew with each tick.

Of the rows that a batch gives only those that changed are published.  Documents
for bulk loading are written first, then the rows, then a status record.  Spark
stores the stream's progress after that, so a crash repeats a batch but loses none.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import REFERENCE_CLOCK
from ..plans import orders, pings, riders, shipments, tickets
from ..plans.common import as_datetime
from ..session import run_folder
from ..sinks.batches import ATTEMPT, BATCH, KeyedBatches, batch_folder, newest
from ..sinks.documents import document_key, to_documents, write_bulk_files
from ..sinks.schemas import conform, declared_schema, write_field_types
from ..sources.streams import stream_table
from ..sources.tables import Tables
from .runner import run_to_end, start_batches

STATUS = "view string, run_time timestamp_ntz, row_count bigint, column_count int"


def utc_now() -> datetime:
    """The wall clock in UTC as a naive timestamp, like the tables' timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def ticks(spark: SparkSession) -> DataFrame:
    """A stream with one row for each batch, that only keeps time."""
    return spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()


@dataclass(frozen=True)
class ViewPlan:
    """How a view is kept live.

    ``rows(tables, as_of, changes)`` gives the view's rows for a batch of changes, or
    all rows if ``changes`` is None.  ``changes`` maps tables to the columns that the batch has of them; without any the view follows the clock.
    """

    rows: Callable[[Tables, datetime, DataFrame | None], DataFrame]
    key: list[str]
    changes: dict[str, list[str]] = field(default_factory=dict)
    order: list[str] = field(default_factory=list)
    period: str = "60 seconds"


def _sla_rows(t: Tables, as_of: datetime, changes: DataFrame | None) -> DataFrame:
    if changes is None:
        return orders.order_sla_view(t, as_of)
    ids = changes.select(F.col("key").alias("order_id")).distinct()
    versions = t.delivery_orders.join(ids.withColumnRenamed("order_id", "id"), "id", "left_semi")
    return orders.order_sla_view(t, as_of, versions=versions, calls=t.order_calls.join(ids, "order_id", "left_semi"))


def _lifecycle_rows(t: Tables, as_of: datetime, changes: DataFrame | None) -> DataFrame:
    if changes is None:
        return shipments.shipment_lifecycle_view(t)
    return shipments.shipment_lifecycle_view(t, t.shipments.join(changes.select(F.col("key").alias("id")).distinct(), "id", "left_semi"))


def _order_view(rows: Callable[[Tables, datetime, DataFrame | None], DataFrame]) -> ViewPlan:
    return ViewPlan(rows, ["order_id"], {"delivery_orders": ["*"]}, ["last_updated"])


VIEWS = {
    "order_monitor": _order_view(lambda t, a, c: orders.order_monitor_view(t, a, versions=c)),
    "clean_orders": _order_view(lambda t, a, c: orders.clean_orders_view(t, a, versions=c)),
    "slot_tracker": _order_view(lambda t, a, c: orders.slot_tracker_view(t, versions=c)),
    "location_audit": _order_view(lambda t, a, c: orders.location_audit_view(t, versions=c)),
    "order_sla": ViewPlan(_sla_rows, ["order_id"], {"delivery_orders": ["id AS key"], "order_calls": ["order_id AS key"]}),
    "shipment_lifecycle": ViewPlan(_lifecycle_rows, ["delivery_request_id"],
                                   {"shipments": ["id AS key"], "shipment_states": ["delivery_request_id AS key"]}),
    "otp_verification": ViewPlan(lambda t, a, c: orders.otp_verification_view(t, a), ["order_id"]),
    "rider_attendance": ViewPlan(lambda t, a, c: riders.rider_attendance_view(t, a), ["rider_id", "order_date"]),
    "rider_performance": ViewPlan(lambda t, a, c: riders.rider_performance_view(t, a), ["rider_id"]),
    "rider_location": ViewPlan(lambda t, a, c: pings.rider_location_view(t), ["rider_id"]),
    "ticket_monitor": ViewPlan(lambda t, a, c: tickets.ticket_monitor_view(t, a), ["ticket_id"], period="180 seconds"),
}


class LiveView:
    """One dashboard view, kept in ``folder``.

    ``as_of`` fixes the view's clock; without it each batch takes the current time.
    """

    def __init__(self, spark: SparkSession, root: str, folder: str, name: str, as_of=None, max_files_per_trigger: int | None = None):
        self.spark, self.root, self.folder, self.name = spark, root, folder.rstrip("/"), name
        self.as_of, self.max_files, self.plan = as_of, max_files_per_trigger, VIEWS[name]
        self.rows = KeyedBatches(spark, f"{self.folder}/rows", self.plan.key, self.plan.order)
        self.status = KeyedBatches(spark, f"{self.folder}/status", ["view"])

    def process(self, changes: DataFrame | None, batch_id: int) -> None:
        """Publish what a batch of changes, or a look at whole tables, changes in the view."""
        now = as_datetime(self.as_of) if self.as_of is not None else utc_now()
        view = self.plan.rows(Tables(self.spark, self.root), now, changes if self.plan.changes else None)
        schema = declared_schema(view)
        changed = self.rows.changed(conform(view, schema), batch_id).persist()
        try:
            count = changed.count()
            if count or batch_id == 0:
                write_field_types(self.spark, schema, batch_folder(f"{self.folder}/types", batch_id))
                write_bulk_files(to_documents(changed, document_key(*self.plan.key)), batch_folder(f"{self.folder}/documents", batch_id), self.name)
                self.rows.write(changed, batch_id)
            record = [(self.name, now, count, len(view.columns))]
            self.status.write(self.spark.createDataFrame(record, STATUS).coalesce(1), batch_id)
        finally:
            changed.unpersist()

    def start(self, trigger: dict | None = None) -> StreamingQuery:
        """Start refreshing; by default until all there is has been read."""
        stream = None
        for table, columns in self.plan.changes.items():
            more = stream_table(self.spark, self.root, table, self.max_files).selectExpr(*columns)
            stream = more if stream is None else stream.unionByName(more)
        return start_batches(ticks(self.spark) if stream is None else stream, self.folder, self.process, trigger=trigger)

    def watch(self, period: str | None = None) -> StreamingQuery:
        """Start refreshing once in each period, until stopped."""
        return self.start({"processingTime": period or self.plan.period})

    def read(self) -> DataFrame:
        return self.rows.read()

    def documents(self) -> DataFrame:
        """``(doc_id, body)``: the newest of the published documents for each key, read back from the bulk files."""
        lines = self.spark.read.text(f"{self.folder}/documents").where(~F.col("value").startswith('{"index"'))
        key = F.concat(*[F.get_json_object("value", f"$.{k}") for k in self.plan.key])
        order = [F.get_json_object("value", f"$.{c}").alias(c) for c in self.plan.order]
        found = newest(lines.select(key.alias("doc_id"), F.col("value").alias("body"), *order, BATCH, ATTEMPT), ["doc_id"], self.plan.order)
        return found.select("doc_id", "body")


def publish_all(spark: SparkSession, root: str, folder: str, as_of=REFERENCE_CLOCK, live: bool = False, parallel: int = 4) -> dict[str, LiveView]:
    """Publish every view over all there is: in one batch each, or ``live`` as streams with a restart.

    The views are independent, so up to ``parallel`` of them run side by side.
    """
    views = {name: LiveView(spark, root, f"{folder}/{name}", name, as_of) for name in VIEWS}
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        list(pool.map(lambda v: run_to_end(v.start) if live else v.process(None, 0), views.values()))
    return views


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for more in frames[1:]:
        out = out.unionByName(more)
    return out


def job_status(spark, root: str, as_of=REFERENCE_CLOCK) -> DataFrame:
    """Status record of every view after one full run."""
    return _union([v.status.read() for v in publish_all(spark, root, run_folder(spark, "job_status"), as_of).values()])


def documents_of(t: Tables, name: str, as_of=REFERENCE_CLOCK) -> DataFrame:
    """One JSON document for each row of a view, with the view's declared field types."""
    view = VIEWS[name].rows(t, as_datetime(as_of), None)
    return to_documents(conform(view, declared_schema(view)), document_key(*VIEWS[name].key))


def view_documents(spark, root: str, as_of=REFERENCE_CLOCK) -> DataFrame:
    """One JSON document per order of the order monitor, published in one batch and read back."""
    job = LiveView(spark, root, run_folder(spark, "view_documents"), "order_monitor", as_of)
    job.process(None, 0)
    return job.documents()


def live_view_documents(spark, root: str, as_of=REFERENCE_CLOCK) -> DataFrame:
    """The documents of all views, published by streams with a restart and read back."""
    views = publish_all(spark, root, run_folder(spark, "live_view_documents"), as_of, live=True)
    return _union([v.documents().select(F.lit(name).alias("view"), "doc_id", "body") for name, v in views.items()])


def _streamed(spark, root: str, name: str, as_of=REFERENCE_CLOCK) -> DataFrame:
    job = LiveView(spark, root, run_folder(spark, f"{name}_stream"), name, as_of)
    run_to_end(job.start)
    return job.read()


def order_monitor_stream(spark, root: str, as_of=REFERENCE_CLOCK) -> DataFrame:
    """The order monitor built by a stream over the whole change log, with a restart."""
    return _streamed(spark, root, "order_monitor", as_of).select(
        "order_id", "last_updated", "order_status", "rider_id", "cluster_id", "ld_update_timestamp", "rider_location")


def order_sla_stream(spark, root: str, as_of=REFERENCE_CLOCK) -> DataFrame:
    """The SLA view built from the streams of orders and calls, with a restart."""
    return _streamed(spark, root, "order_sla", as_of).select(
        "order_id", "last_updated", "rider_calls", "seller_calls", "last_called_at", "met_pickup_sla", "met_delivery_sla", "met_sla")


def shipment_lifecycle_stream(spark, root: str) -> DataFrame:
    """The shipment lifecycle built from the streams of shipments and their state log, with a restart."""
    return _streamed(spark, root, "shipment_lifecycle").select("delivery_request_id", "last_updated", "order_status", "at_delivered", "at_rto")
