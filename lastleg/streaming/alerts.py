"""Alerts for open orders that pass their pickup or delivery SLA.

Spark's streaming state keeps the versions of each order and the alerts that are
out for it.  A timeout wakes an order when its next SLA runs out, so an alert
comes in time even if nothing about the order changes.  A late change
corrects an alert or withdraws it.

Orders with neighbouring ids share a state, since a call for a state costs far more than the work for one order.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from .. import REFERENCE_CLOCK
from ..plans.common import clock
from ..plans.model import OPEN_STATUSES
from ..session import run_folder
from ..sinks.batches import KeyedBatches
from ..sources.streams import stream_table
from ..sources.tables import Tables
from .runner import run_to_end, start_batches

#: For each kind of alert: the outlet's SLA, its minutes where there is none, and the time of the order that ends it.
KINDS = {"pickup": ("pickup_sla", 15, "pickup_time"), "delivery": ("delivered_sla", 45, "delivered_time")}
#: What an alert says besides its order and kind; times are microseconds in the state.
ALERT = ("seller_id", "cluster_id", "rider_id", "due_at", "reached_at")

#: How many neighbouring order ids share a state.
SHARED = 100


def micros(time) -> F.Column:
    return F.unix_micros(F.col(time).cast("timestamp") if isinstance(time, str) else time.cast("timestamp"))


def versions_with_sla(changes: DataFrame, outlets: DataFrame) -> DataFrame:
    """``(order_id, version)``: each change as a JSON list of numbers, as :func:`alerts_due` reads it."""
    sla = outlets.select(F.col("id").alias("seller_id"), *[F.coalesce(c, F.lit(m)).alias(c) for c, m, _ in KINDS.values()])
    times = [x for c, _, reached in KINDS.values() for x in (micros("order_time") + F.col(c).cast("long") * 60_000_000, micros(reached))]
    fields = [micros("last_updated"), *map(F.col, ("change_id", "status", "seller_id", "cluster_id", "rider_id")), *times]
    return changes.join(sla, "seller_id", "left").select(
        F.col("id").alias("order_id"), F.to_json(F.array(*[f.cast("long") for f in fields])).alias("version"))


def alerts_due(versions: list[list], now: int) -> tuple[list, int | None]:
    """For each kind the alert that an order calls for, or None; and when the next one falls due.

    ``versions`` are sorted by age.  Without any version at the due time the order counts as open.
    """
    alerts, later, current = [], [], versions[-1]
    for due, reached in (current[6:8], current[8:10]):
        alerts.append(None)
        if due is None or reached is not None and reached < due:
            continue
        then = [v[2] for v in versions if v[0] <= due]
        if then and then[-1] not in OPEN_STATUSES:
            continue
        if due <= now:
            alerts[-1] = [*current[3:6], due, reached]
        else:
            later.append(due)
    return alerts, min(later, default=None)


def following(fixed: int | None):
    """The function that Spark calls with new versions of neighbouring orders, or once their timeout has passed."""

    def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        orders = json.loads(state.get[0]) if state.exists else {}  # by id: versions, published alerts
        if not state.hasTimedOut:
            arrived: dict[str, dict] = {}
            for frame in frames:
                for order, version in zip(frame["order_id"], map(json.loads, frame["version"])):
                    arrived.setdefault(str(order), {})[version[1]] = version  # copies of a change count once
            for order, new in arrived.items():
                versions, published = orders.get(order, ([], [None] * len(KINDS)))
                orders[order] = [sorted(({v[1]: v for v in versions} | new).values(), key=lambda v: v[:2]), published]
        now = state.getCurrentProcessingTimeMs() * 1000 if fixed is None else fixed
        changed, next_due = [], []
        for order, (versions, published) in orders.items():
            alerts, later = alerts_due(versions, now)
            changed += [(int(order), kind, json.dumps(a)) for kind, a, old in zip(KINDS, alerts, published) if a != old]
            next_due += [] if later is None else [later]
            orders[order] = [versions, alerts]
        state.update((json.dumps(orders),))
        if next_due and fixed is None:
            state.setTimeoutDuration((min(next_due) - now) // 1000 + 1)
        if changed:
            yield pd.DataFrame(changed, columns=["order_id", "kind", "alert"])

    return follow


class SlaAlertsJob:
    """Alerts published in ``folder``, each once.

    ``as_of`` fixes the clock; then the job ends once all there is has been read.
    Without it the job follows the current time, and so runs until it is stopped.
    """

    def __init__(self, spark: SparkSession, root: str, folder: str, as_of=None, max_files_per_trigger: int | None = None):
        self.spark, self.root, self.folder, self.max_files = spark, root, folder, max_files_per_trigger
        self.now = None if as_of is None else spark.range(1).select(micros(clock(as_of))).first()[0]
        self.alerts = KeyedBatches(spark, f"{folder}/alerts", ["order_id", "kind"])

    def process(self, changed: DataFrame, batch_id: int) -> None:
        """Write new, corrected and withdrawn alerts; a withdrawn one has no ``due_at``."""
        said = F.from_json("alert", "array<long>")
        values = [F.get(said, k) for k in range(len(ALERT))]
        columns = [F.timestamp_micros(v).cast("timestamp_ntz").alias(c) if c.endswith("_at") else v.alias(c) for c, v in zip(ALERT, values)]
        rows = changed.select("order_id", "kind", *columns).persist()
        try:
            if batch_id == 0 or not rows.isEmpty():  # time may pass without any alert
                self.alerts.write(rows, batch_id)
        finally:
            rows.unpersist()

    def start(self, trigger: dict | None = None):
        changes = stream_table(self.spark, self.root, "delivery_orders", self.max_files)
        timeout = GroupStateTimeout.ProcessingTimeTimeout if self.now is None else GroupStateTimeout.NoTimeout
        if self.now is None:
            trigger = trigger or {"processingTime": "60 seconds"}
        versions = versions_with_sla(changes, Tables(self.spark, self.root).outlets)
        found = versions.withColumn("neighbours", F.floor(F.col("order_id") / SHARED)).groupBy("neighbours").applyInPandasWithState(
            following(self.now), "order_id long, kind string, alert string", "body string", "update", timeout)
        return start_batches(found, self.folder, self.process, output_mode="update", trigger=trigger)

    def read(self) -> DataFrame:
        """The alerts that stand."""
        return self.alerts.read().where("due_at is not null").select("order_id", "kind", *ALERT)


def sla_breach_alerts(spark: SparkSession, root: str, as_of=REFERENCE_CLOCK) -> DataFrame:
    """Alerts from the streamed order change log, with a restart."""
    job = SlaAlertsJob(spark, root, run_folder(spark, "sla-alerts"), as_of)
    run_to_end(job.start)
    return job.read()
