"""Repeated and late runs of the billing ledger, alerts through time and restarts, and the error of return risks."""

import json
import shutil
import time
from datetime import UTC, date, datetime, timedelta
from types import SimpleNamespace

import pandas as pd
from pyspark.sql import functions as F

from lastleg import REFERENCE_CLOCK
from lastleg.plans.returns import CHECK_FROM, return_risk_view, shipments_with_outcome
from lastleg.sinks.ledger import ChainLedger
from lastleg.sources.tables import Tables
from lastleg.streaming.alerts import SlaAlertsJob, following, sla_breach_alerts
from lastleg.streaming.runner import run_to_end

from .conftest import tables


def test_corrections_and_repeated_runs(spark, tmp_path):
    outlets = spark.createDataFrame([(1, 10), (2, 20), (3, 10)], "id long, chain_id long")
    # change, order, day it came in, last_updated, status, outlet, charge
    changes = [(1, 7, 1, 1, 5, 1, "9.50"), (2, 7, 2, 2, 5, 2, "9.50"), (3, 8, 1, 1, 4, 1, "5.00"), (4, 8, 3, 3, 5, 3, "5.00"), (4, 8, 3, 3, 5, 3, "5.00"),
               (5, 8, 4, 2, 6, 1, None), (6, 9, 1, 1, 5, 99, "1.00"), (7, 9, 4, 4, 5, None, "1.00"), (8, 5, 1, 1, 5, 1, "2.00"), (9, 5, 4, 4, 302, 1, "2.00")]
    log = spark.createDataFrame(
        [(c, i, datetime(2024, 1, d), datetime(2024, 1, u), s, o, a) for c, i, d, u, s, o, a in changes],
        "change_id long, id long, ingested_at timestamp_ntz, last_updated timestamp_ntz, status int, seller_id long, charge string",
    ).withColumn("invoice", F.struct(F.col("charge").cast("decimal(12,2)").alias("final_charge")))
    t = Tables(spark, "").with_tables(outlets=outlets, delivery_orders=log)
    ledger = ChainLedger(spark, f"{tmp_path}/ledger")
    for day in (2, 3, 2, 4, 5, 5, 3):
        ledger.run(t, date(2024, 1, day))
    rows = sorted((r.run_at.day, r.chain_id, r.order_id, r.kind, float(r.amount)) for r in ledger.read().collect())
    assert rows == [(2, 10, 5, "charge", 2.0), (2, 10, 7, "charge", 9.5), (3, 10, 7, "correction", -9.5), (3, 20, 7, "charge", 9.5),
                    (4, 10, 8, "charge", 5.0), (5, 10, 5, "correction", -2.0)]
    moved = t.with_tables(outlets=outlets.withColumn("chain_id", F.when(F.col("id") == 3, 30).otherwise(F.col("chain_id"))))
    ledger.run(moved, date(2024, 1, 6))
    assert ledger.read().count() == len(rows)
    ledger.run(moved, date(2024, 1, 6), recheck=True)
    assert {(r.chain_id, r.order_id, float(r.amount)) for r in ledger.read().where("run_at = '2024-01-06'").collect()} == {(10, 8, -5.0), (30, 8, 5.0)}


def test_alerts_do_not_depend_on_batches(spark, tmp_path):
    root = tables("odd")
    shutil.copy(f"{root}/outlets.parquet", tmp_path)
    log = spark.read.parquet(f"{root}/delivery_orders.parquet").withColumn("part", F.pmod(F.xxhash64("change_id"), F.lit(3)))
    job = SlaAlertsJob(spark, str(tmp_path), f"{tmp_path}/alerts", REFERENCE_CLOCK, 1)
    for part in range(3):  # versions of one order come in any sequence
        log.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{tmp_path}/delivery_orders.parquet")
        run_to_end(job.start)
    assert sorted(job.read().collect(), key=str) == sorted(sla_breach_alerts(spark, root).collect(), key=str)


def test_neighbouring_orders_share_a_state():
    # Made up: two orders, due at 10 and 20 for pickup and at 90 for delivery; the second one is picked up in time later on.
    state = SimpleNamespace(exists=False, hasTimedOut=False, get=None)
    state.update = lambda value: vars(state).update(exists=True, get=value)

    def arrive(*versions):
        frame = pd.DataFrame([(order, json.dumps(v)) for order, v in versions], columns=["order_id", "version"])
        return [(r.order_id, r.kind, json.loads(r.alert)) for out in following(50)((0,), iter([frame]), state) for r in out.itertuples()]

    first, second = [1, 1, 0, 5, 6, 7, 10, None, 90, None], [2, 2, 0, 5, 6, 7, 20, None, 90, None]
    assert arrive((1, first), (2, second)) == [(1, "pickup", [5, 6, 7, 10, None]), (2, "pickup", [5, 6, 7, 20, None])]
    assert arrive((1, first)) == []
    assert arrive((2, [3, 3, 4, 5, 6, 7, 20, 15, 90, None])) == [(2, "pickup", None)]


def test_time_alone_raises_an_alert_and_a_late_change_withdraws_it(spark, tmp_path):
    spark.createDataFrame([(1, 15, None)], "id long, pickup_sla int, delivered_sla int").write.parquet(f"{tmp_path}/outlets.parquet")
    placed = datetime.now(UTC).replace(tzinfo=None) - timedelta(minutes=15) + timedelta(seconds=25)
    schema = ("id long, change_id long, last_updated timestamp_ntz, status int, seller_id long, cluster_id long, rider_id long, "
              "order_time timestamp_ntz, pickup_time timestamp_ntz, delivered_time timestamp_ntz")

    def arrive(change, status, minutes, picked_up):
        row = (5, change, placed + timedelta(minutes=minutes), status, 1, None, 3, placed, picked_up, None)
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/delivery_orders.parquet")

    def wait(done):
        end = time.time() + 90
        while not done() and time.time() < end:
            time.sleep(0.5)
        assert done()

    arrive(1, 1, 1, None)
    job = SlaAlertsJob(spark, str(tmp_path), f"{tmp_path}/alerts")
    query = job.start({"processingTime": "1 second"})
    try:
        wait(lambda: query.lastProgress is not None)
        wait(lambda: job.read().count() == 1)
        alert = job.read().first()
        assert (alert.order_id, alert.kind, alert.cluster_id, alert.rider_id, alert.reached_at) == (5, "pickup", None, 3, None)
        assert alert.due_at == placed + timedelta(minutes=15) < datetime.now(UTC).replace(tzinfo=None)
        arrive(2, 4, 10, placed + timedelta(minutes=10))
        wait(lambda: job.read().count() == 0)
    finally:
        query.stop()
    assert job.alerts.versions().count() == 2


def test_return_risks(spark):
    t = Tables(spark, tables("sf0.1"))
    rows = return_risk_view(t).collect()
    assert all(0 <= r.risk <= 1 for r in rows) and len({r.delivery_request_id for r in rows}) == len(rows)
    share = shipments_with_outcome(t).where(F.col("returned").isNotNull() & (F.col("creation_date") < CHECK_FROM)).agg(F.avg(F.col("returned").cast("int"))).first()[0]
    known = [r for r in rows if r.returned is not None]
    error = lambda risk: sum((risk(r) - r.returned) ** 2 for r in known) / len(known)
    assert known and error(lambda r: r.risk) <= 1.02 * error(lambda r: share)
    # Made-up outcomes that depend on the client and the customer's state are found out.
    back = (F.col("client_id") % 3 == 0) | (F.lower(F.trim("customer_state")) == "coastal state")
    made = t.with_tables(shipment_states=t.shipment_states.limit(0), shipments=t.shipments.withColumn("order_status", F.when(back, 16).otherwise(4)))
    known = return_risk_view(made).collect()
    share = sum(r.returned for r in known) / len(known)
    assert error(lambda r: r.risk) < 0.6 * error(lambda r: share)
    none = t.with_tables(shipments=t.shipments.where("order_status = 0"), shipment_states=t.shipment_states.limit(0))
    assert {r.risk for r in return_risk_view(none).collect()} == {0.5}
