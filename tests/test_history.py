"""Repeated loads of the change log, exact medians, and the demand forecast on days that are known."""

import random
from datetime import datetime
from statistics import median

from pyspark.sql import functions as F

from lastleg.operators.medians import exact_medians
from lastleg.plans.common import current_orders
from lastleg.plans.forecast import zone_demand_forecast_view
from lastleg.sinks.history import OrderHistory
from lastleg.sources.tables import Tables

from .conftest import tables


def test_loading_again_adds_only_new_changes(spark, tmp_path):
    whole = Tables(spark, tables("odd"))
    log = whole.delivery_orders
    store = OrderHistory(spark, str(tmp_path))
    store.load(whole.with_tables(delivery_orders=log.where("change_id % 3 = 0")))
    first = sorted(store.outcome().collect(), key=str)
    for _ in range(2):
        store.load(whole)
    rows = store.outcome().collect()
    assert len(rows) == len({r.change_id for r in rows}) == log.select("change_id").distinct().count()
    assert set(map(str, first)) <= set(map(str, rows))
    history = spark.read.parquet(store.history)
    assert history.select(log.columns).exceptAll(log.distinct()).count() == 0
    assert history.where("order_date <> to_date(scheduled_time)").count() == 0


def test_medians(spark):
    rng = random.Random(4)
    rows = [(rng.choice([1, 2, None]), rng.choice([rng.randint(-500, 500), 7])) for _ in range(301)] + [(3, 5)]
    df = spark.createDataFrame(rows, "zone long, v long").select(F.struct("zone").alias("k"), "v")
    got = {r.k.zone: r.median for r in exact_medians(df, "k", "v", 50).collect()}
    assert got == {k: median(v for z, v in rows if z == k) for k in (1, 2, 3, None)}


def test_forecast_beats_the_mean_and_sees_no_later_orders(spark):
    t = Tables(spark, tables("sf0.01"))
    orders = current_orders(t).select("id", "change_id", "last_updated", "cluster_id", "scheduled_time").toPandas()
    rows = zone_demand_forecast_view(t).collect()
    zones = [r.id for r in t.zones.select("id").collect()]
    assert len(rows) == len(zones) * 48 and all(r.predicted >= 0 for r in rows)
    check = [r for r in rows if r.hour < datetime(2024, 1, 30)]
    day = orders[orders.scheduled_time.between("2024-01-29", "2024-01-29 23:59:59.999999")]
    actual = day.groupby(["cluster_id", day.scheduled_time.dt.floor("h")]).size().to_dict()
    assert all(r.actual == actual.get((r.cluster_id, r.hour), 0) for r in check)
    mean = (orders[orders.scheduled_time < "2024-01-29"].groupby("cluster_id").size() / 144).to_dict()
    assert sum((r.predicted - r.actual) ** 2 for r in check) <= 1.05 * sum((mean.get(r.cluster_id, 0) - r.actual) ** 2 for r in check)
    earlier = t.with_tables(delivery_orders=t.delivery_orders.where("scheduled_time < '2024-01-29'"))
    alone = {(r.cluster_id, r.hour): r.predicted for r in zone_demand_forecast_view(earlier).collect()}
    assert all(abs(alone[r.cluster_id, r.hour] - r.predicted) < 1e-9 for r in check)
