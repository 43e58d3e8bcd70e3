"""Jobs without a SQL statement of their result, checked against brute force,
error bounds, held-out accuracy or an exact round trip."""

import json
import math
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F
from lastleg.plans import geo, model, orders, pings, reports, riders
from lastleg.plans.common import current_orders
from lastleg.sources.tables import Tables
from lastleg.streaming import live

from .conftest import tables


def test_kmeans_matches_brute_force(spark):
    root = tables("sf0.01")
    t = Tables(spark, root)
    pts = [(float(r.lat), float(r.lng)) for r in geo.delivered_drops(t).collect()]
    seeds = [(r.id, float(r.latitude), float(r.longitude))
             for r in t.zones.where("city = 'NGT' AND latitude IS NOT NULL AND longitude IS NOT NULL").collect()]
    centres = {i: (a, b) for i, a, b in seeds}

    def assign(cs):
        out = []
        for la, ln in pts:
            out.append(min(sorted(cs), key=lambda i: (math.sqrt((la - cs[i][0]) ** 2 + (ln - cs[i][1]) ** 2), i)))
        return out

    prev, rounds = None, 0
    for rounds in range(1, 51):
        a = assign(centres)
        if prev is not None and a == prev:
            break
        prev = a
        new = dict(centres)
        for i in centres:
            mine = [p for p, k in zip(pts, a) if k == i]
            if mine:
                new[i] = (sum(p[0] for p in mine) / len(mine), sum(p[1] for p in mine) / len(mine))
        centres = new
    got = {r.cluster_id: r for r in geo.zone_recentre_kmeans(spark, root).collect()}
    assert set(got) == set(centres)
    for i, (la, ln) in centres.items():
        assert math.isclose(got[i].center_lat, la, abs_tol=1e-9) and math.isclose(got[i].center_lng, ln, abs_tol=1e-9)
        assert got[i].points == sum(1 for k in a if k == i)
        assert got[i].rounds == rounds


def test_components_match_union_find(spark):
    root = tables("sf0.01")
    edges = {(r.rider_id, r.seller_id) for r in current_orders(Tables(spark, root))
             .where("rider_id IS NOT NULL").select("rider_id", "seller_id").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r, s in edges:
        parent[find(("r", r))] = find(("s", s))
    comps = {}
    for r, s in edges:
        comps.setdefault(find(("r", r)), (set(), set()))
        comps[find(("r", r))][0].add(r)
        comps[find(("r", r))][1].add(s)
    expected = {}
    for rs, ss in comps.values():
        for r in rs:
            expected[r] = (min(rs), len(rs), len(ss))
    got = {r.rider_id: (r.component_id, r.riders, r.outlets) for r in geo.rider_outlet_components(spark, root).collect()}
    assert got == expected


def test_approximate_distinct_riders_within_bounds(spark):
    root = tables("sf0.01")
    exact = {r.day: (r.pings, r.riders) for r in spark.read.parquet(f"{root}/rider_pings.parquet")
             .groupBy(F.to_date("update_timestamp").alias("day"))
             .agg(F.count(F.lit(1)).alias("pings"), F.count_distinct("rider_id").alias("riders")).collect()}
    got = {r.day: (r.pings, r.riders) for r in pings.distinct_active_riders_approx(spark, root).collect()}
    assert set(got) == set(exact)
    for day, (n, riders) in exact.items():
        assert got[day][0] == n
        assert abs(got[day][1] - riders) <= 0.05 * riders


def test_quantiles_within_rank_bounds(spark):
    root = tables("sf0.01")
    t = Tables(spark, root)
    s = t.outlets.select(F.col("id").alias("seller_id"), "chain_id")
    o = current_orders(t).where("status = 5 AND delivered_time IS NOT NULL").join(s, "seller_id")
    values = {}
    for r in o.select("chain_id", F.timestamp_diff("MICROSECOND", "order_time", "delivered_time").alias("us")).collect():
        values.setdefault(r.chain_id, []).append(r.us / 60_000_000.0)
    for r in reports.stage_duration_quantiles(spark, root).collect():
        xs = sorted(values[r.chain_id])
        n = len(xs)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_delivery_times_beat_the_median_on_held_out_orders(spark):
    error, plain = model.held_out_error(Tables(spark, tables("sf0.1")))
    assert error < plain
    scored = model.delivery_time_model(spark, tables("sf0.01"))
    assert scored.where("predicted_minutes > 0").count() == scored.count() > 0


def test_team_leads_are_matched_by_zone_name(spark):
    """The leads are made up for the test; one zone has two."""
    t = Tables(spark, tables("sf0.01"))
    plain = riders.rider_performance_view(t).collect()
    zones = sorted({r.cluster_name for r in plain})
    leads = spark.createDataFrame([(zones[0].upper(), "B"), (zones[0].lower(), "A")], "cluster_name string, team_lead string")
    led = riders.rider_performance_view(t, team_leads=leads).collect()
    assert len(led) == len(plain) > 0 and {r.team_lead for r in plain} == {None}
    assert all(r.team_lead == ("A" if r.cluster_name == zones[0] else None) for r in led)


def test_code_checks_after_a_cursor(spark):
    t = Tables(spark, tables("sf0.01"))
    columns = ["order_id", "timestamp_updated", "is_verified", "app_version", "status"]
    everything = orders.otp_verification_view(t).select(columns).collect()
    cursor = sorted(r.timestamp_updated for r in everything if r.timestamp_updated)[len(everything) // 2]
    got = orders.otp_verification_view(t, cursor=cursor).select(columns).collect()
    newer = {r for r in everything if r.timestamp_updated and r.timestamp_updated > cursor}
    assert newer and newer <= set(got) <= set(everything) and len(got) < len(everything)
    for r in set(got) - newer:
        assert r.is_verified == 0 and 18 <= r.app_version <= 29 or r.app_version >= 30 and r.status in (0, 1, 2, 3, 4, 8)


def test_documents_round_trip(spark):
    root = tables("sf0.001")
    view = orders.order_monitor(spark, root)
    docs = {r.doc_id: json.loads(r.body, parse_float=Decimal) for r in live.view_documents(spark, root).collect()}
    assert len(docs) == view.count()
    for row in view.collect():
        body = docs[str(row.order_id)]
        assert list(body) == view.columns
        for c in view.columns:
            v, b = row[c], body[c]
            if v is None:
                assert b is None
            elif hasattr(v, "isoformat"):
                assert b.startswith(v.isoformat()[:19].replace(" ", "T"))
            elif isinstance(v, (float, Decimal)):
                assert Decimal(str(b)) == Decimal(str(v))
            else:
                assert b == v


def test_job_status_has_every_view(spark):
    st = {r.view: r for r in live.job_status(spark, tables("sf0.001")).collect()}
    assert set(st) == set(live.VIEWS)
    assert st["clean_orders"].row_count == orders.clean_orders(spark, tables("sf0.001")).count()
    assert st["order_monitor"].column_count == len(orders.order_monitor(spark, tables("sf0.001")).columns)


def test_documents_of_attendance_and_codes(spark):
    t = Tables(spark, tables("sf0.001"))
    marks = live.documents_of(t, "rider_attendance").collect()
    bodies = [json.loads(r.body) for r in marks]
    assert marks and all(r.doc_id == f"{b['rider_id']}{b['order_date']}" for r, b in zip(marks, bodies))
    codes = live.documents_of(t, "otp_verification").first()
    assert "order_id" in json.loads(codes.body) and "otp" not in json.loads(codes.body)
