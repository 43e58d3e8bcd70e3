"""Matching, idle stretches and totals over time against plain Python on small made-up tables."""

import math
import random
from datetime import datetime, timedelta
from lastleg.plans.tracks import delivery_track_audit_view
from lastleg.sources.tables import Tables

from .conftest import tables

NOON = datetime(2024, 1, 30, 12)


def metres(a, b, c, d):
    p, q = math.radians(a), math.radians(c)
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


def greedy(wanted, takers):
    pairs = sorted((round(metres(t[2], t[3], w[2], w[3]), 6), w[0], t[0]) for w in wanted for t in takers if w[1] == t[1])
    found, used = {}, set()
    for distance, order, taker in pairs:
        if order not in found and taker not in used:
            found[order] = (taker, distance)
            used.add(taker)
    return found


def test_tracks_of_orders_carried_together(spark):
    rng = random.Random(3)
    moment = lambda: NOON + timedelta(seconds=30 * rng.randrange(480))  # times tie, and orders span several hours
    spot = lambda: (28 + rng.randrange(9) / 100, 77 + rng.randrange(9) / 100)
    pings = [(i, 1, moment(), *spot()) for i in range(150)] + [(i, 2, NOON + timedelta(minutes=i - 200), 28.0, 77.0) for i in range(200, 203)]
    orders = []
    for i in range(60):
        start, end = sorted((moment(), moment()))
        orders.append((i, 1, start, end + timedelta(seconds=1), *(spot() if i % 3 else (None, None)), *(spot() if i % 2 else (None, None))))
    for i, minutes in enumerate((0.5, 1.5, 2.5), 100):  # a rider who stands still: one, two and three pings
        orders.append((i, 2, NOON, NOON + timedelta(minutes=minutes), None, None, None, None))
    rows = [(i, r, 5, a, b, (p, q, x, y), (1.0,)) for i, r, a, b, p, q, x, y in orders]
    current = spark.createDataFrame(rows, "id long, rider_id long, status int, pickup_time timestamp_ntz, delivered_time timestamp_ntz, fixes struct<"
                                    "pickup_lat: double, pickup_long: double, delivered_lat: double, delivered_lng: double>, invoice struct<distance: double>")
    sent = spark.createDataFrame(pings + pings[::7], "id long, rider_id long, update_timestamp timestamp_ntz, latitude double, longitude double")
    found = delivery_track_audit_view(Tables(spark, tables("sf0.001")).with_tables(current_orders=current, rider_pings=sent))
    got = {r.order_id: r for r in found.collect()}
    assert len(got) == len(orders)
    for i, rider, start, end, *fixes in orders:
        inside = [p[3:] for p in sorted(pings, key=lambda p: (p[2], p[0])) if p[1] == rider and start <= p[2] <= end]
        way = [f for f in (tuple(fixes[:2]),) if f[0] is not None] + inside + [f for f in (tuple(fixes[2:]),) if f[0] is not None]
        km = sum(metres(*a, *b) for a, b in zip(way, way[1:])) / 1000 if len(way) > 1 else None
        assert got[i].pings == len(inside)
        assert (got[i].track_km is None) == (km is None) and math.isclose(got[i].track_km or 0, km or 0, abs_tol=1e-9)
        assert (got[i].ratio is None) == (not km)
    joins = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line]
    assert joins and not any("rider_id" in line for line in joins)  # no ping meets every order in hand
