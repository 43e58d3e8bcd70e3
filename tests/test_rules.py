"""Edge cases of the rules and operators on small rows built here, including
thresholds, nulls and ties."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from lastleg.functions import exprs, rules
from lastleg.operators import aggregates, positions

T0 = datetime(2024, 1, 30, 10, 0, 0)


def one_col(spark, values, type_):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_stage_ranges_use_truncated_minutes(spark):
    offsets = [-59, -60, 30 * 60 + 59, 31 * 60, None]
    df = spark.createDataFrame([(T0, None if s is None else T0 + timedelta(seconds=s)) for s in offsets],
                               "s timestamp_ntz, a timestamp_ntz")
    got = [r[0] for r in df.select(exprs.in_range(exprs.minutes_truncated("s", "a"), 0, 30)).collect()]
    assert got == [1, 0, 1, 0, 0]
    picks = [2 * 60 + 59, 3 * 60, 50 * 60 + 59, 51 * 60]
    df = spark.createDataFrame([(T0, T0 + timedelta(seconds=s)) for s in picks], "s timestamp_ntz, a timestamp_ntz")
    assert [r[0] for r in df.select(exprs.in_range(exprs.minutes_truncated("s", "a"), 3, 50)).collect()] == [0, 1, 1, 0]


def test_sla_is_strictly_below(spark):
    picks = [14 * 60 + 59, 15 * 60, None]
    df = spark.createDataFrame([(T0, None if s is None else T0 + timedelta(seconds=s)) for s in picks],
                               "o timestamp_ntz, p timestamp_ntz")
    flag = F.when(exprs.minutes_exact("o", "p") < rules.DEFAULT_PICKUP_SLA, 1).otherwise(0)
    assert [r[0] for r in df.select(flag).collect()] == [1, 0, 0]


def test_delivery_slots_in_india_time(spark):
    times = ["01:30:00", "03:59:00", "03:59:30", "04:00:00", "16:30:00", "16:30:01"]
    df = spark.createDataFrame([(datetime.fromisoformat(f"2024-01-30T{t}"),) for t in times], "ts timestamp_ntz")
    got = [r[0][:2] for r in df.select(rules.delivery_slot("ts")).collect()]
    assert got == ["S1", "S1", "ot", "S2", "S4", "ot"]


def test_tracker_and_assignment(spark):
    df = spark.createDataFrame([(4, 1, 0), (6, 0, 0), (0, 0, 0), (0, 1, 0), (302, 0, 0)], "s int, p int, d int")
    got = [r[0] for r in df.select(rules.order_tracker("s", "p", "d")).collect()]
    assert got == ["undelivered", "unpicked", "unassigned", "undelivered", None]
    names = one_col(spark, ["DUMMY One", None, "Big Blue Basket Crew", "Shadowfax", "Ravi K"], "string")
    assert [r[0] for r in names.select(rules.assigned_flag("v")).collect()] == ["NO", "YES", "NO", "NO", "YES"]


def test_performance_tiers(spark):
    df = spark.createDataFrame([("FT", 7), ("FT", 8), ("PRT", 3), ("PRT", 4), ("FT", None), ("OTHER", 20)],
                               "role string, n bigint")
    got = [r[0] for r in df.select(rules.performance_tier("role", "n")).collect()]
    assert got == ["low_performing", "performing", "low_performing", "performing", "no_orders", "no_orders"]


def test_adherence_and_unpunched(spark):
    exp = datetime(2024, 1, 30, 9, 0, 0)
    ins = [exp - timedelta(minutes=15), exp - timedelta(minutes=14, seconds=59), exp + timedelta(minutes=15), None]
    df = spark.createDataFrame([(exp, i) for i in ins], "e timestamp_ntz, a timestamp_ntz")
    got = [r[0] for r in df.select(rules.shift_adherence("e", "a", "early", "late")).collect()]
    assert got == ["early", "", "late", ""]
    now = exprs.ts_literal(exp + timedelta(seconds=15))
    df = spark.createDataFrame([(exp, None), (exp - timedelta(seconds=1), None), (exp - timedelta(seconds=1), exp)],
                               "e timestamp_ntz, a timestamp_ntz")
    assert [r[0] for r in df.select(rules.overdue_flag("e", "a", now)).collect()] == ["", "Not marked yet", ""]


def test_pickup_fix_sentinels(spark):
    df = one_col(spark, [Decimal("28.470000"), Decimal("0"), None, Decimal("12.900000")], "decimal(9,6)")
    assert [r[0] for r in df.where(exprs.valid_fix("v")).collect()] == [Decimal("12.900000")]


def test_rounded_minutes_half_away_from_zero(spark):
    df = spark.createDataFrame([(T0, T0 + timedelta(seconds=s)) for s in (89, 90, -90)],
                               "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(exprs.minutes_rounded("a", "b")).collect()] == [1, 2, -2]


def test_distances(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1.0, 2.0), (0.0, 0.0, 1.0, 0.0), (None, 0.0, 1.0, 0.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(F.round(exprs.great_circle_m("a", "b", "c", "d"), 2)).collect()]
    assert got == [0.0, 111194.93, None]
    wide = df.select(F.round(exprs.great_circle_m("a", "b", "c", "d", exprs.SCORECARD_EARTH_RADIUS_M), 2))
    assert wide.collect()[1][0] == 111125.11


def test_latest_ping_and_last_arrived_ping(spark):
    rows = [(1, 7, datetime(2024, 1, 30, 10, 5)), (2, 7, datetime(2024, 1, 30, 10, 0)),
            (3, 7, datetime(2024, 1, 29, 23, 0))]
    p = spark.createDataFrame(rows, "id bigint, rider_id bigint, update_timestamp timestamp_ntz")
    assert positions.latest_ping(p).first().id == 1
    assert positions.last_ping_today(p, datetime(2024, 1, 30, 18)).first().id == 2


def test_fresh_ping_bound_is_inclusive(spark):
    as_of = datetime(2024, 1, 30, 18)
    rows = [(1, 1, as_of - timedelta(minutes=15)), (2, 2, as_of - timedelta(minutes=15, seconds=1))]
    p = spark.createDataFrame(rows, "id bigint, rider_id bigint, update_timestamp timestamp_ntz")
    assert [r.rider_id for r in positions.latest_fresh_ping(p, as_of).collect()] == [1]


def test_latest_session(spark):
    rows = [(1, 5, datetime(2024, 1, 30, 8), datetime(2024, 1, 30, 12)), (2, 5, datetime(2024, 1, 30, 13), None)]
    s = spark.createDataFrame(rows, "id bigint, rider_id bigint, in_time timestamp_ntz, out_time timestamp_ntz")
    r = positions.latest_session(s).first()
    assert (r.in_time.hour, r.out_time.hour, r.ridersession) == (13, 12, 1)


def test_cluster_load_ratio(spark):
    rows = [(1, 10 + (i % 2)) for i in range(7)] + [(2, None)]
    o = spark.createDataFrame(rows, "cluster_id bigint, rider_id bigint")
    got = {r.cluster_id: r.cluster_avg for r in aggregates.cluster_load(o).collect()}
    assert got == {1: 3.5, 2: None}


def test_state_pivot_keeps_latest_and_nulls(spark):
    rows = [(9, 3, datetime(2024, 1, 1, 1)), (9, 3, datetime(2024, 1, 1, 2)), (8, 21, datetime(2024, 1, 1, 3))]
    log = spark.createDataFrame(rows, "delivery_request_id bigint, new_state int, action_time timestamp_ntz")
    got = {r.delivery_request_id: r for r in aggregates.state_time_pivot(log, {3: "OUT", 4: "DONE"}).collect()}
    assert got[9].at_out.hour == 2 and got[9].at_done is None
    assert got[8].at_out is None
