import datetime as dt
import random

from pyspark.sql import functions as F

from telemetra.operators.asof import ViewInput, point_in_time_join
from telemetra.operators.spine import downsample_spine, drop_unusable_rows, entity_spine, resolve_history_window

B = dt.datetime(2026, 3, 1)
TTL = 3600.0


def brute(spine, view):
    out = {}
    for v, t in spine:
        best = None
        for v2, t2, x in view:
            if v2 == v and t - dt.timedelta(seconds=TTL) <= t2 <= t and (best is None or t2 > best[0]):
                best = (t2, x)
        out[(v, t)] = best
    return out


def test_asof_matches_brute_force(spark):
    rnd = random.Random(7)
    view = {}
    for _ in range(300):
        v = rnd.choice(["A", "A", "A", "B", "C"])
        t = B + dt.timedelta(seconds=10 * rnd.randrange(0, 2000))
        view[(v, t)] = rnd.choice([None, rnd.random()])
    view_rows = [(v, t, x) for (v, t), x in view.items()]
    spine = [(rnd.choice(["A", "B", "C", "D"]), B + dt.timedelta(seconds=10 * rnd.randrange(0, 2200))) for _ in range(200)]
    # Exact-TTL and equal-time edge cases.
    t0 = view_rows[0][1]
    spine += [(view_rows[0][0], t0), (view_rows[0][0], t0 + dt.timedelta(seconds=TTL)),
              (view_rows[0][0], t0 + dt.timedelta(seconds=TTL + 1))]
    sdf = spark.createDataFrame(spine, "vehicle_id string, event_timestamp timestamp")
    vdf = spark.createDataFrame(view_rows, "vehicle_id string, event_timestamp timestamp, x double")
    got = point_in_time_join(sdf, [ViewInput("v", vdf, ("x",), TTL)], bucket_seconds=1800).collect()
    assert len(got) == len(spine)
    exp = brute(spine, view_rows)
    for r in got:
        e = exp[(r.vehicle_id, r.event_timestamp)]
        if e is None:
            assert r.v_matched_ts is None and r.x is None
        else:
            assert r.v_matched_ts == e[0] and r.x == e[1]


def test_downsample_example(spark):
    times = ["10:00:10", "10:00:20", "10:01:10", "10:02:10", "10:03:10"]
    rows = [("V", dt.datetime.fromisoformat(f"2026-05-24T{t}")) for t in times] + [("S", B)]
    df = spark.createDataFrame(rows, "vehicle_id string, event_timestamp timestamp")
    out = sorted(r.event_timestamp for r in downsample_spine(df, threshold=3, interval_minutes=1).collect() if r.vehicle_id == "V")
    assert len(out) == 4 and out[0] == dt.datetime(2026, 5, 24, 10, 0, 20)


def test_entity_spine_union_and_bounds(spark):
    a = spark.createDataFrame([("V", dt.datetime(2026, 1, 1, 10)), ("V", dt.datetime(2026, 1, 1, 11)), ("V", None)], "vehicle_id string, event_timestamp timestamp")
    b = spark.createDataFrame([("V", dt.datetime(2026, 1, 1, 11)), ("V", dt.datetime(2026, 1, 1, 12))], "vehicle_id string, event_timestamp timestamp")
    assert entity_spine([a, b]).count() == 3
    bounded = entity_spine([a, b], F.lit("2026-01-01 11:00:00").cast("timestamp"), None)
    assert bounded.count() == 2


def test_history_window_default(spark):
    df = spark.createDataFrame([("V", dt.datetime(2026, 5, 24, 15)), ("W", dt.datetime(2026, 1, 1))], "vehicle_id string, event_timestamp timestamp")
    got = {r.vehicle_id: r for r in resolve_history_window(df, F.lit("2026-05-25 00:00:00").cast("timestamp")).collect()}
    assert got["V"].window_start == dt.datetime(2026, 5, 23, 15) and got["V"].aligned
    assert not got["W"].aligned and got["W"].window_end == dt.datetime(2026, 5, 25)


def test_drop_unusable_rows(spark):
    df = spark.createDataFrame([("V", dt.datetime(2026, 1, 1), None, None), ("V", dt.datetime(2026, 1, 2), 1.0, None),
                                ("V", dt.datetime(2027, 1, 1), 1.0, 1.0)], "vehicle_id string, event_timestamp timestamp, a double, b double")
    out = drop_unusable_rows(df, ["a", "b"], F.lit("2026-06-01 00:00:00").cast("timestamp"))
    assert [r.event_timestamp for r in out.collect()] == [dt.datetime(2026, 1, 2)]
