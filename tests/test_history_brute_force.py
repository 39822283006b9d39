"""The historical feature composition checked against a direct Python evaluation."""

import datetime as dt
import math
import os

import pytest

from telemetra.operators.features import VIEWS
from telemetra.plans import feature_store as FS

END = dt.datetime(2026, 4, 6)
TTL = dt.timedelta(hours=168)


def brute_history(views, start, end, threshold=5000, interval=dt.timedelta(minutes=60), drop_all_null=True):
    rows = {v.name: [r.asDict() for r in views[v.name].collect()] for v in VIEWS}
    spine = sorted({(r["vehicle_id"], r["event_timestamp"]) for v in VIEWS for r in rows[v.name]
                    if r["event_timestamp"] is not None and start <= r["event_timestamp"] <= end})
    by_vehicle = {}
    for v, t in spine:
        by_vehicle.setdefault(v, []).append(t)
    thinned = []
    for v, ts in by_vehicle.items():
        if len(ts) <= threshold:
            thinned += [(v, t) for t in ts]
        else:
            last = {}
            for t in ts:
                b = int(t.timestamp() // interval.total_seconds())
                last[b] = max(last.get(b, t), t)
            thinned += [(v, t) for t in last.values()]
    out = {}
    for v, t in thinned:
        row = {}
        for spec in VIEWS:
            cands = [r for r in rows[spec.name] if r["vehicle_id"] == v and r["event_timestamp"] is not None
                     and t - TTL <= r["event_timestamp"] <= t]
            best = max(cands, key=lambda r: r["event_timestamp"]) if cands else None
            for f in spec.feature_names:
                row[f] = best[f] if best else None
        if t > end or (drop_all_null and all(x is None for x in row.values())):
            continue
        out[(v, t)] = row
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_historical_features_match_python(spark, data_dir, scale):
    views = FS.feature_views(spark, os.path.join(data_dir, scale))
    got = {(r.vehicle_id, r.event_timestamp): {k: r[k] for k in r.asDict() if k not in ("vehicle_id", "event_timestamp")}
           for r in FS.historical_features(views).collect()}
    exp = brute_history(views, END - dt.timedelta(hours=24), END)
    assert set(got) == set(exp)
    for k, row in exp.items():
        for f, v in row.items():
            g = got[k][f]
            assert (g is None and v is None) or g == pytest.approx(v), (k, f, g, v)


def test_downsampling_path_matches_python(spark, data_dir):
    views = FS.feature_views(spark, os.path.join(data_dir, "sf0.01"))
    start = "2026-03-01 00:00:00"
    got = {(r.vehicle_id, r.event_timestamp) for r in FS.historical_features(views, start=start, threshold=50).collect()}
    exp = brute_history(views, dt.datetime(2026, 3, 1), END, threshold=50)
    assert got == set(exp)


def test_history_does_not_depend_on_bucket_width(spark, data_dir):
    views = FS.feature_views(spark, os.path.join(data_dir, "sf0.01"))
    results = []
    for width in (600, 6 * 3600, 30 * 86400):
        rows = FS.historical_features(views, start="2026-03-20 00:00:00", bucket_seconds=width).collect()
        results.append(sorted(tuple(r) for r in rows))
    assert results[0] == results[1] == results[2] and len(results[0]) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_point_in_time_job_matches_duckdb_asof(spark, data_dir, scale):
    import duckdb
    import pandas as pd

    from telemetra.operators.features import sensor_features
    from telemetra.plans import vehicle_data as VD

    src = os.path.join(data_dir, scale)
    got = FS.point_in_time_join_job(spark, src).toPandas()
    img = FS.image_features_job(spark, src).select("vehicle_id", "event_timestamp").toPandas()
    sen = sensor_features(VD.sensor_points(spark, src)).select("vehicle_id", "event_timestamp", "avg_speed_10s").toPandas()
    con = duckdb.connect()
    con.register("img", img)
    con.register("sen", sen)
    exp = con.execute(
        "SELECT i.vehicle_id, i.event_timestamp, s.event_timestamp AS matched_ts, s.avg_speed_10s "
        "FROM img i ASOF LEFT JOIN sen s ON i.vehicle_id = s.vehicle_id AND s.event_timestamp <= i.event_timestamp"
    ).df()
    too_old = (exp.event_timestamp - exp.matched_ts) > pd.Timedelta(hours=168)
    exp.loc[too_old, ["matched_ts", "avg_speed_10s"]] = None
    m = got.merge(exp, on=["vehicle_id", "event_timestamp"], suffixes=("", "_e"))
    assert len(m) == len(got) == len(exp)
    same_ts = (m.matched_ts == m.matched_ts_e) | (m.matched_ts.isna() & m.matched_ts_e.isna())
    same_v = (m.avg_speed_10s == m.avg_speed_10s_e) | (m.avg_speed_10s.isna() & m.avg_speed_10s_e.isna())
    assert same_ts.all() and same_v.all()
