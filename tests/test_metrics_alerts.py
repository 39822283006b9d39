import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from telemetra.operators import alerts as A
from telemetra.operators import metrics as M

G = M.EvalGrid("2026-04-01 00:00:00", "2026-04-01 01:00:00", 60)
T0 = dt.datetime(2026, 4, 1)


def samples(spark, rows):
    df = spark.createDataFrame(rows, "metric string, labels string, ts timestamp, value double")
    return M.parse_samples(df)


def test_instant_vector_lookback(spark):
    rows = [("up", '{"job":"j","instance":"a"}', T0 + dt.timedelta(seconds=30), 1.0),
            ("up", '{"job":"j","instance":"a"}', T0 + dt.timedelta(minutes=10), 0.0)]
    got = {r.tick: r.value for r in M.instant_vector(samples(spark, rows), G).collect()}
    # 00:00:30 covers ticks 00:01..00:05; 00:10:00 covers 00:10..00:14.
    assert sorted(got) == [T0 + dt.timedelta(minutes=m) for m in [1, 2, 3, 4, 5, 10, 11, 12, 13, 14]]
    assert got[T0 + dt.timedelta(minutes=10)] == 0.0


def brute_rate(pts, t, rng=300.0):
    w = [(s, v) for s, v in pts if t - rng < s <= t]
    if len(w) < 2:
        return None
    delta = w[-1][1] - w[0][1] + sum(w[i - 1][1] for i in range(1, len(w)) if w[i][1] < w[i - 1][1])
    span = w[-1][0] - w[0][0]
    step = span / (len(w) - 1)
    sg, eg = w[0][0] - (t - rng), t - w[-1][0]
    if delta > 0 and w[0][1] >= 0:
        sg = min(sg, span * w[0][1] / delta)
    sg = sg if sg < 1.1 * step else step / 2
    eg = eg if eg < 1.1 * step else step / 2
    return delta * (span + sg + eg) / span / rng


def test_counter_rate_matches_brute_force(spark):
    rnd = random.Random(3)
    pts, v, s = [], 100.0, 5.0
    while s < 3600:
        v = 3.0 if rnd.random() < 0.05 else v + rnd.random() * 10
        if rnd.random() > 0.1:  # missed scrapes
            pts.append((s, v))
        s = round(s + 15 + rnd.random(), 3)
    rows = [("c", '{"cpu":"0"}', T0 + dt.timedelta(seconds=a), b) for a, b in pts]
    rows.append(rows[5])  # a copied sample
    got = {r.tick: r.rate for r in M.counter_rate(samples(spark, rows), G).collect()}
    for k in range(61):
        e = brute_rate(pts, 60.0 * k)
        t = T0 + dt.timedelta(minutes=k)
        if e is None:
            assert t not in got
        else:
            assert got[t] == pytest.approx(e, rel=1e-9)


def test_linear_forecast_matches_polyfit(spark):
    rnd = random.Random(5)
    pts = [(15.0 * i, 1e10 - 5e4 * 15 * i + rnd.random() * 1e6) for i in range(240) if rnd.random() > 0.2]
    rows = [("d", '{"mountpoint":"/"}', T0 + dt.timedelta(seconds=a), b) for a, b in pts]
    grid = M.EvalGrid("2026-04-01 00:00:00", "2026-04-01 01:00:00", 60)
    got = {r.tick: r for r in M.linear_forecast(samples(spark, rows), grid, range_seconds=1800, horizon_seconds=86400).collect()}
    for k in (10, 30, 60):
        t = 60.0 * k
        w = [(s - t, v) for s, v in pts if t - 1800 < s <= t]
        b, a = np.polyfit([x for x, _ in w], [y for _, y in w], 1)
        r = got[T0 + dt.timedelta(minutes=k)]
        assert r.slope_per_second == pytest.approx(b, rel=1e-6)
        assert r.predicted_bytes == pytest.approx(a + b * 86400, rel=1e-6)


def simulate(conds, pending, keep):
    state, since, out = "Normal", None, []
    for t, c in conds:
        if c is not None:
            if state == "Normal" and c:
                state, since = "Pending", t
            elif state == "Pending":
                if not c:
                    state = "Normal"
                elif t - since >= pending:
                    state = "Alerting"
            elif state == "Alerting" and not c:
                state, since = "Recovering", t
            elif state == "Recovering":
                if c:
                    state = "Alerting"
                elif t - since >= keep:
                    state = "Normal"
        out.append(state)
    return out


def test_alert_states_match_simulation(spark):
    rnd = random.Random(11)
    rows, expected = [], {}
    for series in range(6):
        conds = []
        c = False
        for k in range(61):
            if rnd.random() < 0.15:
                c = not c
            present = rnd.random() > 0.1 or k == 0
            conds.append((k * 60, c if present else None))
        for rule in ("CPUHighWarning", "DiskWillFillSoon"):
            r = A.RULES_BY_NAME[rule]
            expected[(rule, str(series))] = simulate(conds, r.pending_minutes * 60, r.keep_firing_minutes * 60)
            rows += [(rule, T0 + dt.timedelta(seconds=t), str(series), 1.0, c) for t, c in conds if c is not None]
    b = spark.createDataFrame(rows, "rule string, tick timestamp, series string, value double, condition boolean").withColumn(
        "labels", F.create_map(F.lit("instance"), F.col("series")))
    got = A.alert_states(b, G.end).collect()
    by = {}
    for r in got:
        by.setdefault((r.rule, r.series), {})[r.tick] = r.state
    for key, exp in expected.items():
        ticks = sorted(by[key])
        assert [by[key][t] for t in ticks] == exp


def test_render_annotations_fill_labels(spark):
    st = spark.createDataFrame([("DiskUsageHighWarning", "s", T0, "Pending"), ("DiskUsageHighWarning", "s", T0 + dt.timedelta(minutes=1), "Alerting")],
                               "rule string, series string, tick timestamp, state string").withColumn(
        "labels", F.create_map(F.lit("instance"), F.lit("h:9100"), F.lit("mountpoint"), F.lit("/data"), F.lit("severity"), F.lit("x")))
    r = A.render_annotations(st).collect()[0]
    assert r.description.startswith(" / h:9100 의 /data 마운트")
    assert r.labels["severity"] == "warning" and r.labels["alertname"] == "DiskUsageHighWarning" and r.labels["instance"] == "h:9100"


def test_ratio_and_matchers(spark):
    rows = [("node_filesystem_avail_bytes", '{"job":"ubuntu-node","fstype":"ext4","mountpoint":"/"}', T0, 25.0),
            ("node_filesystem_size_bytes", '{"job":"ubuntu-node","fstype":"ext4","mountpoint":"/"}', T0, 100.0),
            ("node_filesystem_avail_bytes", '{"job":"ubuntu-node","fstype":"tmpfs","mountpoint":"/run"}', T0, 1.0),
            ("node_filesystem_avail_bytes", '{"job":"ubuntu-node","fstype":"ext4","mountpoint":"/runner"}', T0, 1.0)]
    s = samples(spark, rows)
    assert sorted(r.mountpoint for r in M.match_labels(s).collect()) == ["/"]
    vec = M.instant_vector(s.where(M.disk_matchers(F.col("labels"))), G)
    r = M.ratio_percent(vec, "node_filesystem_avail_bytes", "node_filesystem_size_bytes", "p").where(F.col("tick") == T0).collect()
    assert len(r) == 1 and r[0].p == 75.0
