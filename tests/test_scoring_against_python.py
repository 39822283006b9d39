import datetime as dt
import math
import os
import tempfile
from decimal import ROUND_HALF_UP, Decimal

from telemetra.operators.online import feature_freshness, materialize_online, predict_risk
from telemetra.plans import feature_store as FS

AS_OF = dt.datetime(2026, 4, 6)


def python_score(speed, dist, peds, siren, missing):
    total = 0.0
    if speed is not None and not math.isnan(speed):
        total += 0.25 if speed > 60 else 0.15 if speed > 40 else 0.0
    if dist is not None and not math.isnan(dist):
        total += 0.4 if dist < 10 else 0.25 if dist < 20 else 0.1 if dist < 30 else 0.0
    if peds is not None:
        total += peds * 0.15
    if siren:
        total += 0.2
    if missing is not None and not math.isnan(missing):
        total += missing * 0.3
    score = min(1.0, total / 1.5)
    level = "HIGH" if score >= 0.7 else "MEDIUM" if score >= 0.4 else "LOW"
    return score, level


def test_predict_and_freshness_match_python(spark, data_dir):
    views = FS.feature_views(spark, os.path.join(data_dir, "sf0.01"))
    snap = materialize_online(spark, views, tempfile.mkdtemp(prefix="online-"), "2026-04-06 00:00:00")
    rows = snap.collect()
    feature_names = [c for c in snap.columns if c not in ("view", "vehicle_id", "event_timestamp")]
    any_online = {r.vehicle_id for r in rows if any(r[f] is not None for f in feature_names)}
    per = {}
    owners = {"avg_speed_10s": "sensor_features", "obstacle_distance_min": "sensor_features",
              "sensor_missing_rate": "sensor_features", "pedestrian_count": "image_features", "siren_detected": "audio_features"}
    for r in rows:
        per.setdefault(r.vehicle_id, {})
        for f, view in owners.items():
            if r.view == view and r[f] is not None:
                per[r.vehicle_id][f] = r[f]
    defaults = {"avg_speed_10s": 0.0, "obstacle_distance_min": 100.0, "pedestrian_count": 0, "siren_detected": False,
                "sensor_missing_rate": 0.0}
    got = {r.vehicle_id: r for r in predict_risk(snap).collect()}
    assert set(got) == set(per)
    for v, feats in per.items():
        x = {f: feats.get(f, d) for f, d in defaults.items()}
        score, level = python_score(x["avg_speed_10s"], x["obstacle_distance_min"], x["pedestrian_count"],
                                    x["siren_detected"], x["sensor_missing_rate"])
        rounded = float(Decimal(repr(score)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))
        assert (got[v].risk_score, got[v].risk_level) == (rounded, level)
        assert got[v].obstacle_distance_min == x["obstacle_distance_min"]
    fresh = {r.vehicle_id: r for r in feature_freshness(views, snap, "2026-04-06 00:00:00", 24).collect()}
    times = {}
    for name, df in views.items():
        for r in df.select("vehicle_id", "event_timestamp").collect():
            times.setdefault(r.vehicle_id, []).append(r.event_timestamp)
    assert set(fresh) == set(times)
    for v, ts in times.items():
        recent = [t for t in ts if AS_OF - dt.timedelta(hours=24) <= t <= AS_OF]
        latest = max(recent) if recent else None
        assert fresh[v].latest_ts == latest
        assert fresh[v].age_seconds == (None if latest is None else int((AS_OF - latest).total_seconds() // 1))
        assert fresh[v].online_available == (v in any_online)
