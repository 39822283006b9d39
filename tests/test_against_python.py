"""Jobs checked against small pure-Python implementations over the real tables."""

import datetime as dt
import json
import math
import os

import pyarrow.parquet as pq
import pytest

from telemetra.plans import devices as DV
from telemetra.plans import feature_store as FS
from telemetra.plans import vehicle_data as VD

UTC = dt.timezone.utc


def table(data_dir, scale, name):
    return pq.read_table(os.path.join(data_dir, scale, f"{name}.parquet")).to_pylist()


def parse_time(text):
    if not isinstance(text, str):
        return None
    t = text.strip(" ")
    if len(t) < 10 or not t[:4].isdigit():
        return None
    try:
        v = dt.datetime.fromisoformat(t.replace("z", "Z"))
    except ValueError:
        return None
    if v.tzinfo is None:
        v = v.replace(tzinfo=UTC)
    return v.astimezone(UTC).replace(tzinfo=None)


def number(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            f = float(v.strip())
        except ValueError:
            return None
        return None if math.isnan(f) or math.isinf(f) else f
    return None


def python_points(records):
    points = {}
    order = sorted(records, key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    for r in order:
        if r["value"] is None:
            continue
        try:
            d = json.loads(r["value"])
        except ValueError:
            continue
        if not isinstance(d, dict):
            continue
        sd = d.get("sensor_data")
        if not isinstance(sd, dict) or not sd:
            continue
        vid = d.get("vehicle_id")
        vid = vid if isinstance(vid, str) else "unknown"
        ts = parse_time(d.get("timestamp")) or r["timestamp"].astimezone(UTC).replace(tzinfo=None)
        key = (vid, ts)
        cur = points.setdefault(key, [None, None, None, None])
        for i, f in enumerate(("speed", "acceleration", "obstacle_distance", "lidar_points")):
            v = number(sd[f]) if f in sd else 0.0
            if f == "lidar_points" and v is not None:
                v = float(math.trunc(v))
            if v is not None:
                cur[i] = v
    return {k: tuple(v) for k, v in points.items() if any(x is not None for x in v)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sensor_points_match_python(spark, data_dir, scale):
    expected = python_points(table(data_dir, scale, "vehicle_events"))
    got = {}
    for r in VD.sensor_points_job(spark, os.path.join(data_dir, scale)).collect():
        got[(r.vehicle_id, r.ts)] = (r.speed, r.acceleration, r.obstacle_distance,
                                      None if r.lidar_points is None else float(r.lidar_points))
    assert set(got) == set(expected)
    assert got == expected


def subscription_devices(message):
    rest = message[1:-1] if message.startswith("[") and message.endswith("]") else message
    pieces = rest.split(",")
    while len(pieces) > 1 and pieces[-1] == "":
        pieces.pop()
    return {p.strip("".join(chr(c) for c in range(0x21))) for p in pieces}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_subscription_fanout_matches_python(spark, data_dir, scale):
    src = os.path.join(data_dir, scale)
    subs = table(data_dir, scale, "subscription_messages")
    routed = DV.routed(spark, src).select("topic", "partition", "offset", "timestamp", "device").collect()
    expected = set()
    for m in routed:
        tau = m.timestamp
        best = {}
        for s in subs:
            if s["ts"].astimezone(UTC).replace(tzinfo=None) <= tau:
                if s["user_id"] not in best or s["seq"] > best[s["user_id"]]["seq"]:
                    best[s["user_id"]] = s
        for user, s in best.items():
            if m.device in subscription_devices(s["message"]):
                expected.add((user, m.topic, m.partition, m.offset))
    got = [(r.user_id, r.topic, r.partition, r.offset) for r in DV.subscription_fanout_job(spark, src).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_store_derived_queries_match_python(spark, data_dir, scale):
    src = os.path.join(data_dir, scale)
    points = python_points(table(data_dir, scale, "vehicle_events"))
    speeds = [p[0] for p in points.values() if p[0] is not None]
    lidars = [p[3] for p in points.values() if p[3] is not None]
    t = VD.sensor_totals_job(spark, src).collect()[0]
    assert (t.points, t.lidar_sum, t.speed_min, t.speed_max) == (len(points), int(sum(lidars)), min(speeds), max(speeds))

    series = {}
    for (vid, ts), vals in points.items():
        for name, v in zip(("speed", "acceleration", "obstacle_distance", "lidar_points"), vals):
            if v is not None:
                series.setdefault((vid, name), []).append((ts, v))
    expected = {(vid, f, ts): v for (vid, f), pts in series.items() for ts, v in sorted(pts)[:3]}
    got = {(r.vehicle_id, r.field, r.ts): r.value for r in VD.limit_per_series_job(spark, src, n=3).collect()}
    assert got == expected

    end = dt.datetime(2026, 4, 6)
    in_hour = sum(sum(v is not None for v in vals) for (vid, ts), vals in points.items() if end - dt.timedelta(hours=1) <= ts < end)
    raw = [r["path"] for r in table(data_dir, scale, "media_objects")]
    counts = {r.metric: r.value for r in FS.media_object_counts_job(spark, src).collect()}
    assert counts == {"sensor_field_values": in_hour,
                      "image_objects": sum(p.startswith("s3a://raw-media/images/") for p in raw),
                      "audio_objects": sum(p.startswith("s3a://raw-media/audio/") for p in raw)}

    grid = VD.time_grid_backfill_job(spark, src).collect()
    vehicles = {vid for vid, _ in points}
    assert len(grid) == 145 * len(vehicles) and {r.vehicle_id for r in grid} == vehicles
    assert min(r.tick for r in grid) == end - dt.timedelta(hours=24) and max(r.tick for r in grid) == end
