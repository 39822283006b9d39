"""Media, publishing and host-usage jobs checked against pure-Python implementations."""

import collections
import datetime as dt
import json
import os

import numpy as np
import pytest

from telemetra.plans import feature_store as FS
from telemetra.plans import host_monitoring as HM
from telemetra.plans import vehicle_data as VD

from test_against_python import UTC, parse_time, table
from test_against_python_more import TICKS, naive, render, scanned_documents

SCALES = ["sf0.01", "odd"]


def decoded(data_dir, scale):
    out = []
    for r in sorted(table(data_dir, scale, "vehicle_events"), key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        try:
            d = json.loads(r["value"]) if r["value"] is not None else None
        except ValueError:
            continue
        if not isinstance(d, dict):
            continue
        ts = parse_time(d.get("timestamp")) or naive(r["timestamp"])
        def s(k, dflt, d=d):
            return d[k] if isinstance(d.get(k), str) else dflt

        out.append(dict(p=r["partition"], o=r["offset"], event_id=s("event_id", "unknown"), vehicle_id=s("vehicle_id", "unknown"),
                        scenario=s("scenario", "normal"), ts=ts, d=d))
    return out


def blocks(e):
    md = e["d"].get("media_data")
    if not isinstance(md, dict) or not md:
        return []
    out = []
    cams = md.get("camera_frames")
    if isinstance(cams, (dict, list)) and cams:
        out.append(("images", cams))
    audio = md.get("audio")
    if isinstance(audio, dict) and audio:
        out.append(("audio", audio))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_publish_events_match_python(spark, data_dir, scale):
    last = {}
    for e in decoded(data_dir, scale):
        if e["event_id"] != "unknown":
            last[e["event_id"]] = e
    exp = {}
    for k, e in last.items():
        body = {"event_id": k, "vehicle_id": e["vehicle_id"], "scenario": e["scenario"],
                "timestamp": e["ts"].strftime("%Y-%m-%dT%H:%M:%S.%fZ")}
        for f in ("sensor_data", "media_data"):
            if e["d"].get(f) is not None:
                body[f] = e["d"][f]
        exp[k] = (e["vehicle_id"], body)
    got = {r.event_id: (r.key, json.loads(r.value)) for r in VD.publish_events_job(spark, os.path.join(data_dir, scale)).collect()}
    assert got == exp


@pytest.mark.parametrize("scale", SCALES)
def test_resolve_metadata_matches_python(spark, data_dir, scale):
    docs = scanned_documents(data_dir, scale)
    exp = {}
    for r in table(data_dir, scale, "media_objects"):
        path = r["path"]
        if not path.startswith("s3a://raw-media/"):
            continue
        key = path[len("s3a://raw-media/"):]
        if not (key.startswith("images/") or key.startswith("audio/")):
            continue
        f = key.split("/")[-1]
        cands = [f"s3a://raw-media/{key}", f"s3a://feature-store/{key}", f"s3a://feature-store/media_metadata/{f}",
                 f"s3a://feature-store/{f}", f"s3a://raw-media/metadata/{f}", f"s3a://raw-media/{f}"]
        hit = next(((i + 1, c) for i, c in enumerate(cands) if c in docs and docs[c]["doc"] != {}), (None, None))
        exp[path] = hit
    got = {r.uri: (r.position, r.resolved_path) for r in FS.resolve_metadata_job(spark, os.path.join(data_dir, scale)).collect()}
    assert got == exp


def vectors(data_dir, scale, metrics, keep):
    series = collections.defaultdict(dict)
    for r in table(data_dir, scale, "metric_samples"):
        if r["metric"] not in metrics:
            continue
        labels = json.loads(r["labels"])
        if keep(labels):
            series[(r["metric"], tuple(sorted(labels.items())))][naive(r["ts"])] = r["value"]
    out = {}
    for (metric, labels), pts in series.items():
        pts = sorted(pts.items())
        for t in TICKS:
            w = [v for ts, v in pts if t - dt.timedelta(minutes=5) < ts <= t]
            if w:
                out[(t, metric, labels)] = w[-1]
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_memory_and_disk_usage_match_python(spark, data_dir, scale):
    import re

    avail, total = "node_memory_MemAvailable_bytes", "node_memory_MemTotal_bytes"
    vec = vectors(data_dir, scale, {avail, total}, lambda l: l.get("job") == "ubuntu-node")
    exp = {}
    for (t, metric, labels), v in vec.items():
        if metric == avail and (t, total, labels) in vec and vec[(t, total, labels)] != 0:
            d = dict(labels)
            exp[(t, d.get("instance", ""), d.get("hostname", ""))] = 100 * (1 - v / vec[(t, total, labels)])
    got = {(r.tick, r.instance, r.hostname): r.memory_percent for r in HM.memory_usage_percent_job(spark, os.path.join(data_dir, scale)).collect()}
    assert set(got) == set(exp) and all(got[k] == pytest.approx(v) for k, v in exp.items())

    def watched(l):
        return (l.get("job") == "ubuntu-node" and not re.fullmatch("tmpfs|devtmpfs|overlay|squashfs|fuse.lxcfs", l.get("fstype", ""))
                and not re.fullmatch("/run.*|/snap.*|/var/lib/docker/overlay2.*", l.get("mountpoint", "")))

    a2, s2 = "node_filesystem_avail_bytes", "node_filesystem_size_bytes"
    vec = vectors(data_dir, scale, {a2, s2}, watched)
    exp = {}
    for (t, metric, labels), v in vec.items():
        if metric == a2 and (t, s2, labels) in vec and vec[(t, s2, labels)] != 0:
            d = dict(labels)
            exp[(t, d.get("instance", ""), d.get("hostname", ""), d.get("device", ""), d.get("mountpoint", ""))] = 100 * (1 - v / vec[(t, s2, labels)])
    got = {(r.tick, r.instance, r.hostname, r.device, r.mountpoint): r.disk_percent
           for r in HM.disk_usage_percent_job(spark, os.path.join(data_dir, scale)).collect()}
    assert set(got) == set(exp) and all(got[k] == pytest.approx(v) for k, v in exp.items())


@pytest.mark.parametrize("scale", SCALES)
def test_disk_forecast_matches_numpy(spark, data_dir, scale):
    import re

    series = collections.defaultdict(dict)
    for r in table(data_dir, scale, "metric_samples"):
        l = json.loads(r["labels"])
        if r["metric"] == "node_filesystem_avail_bytes" and l.get("job") == "ubuntu-node" \
                and not re.fullmatch("tmpfs|devtmpfs|overlay|squashfs|fuse.lxcfs", l.get("fstype", "")) \
                and not re.fullmatch("/run.*|/snap.*|/var/lib/docker/overlay2.*", l.get("mountpoint", "")):
            series[render(r["metric"], l)][naive(r["ts"])] = r["value"]
    got = {(r.tick, r.series): (r.predicted_bytes, r.slope_per_second)
           for r in HM.disk_fill_forecast_job(spark, os.path.join(data_dir, scale)).collect()}
    n = 0
    for s, pts in series.items():
        pts = sorted(pts.items())
        for t in TICKS[::7]:
            w = [((ts - t).total_seconds(), v) for ts, v in pts if t - dt.timedelta(hours=6) < ts <= t]
            if len(w) < 2:
                assert (t, s) not in got
                continue
            b, a = np.polyfit([x for x, _ in w], [y for _, y in w], 1)
            p, slope = got[(t, s)]
            assert slope == pytest.approx(b, rel=1e-6, abs=1e-6) and p == pytest.approx(a + b * 86400, rel=1e-6, abs=1.0)
            n += 1
    assert n > 0
