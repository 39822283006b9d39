"""More jobs checked against pure-Python implementations over the real tables."""

import collections
import datetime as dt
import io
import json
import math
import os
import re
import zipfile

import pytest

from telemetra.plans import archives as AR
from telemetra.plans import devices as DV
from telemetra.plans import documents as DOC
from telemetra.plans import feature_store as FS
from telemetra.plans import host_monitoring as HM
from telemetra.plans import vehicle_data as VD

from test_against_python import UTC, number, parse_time, table

SCALES = ["sf0.01", "odd"]


def naive(t):
    return t.astimezone(UTC).replace(tzinfo=None)


@pytest.mark.parametrize("scale", SCALES)
def test_decode_events_matches_python(spark, data_dir, scale):
    expected = {}
    for r in table(data_dir, scale, "vehicle_events"):
        try:
            d = json.loads(r["value"]) if r["value"] is not None else None
        except ValueError:
            continue
        if not isinstance(d, dict):
            continue
        ts = parse_time(d.get("timestamp"))
        def s(k, dflt, d=d):
            return d[k] if isinstance(d.get(k), str) else dflt

        expected[(r["partition"], r["offset"])] = (
            s("event_id", "unknown"), s("vehicle_id", "unknown"), s("scenario", "normal"),
            ts or naive(r["timestamp"]), ts is None,
            isinstance(d.get("sensor_data"), dict) and bool(d["sensor_data"]),
            isinstance(d.get("media_data"), dict) and bool(d["media_data"]),
        )
    got = {(r.partition, r.offset): (r.event_id, r.vehicle_id, r.scenario, r.event_ts, r.ts_from_record, r.has_sensor, r.has_media)
           for r in VD.decode_events_job(spark, os.path.join(data_dir, scale)).collect()}
    assert got == expected


def doc_time(d):
    return parse_time(d.get("timestamp"))


def scanned_documents(data_dir, scale):
    out = {}
    for r in table(data_dir, scale, "media_objects"):
        if not r["path"].endswith(".json"):
            continue
        try:
            text = r["content"].decode("utf-8")
            d = json.loads(text)
        except (UnicodeDecodeError, ValueError):
            continue
        if not isinstance(d, dict):
            continue
        m = re.match(r"^s3a://([^/]+)/(.*)$", r["path"])
        bucket, key = m.group(1), m.group(2)
        kind = "images" if key.startswith("images/") else "audio" if key.startswith("audio/") else "other"
        vid = key.split("/")[1] if kind != "other" and len(key.split("/")) > 1 else (d.get("vehicle_id") if isinstance(d.get("vehicle_id"), str) else None)
        out[r["path"]] = dict(bucket=bucket, key=key, kind=kind, vehicle_id=vid, doc_ts=doc_time(d), doc=d,
                              mtime=naive(r["modificationTime"]))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_scan_media_documents_matches_python(spark, data_dir, scale):
    exp = scanned_documents(data_dir, scale)
    got = {r.path: r for r in FS.scan_media_documents_job(spark, os.path.join(data_dir, scale)).collect()}
    assert set(got) == set(exp)
    for p, e in exp.items():
        g = got[p]
        assert (g.bucket, g.object_key, g.kind, g.vehicle_id, g.doc_ts) == (e["bucket"], e["key"], e["kind"], e["vehicle_id"], e["doc_ts"])
        assert json.loads(g.document) == e["doc"]


def floor10(t):
    return t - dt.timedelta(seconds=t.second % 10, microseconds=t.microsecond)


def image_row(d):
    cams = d.get("camera_frames")
    if isinstance(cams, dict) and cams:
        frames = [v for v in cams.values() if isinstance(v, dict)]
        objs = sum(number(f.get("objects_detected")) or 0.0 for f in frames)
        peds = sum(number(f.get("pedestrians")) or 0.0 for f in frames)
        lane = sum(number(f.get("lane_confidence")) or 0.0 for f in frames) / len(frames) if frames else 0.0
        return int(objs), int(peds), lane
    dets = d.get("detected_objects") if isinstance(d.get("detected_objects"), list) else []
    peds = sum(1 for x in dets if isinstance(x, dict) and x.get("class") == "pedestrian")
    ld = d.get("lane_detection")
    if ld is not None:
        lane = number(ld.get("confidence")) if isinstance(ld, dict) else None
    else:
        lane = number(d.get("lane_confidence"))
    return len(dets), peds, lane or 0.0


def audio_row(d):
    a = d.get("audio") if isinstance(d.get("audio"), dict) else {}
    noise = next((v for v in (number(d.get("noise_level")), number(a.get("noise_level")), number(a.get("noise_level_db"))) if v is not None), 0.0)
    evs = d.get("events_detected") if isinstance(d.get("events_detected"), list) else []
    siren = any(isinstance(e, dict) and e.get("class") == "siren" for e in evs) or a.get("siren_detected") is True
    return noise, siren


@pytest.mark.parametrize("scale", SCALES)
def test_image_and_audio_features_match_python(spark, data_dir, scale):
    docs = scanned_documents(data_dir, scale)
    for kind, job, fn in (("images", FS.image_features_job, image_row), ("audio", FS.audio_features_job, audio_row)):
        best = {}
        for p, e in docs.items():
            if e["bucket"] != "raw-media" or e["kind"] != kind:
                continue
            t = e["doc_ts"] or e["mtime"]
            k = (e["vehicle_id"], floor10(t))
            if k not in best or (t, p) > best[k][0]:
                best[k] = ((t, p), fn(e["doc"]) + (p,))
        exp = {k: v[1] for k, v in best.items()}
        got = {(r[0], r[1]): tuple(r[2:]) for r in job(spark, os.path.join(data_dir, scale)).collect()}
        assert set(got) == set(exp)
        for k, e in exp.items():
            assert got[k][:-1] == pytest.approx(e[:-1]) and got[k][-1] == e[-1]


def render(metric, labels):
    return metric + "{" + ",".join(f'{k}="{labels[k]}"' for k in sorted(labels)) + "}"


def samples_by_series(data_dir, scale, metric=None):
    series = collections.defaultdict(dict)
    for r in table(data_dir, scale, "metric_samples"):
        if metric and r["metric"] != metric:
            continue
        series[render(r["metric"], json.loads(r["labels"]))][naive(r["ts"])] = r["value"]
    return {k: sorted(v.items()) for k, v in series.items()}


TICKS = [dt.datetime(2026, 4, 1) + dt.timedelta(minutes=k) for k in range(481)]


@pytest.mark.parametrize("scale", SCALES)
def test_instant_vector_matches_python(spark, data_dir, scale):
    exp = {}
    for s, pts in samples_by_series(data_dir, scale).items():
        for t in TICKS:
            w = [(ts, v) for ts, v in pts if t - dt.timedelta(minutes=5) < ts <= t]
            if w:
                exp[(t, s)] = w[-1]
    got = {(r.tick, r.series): (r.sample_ts, r.value) for r in HM.instant_vector_job(spark, os.path.join(data_dir, scale)).collect()}
    assert got == exp


def rate(pts, t, rng=300.0):
    w = [((ts - t).total_seconds(), v) for ts, v in pts if t - dt.timedelta(seconds=rng) < ts <= t]
    if len(w) < 2:
        return None
    delta = w[-1][1] - w[0][1] + sum(w[i - 1][1] for i in range(1, len(w)) if w[i][1] < w[i - 1][1])
    span = w[-1][0] - w[0][0]
    step = span / (len(w) - 1)
    sg, eg = w[0][0] + rng, -w[-1][0]
    if delta > 0 and w[0][1] >= 0:
        sg = min(sg, span * w[0][1] / delta)
    sg = sg if sg < 1.1 * step else step / 2
    eg = eg if eg < 1.1 * step else step / 2
    return delta * (span + sg + eg) / span / rng


@pytest.mark.parametrize("scale", SCALES)
def test_counter_rate_matches_python(spark, data_dir, scale):
    exp = {}
    for s, pts in samples_by_series(data_dir, scale, "node_cpu_seconds_total").items():
        for t in TICKS:
            r = rate(pts, t)
            if r is not None:
                exp[(t, s)] = r
    got = {(r.tick, r.series): r.rate for r in HM.counter_rate_job(spark, os.path.join(data_dir, scale)).collect()}
    assert set(got) == set(exp)
    for k, v in exp.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-12)


@pytest.mark.parametrize("scale", SCALES)
def test_route_device_messages_matches_python(spark, data_dir, scale):
    pat = re.compile(r"^([A-Za-z0-9]+)-([0-9]+)-([0-9]+)-([0-9A-Za-z]{2}_){5}([0-9A-Za-z]{2})-([A-Za-z0-9_-]+)$")
    exp = {}
    for r in table(data_dir, scale, "device_messages"):
        parts = r["topic"].split("-")
        if not pat.match(r["topic"]) or len(parts) != 5 or r["value"] is None:
            continue
        try:
            payload = json.loads(r["value"], parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except ValueError:
            continue
        exp[(r["topic"], r["partition"], r["offset"])] = ("/come-out/" + parts[3], {parts[4]: payload})
    got = {(r.topic, r.partition, r.offset): (r.destination, json.loads(r.message))
           for r in DV.route_device_messages_batch_job(spark, os.path.join(data_dir, scale)).collect()}
    assert got == exp


def words(text):
    return [w.lower() for w in re.split(r"[^A-Za-z0-9_]+", text or "") if w]


@pytest.mark.parametrize("scale", SCALES)
def test_text_jobs_match_python(spark, data_dir, scale):
    docs = table(data_dir, scale, "documents")
    src = os.path.join(data_dir, scale)
    exp_common = collections.Counter()
    for d in docs:
        c = collections.Counter(w for w in words(d["text"]) if w != "a")
        if c:
            n = max(c.values())
            exp_common[(d["doc_id"], min(w for w, k in c.items() if k == n), n)] += 1
    got_common = collections.Counter((r.doc_id, r.word, r.n) for r in DOC.most_common_word_job(spark, src).collect())
    assert got_common == exp_common
    groups = collections.defaultdict(set)
    for d in docs:
        for w in words(d["text"]):
            groups["".join(sorted(w))].add(w)
    got_groups = {r.signature: (tuple(r.members), r.size) for r in DOC.anagram_groups_job(spark, src).collect()}
    assert got_groups == {k: (tuple(sorted(v)), len(v)) for k, v in groups.items()}
    lines = []
    for d in docs:
        if d["text"] is None:
            continue
        for i, line in enumerate(d["text"].split("\n")):
            ident, sep, body = line.partition(" ")
            if not sep or body == "" or body.startswith(" "):
                continue
            lines.append((d["doc_id"], i, line, ident, body, body[0].isdecimal()))
    def key16(s):
        return s.encode("utf-16-be")

    letters = sorted((x for x in lines if not x[5]), key=lambda x: (key16(x[4]), key16(x[3]), x[0], x[1]))
    digits = sorted((x for x in lines if x[5]), key=lambda x: (x[0], x[1]))
    exp_order = [(x[0], x[1], x[2]) for x in letters + digits]
    got_order = [(r.doc_id, r.line_no, r.line) for r in sorted(DOC.order_log_lines_job(spark, src).collect(), key=lambda r: r.rank)]
    assert got_order == exp_order


@pytest.mark.parametrize("scale", SCALES)
def test_expand_archives_matches_python(spark, data_dir, scale):
    exp = {}
    for r in table(data_dir, scale, "upload_archives"):
        try:
            zf = zipfile.ZipFile(io.BytesIO(r["content"]), metadata_encoding="euc-kr")
            entries = {}
            for info in zf.infolist():
                n = info.filename
                if n.endswith("/") or n.startswith("__MACOSX"):
                    continue
                if n.startswith("/") or ".." in re.split(r"[/\\\\]", n):
                    entries.pop(n, None)
                    continue
                entries[n] = zf.read(info)
        except Exception:
            continue
        for n, data in entries.items():
            exp[(r["archive_id"], n)] = data
    got = {(r.archive_id, r.path): bytes(r.content) for r in AR.expand_archives_job(spark, os.path.join(data_dir, scale)).collect()}
    assert got == exp


@pytest.mark.parametrize("scale", SCALES)
def test_event_quality_matches_python(spark, data_dir, scale):
    known = {"normal", "heavy_traffic", "pedestrian_nearby", "sensor_missing", "emergency_vehicle"}
    c = collections.Counter()
    for r in table(data_dir, scale, "vehicle_events"):
        c["records"] += 1
        v = r["value"]
        if v is None or v.strip() == "":
            c["dropped_without_value"] += 1
            continue
        try:
            d = json.loads(v)
        except ValueError:
            c["dropped_not_json"] += 1
            continue
        if not isinstance(d, dict):
            c["dropped_not_object"] += 1
            continue
        c["kept"] += 1
        for k, name in (("event_id", "defaulted_event_id"), ("vehicle_id", "defaulted_vehicle_id"), ("scenario", "defaulted_scenario")):
            if d.get(k) is None:
                c[name] += 1
        if d.get("scenario") is not None and d["scenario"] not in known:
            c["unknown_scenario"] += 1
        if parse_time(d.get("timestamp")) is None:
            c["event_time_from_record"] += 1
        for k, name in (("sensor_data", "without_sensor_data"), ("media_data", "without_media_data")):
            if not (isinstance(d.get(k), dict) and d[k]):
                c[name] += 1
    got = {r.measure: r.records for r in VD.event_quality_job(spark, os.path.join(data_dir, scale)).collect()}
    assert {k: v for k, v in got.items() if v} == dict(c)


@pytest.mark.parametrize("scale", SCALES)
def test_scenarios_and_missing_media_match_python(spark, data_dir, scale):
    src = os.path.join(data_dir, scale)
    known = ["normal", "heavy_traffic", "pedestrian_nearby", "sensor_missing", "emergency_vehicle"]
    sets = {k: (set(), 0) for k in known}
    for r in table(data_dir, scale, "vehicle_events"):
        try:
            d = json.loads(r["value"]) if r["value"] is not None else None
        except ValueError:
            continue
        if not isinstance(d, dict):
            continue
        scen = d["scenario"] if isinstance(d.get("scenario"), str) else "normal"
        vid = d["vehicle_id"] if isinstance(d.get("vehicle_id"), str) else "unknown"
        if scen in sets:
            vs, n = sets[scen]
            vs.add(vid)
            sets[scen] = (vs, n + 1)
    got = {r.scenario: (r.vehicles, r.records) for r in VD.vehicles_by_scenario_job(spark, src).collect()}
    assert got == {k: (sorted(v), n) for k, (v, n) in sets.items()}

    point_vehicles = {r.vehicle_id for r in VD.sensor_points_job(spark, src).select("vehicle_id").distinct().collect()}
    img = {r.vehicle_id for r in FS.image_features_job(spark, src).select("vehicle_id").distinct().collect()}
    aud = {r.vehicle_id for r in FS.audio_features_job(spark, src).select("vehicle_id").distinct().collect()}
    rows = FS.fill_missing_entities_job(spark, src).collect()
    assert {(r.view, r.vehicle_id) for r in rows} == {("image_features", v) for v in point_vehicles - img} | {
        ("audio_features", v) for v in point_vehicles - aud}
    assert all(r.is_default and r.event_timestamp == dt.datetime(2026, 4, 6) for r in rows)
