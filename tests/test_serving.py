"""Serving from the online store: lookups by bucket, live scores of a stream, and the skew between stored and online rows."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from telemetra.functions.risk import SERVING_DEFAULTS
from telemetra.operators import online as O
from telemetra.operators.features import ALL_FEATURES, VIEWS
from telemetra.plans import feature_cycles as FC
from telemetra.plans import feature_store as FS
from telemetra.plans.vehicle_data import vehicle_records
from telemetra.sources.events import decode_events
from telemetra.sources.store import VersionedSnapshot
from telemetra.streaming.online import live_scores


def newest_by_vehicle(snapshot):
    """Features of each vehicle, each from its own view's row."""
    found = defaultdict(lambda: dict.fromkeys(ALL_FEATURES))
    for r in snapshot.collect():
        view = next(v for v in VIEWS if v.name == r["view"])
        found[r["vehicle_id"]].update({f: r[f] for f in view.feature_names})
    return found


def test_a_lookup_opens_only_the_buckets_of_its_keys(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    snapshot = FS.materialize_online_job(spark, source)
    known = newest_by_vehicle(snapshot)
    some = sorted(known, key=str)[0]
    got = {r["vehicle_id"]: r for r in FS.lookup_online_job(spark, source, [some, "not there"]).collect()}
    assert set(got) == {some, "not there"}
    for vehicle, row in got.items():
        for f in ALL_FEATURES:
            value = known[vehicle][f] if vehicle in known else None
            assert row[f] == (SERVING_DEFAULTS.get(f) if value is None else value)
    store = VersionedSnapshot(spark, FS.online_store_root(spark, source))
    version = store.current_state()["version"]
    rows = O.snapshot_rows_of(spark.createDataFrame([(some,)], "vehicle_id string"), store, version)
    opened = {r[0] for r in rows.select(F.input_file_name()).distinct().collect()}
    assert opened and all("bucket=" in p for p in opened) and len({p.split("bucket=")[1].split("/")[0] for p in opened}) == 1
    assert FS.lookup_online_job(spark, source).count() > 0


def test_diagnostics_leave_the_online_mark(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    FS.materialize_online_job(spark, source, "2026-04-04T00:00:00Z")
    store = VersionedSnapshot(spark, FS.online_store_root(spark, source))
    before = store.current_state()
    assert FS.feature_freshness_job(spark, source).count() > 0 and store.current_state() == before


def test_live_scores_and_skew_equal_a_search_per_row(spark, data_dir, monkeypatch):
    source = f"{data_dir}/sf0.001"
    roots = []
    monkeypatch.setattr(FC, "new_store", lambda *a, make=FC.new_store: roots.append(make(*a)) or roots[-1])
    scores = {(r["partition"], r["offset"]): r for r in FC.live_risk_scores_job(spark, source, "2026-04-03T00:00:00Z").collect()}
    store = VersionedSnapshot(spark, f"{roots[0]}/online")
    versions = [(dt.datetime.fromisoformat(mark).replace(tzinfo=None), newest_by_vehicle(store.read(v))) for v, mark in store.marks()]
    assert len(versions) == 4
    first = F.lit("2026-04-03T00:00:00Z").cast("timestamp")
    requests = decode_events(vehicle_records(spark, source).where(F.col("timestamp") >= first)).join(
        vehicle_records(spark, source).select("partition", "offset", "timestamp"), ["partition", "offset"]).collect()
    assert len(scores) == len({(r["partition"], r["offset"]) for r in requests}) > 0
    for r in requests:
        at, known = [v for v in versions if v[0] <= r["timestamp"]][-1]
        got = scores[r["partition"], r["offset"]]
        assert got["snapshot_at"] == at and got["vehicle_id"] == r["vehicle_id"]
        assert {f: got[f] for f in ALL_FEATURES} == (known[r["vehicle_id"]] if r["vehicle_id"] in known else dict.fromkeys(ALL_FEATURES))

    tables = FS.read_feature_tables(spark, f"{roots[0]}/tables")
    skew = {(r["view"], r["vehicle_id"]): r for r in FC.serving_skew(tables, store.read(4)).collect()}
    online = {(r["view"], r["vehicle_id"]): r for r in store.read(4).collect()}
    count = 0
    for view in VIEWS:
        newest = {}
        for r in tables[view.name].collect():
            if r["vehicle_id"] not in newest or r["event_timestamp"] > newest[r["vehicle_id"]]["event_timestamp"]:
                newest[r["vehicle_id"]] = r
        for vehicle, r in newest.items():
            near, got = online.get((view.name, vehicle)), skew[view.name, vehicle]
            differing = [f for f in view.feature_names if near is None or near[f] != r[f]]
            assert (got["stored_ts"], got["online_ts"], got["differing"]) == (r["event_timestamp"], near and near["event_timestamp"], differing)
            assert got["in_sync"] == (near is not None and near["event_timestamp"] == r["event_timestamp"] and not differing)
            count += 1
    assert count == len(skew)


def test_a_request_before_the_first_version_gets_the_defaults(spark, tmp_path):
    store = VersionedSnapshot(spark, str(tmp_path))
    rows = spark.createDataFrame([("sensor_features", "V", dt.datetime(2026, 4, 1))], "view string, vehicle_id string, event_timestamp timestamp")
    from telemetra.operators.features import FEATURE_TYPES
    O.commit_snapshot(store, rows.select("*", *(F.lit(1).cast(FEATURE_TYPES[f]).alias(f) for f in ALL_FEATURES)), {"mark": "2026-04-02T00:00:00Z"})
    asked = spark.createDataFrame([(0, 0, "V", dt.datetime(2026, 4, 1)), (0, 1, "V", dt.datetime(2026, 4, 2))], "partition int, offset long, vehicle_id string, record_ts timestamp")
    got = live_scores(asked, store, store.marks()).orderBy("offset").collect()
    assert got[0]["snapshot_at"] is None and got[0]["avg_speed_10s"] is None and got[1]["avg_speed_10s"] == 1.0
    early = live_scores(asked.where("offset = 0"), store, store.marks()).collect()
    assert early[0]["risk_score"] == got[0]["risk_score"]
