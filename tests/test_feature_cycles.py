import datetime as dt
import random

import pytest

from telemetra.operators.drift import distribution_drift
from telemetra.operators.features import VIEWS
from telemetra.plans import feature_cycles as FC
from telemetra.plans import feature_store as FS
from telemetra.plans.vehicle_data import media_ingest_overwrites_job, vehicle_records
from telemetra.sources import events as E


def test_drift_equals_brute_force(spark):
    rnd = random.Random(5)
    rows = [(g, rnd.random() < 0.3, rnd.choice([None, float(rnd.randint(0, 40))])) for g in ("a", "b") for _ in range(400)]
    rows += [("only baseline", False, 1.0), ("only nulls", True, None)]
    got = {r["g"]: r for r in distribution_drift(spark.createDataFrame(rows, "g string, current boolean, value double"), ["g"]).collect()}
    assert set(got) == {"a", "b", "only baseline"}
    for g in ("a", "b"):
        now, base = ([v for h, c, v in rows if h == g and c is side and v is not None] for side in (True, False))
        apart = max(abs(sum(v <= x for v in now) / len(now) - sum(v <= x for v in base) / len(base)) for x in now + base)
        assert (got[g]["current_values"], got[g]["baseline_values"]) == (len(now), len(base))
        assert got[g]["drift"] == pytest.approx(apart)
        assert got[g]["current_mean"] == pytest.approx(sum(now) / len(now))
    assert got["only baseline"]["drift"] is None and got["only baseline"]["current_mean"] is None


def test_drift_lists_every_feature(spark, data_dir):
    rows = FC.feature_drift_job(spark, f"{data_dir}/sf0.001", as_of="2020-01-01T00:00:00Z").collect()
    assert {(r["view"], r["feature"]) for r in rows} == {(v.name, f) for v in VIEWS for f in v.feature_names}
    assert all(r["current_values"] == 0 and r["drift"] is None for r in rows)


def test_media_overwrites_equal_a_walk_over_the_topic(spark, data_dir):
    records = vehicle_records(spark, f"{data_dir}/sf0.01")
    text = {(r["partition"], r["offset"]): r["value"] for r in records.select("partition", "offset", "value").collect()}
    written = E.media_documents_with_order(records).select("ord", "media_type", "object_key").collect()
    seen, expected = {}, {}
    for ord_, kind, key in sorted(written, key=lambda r: tuple(r["ord"])):
        value, before = text[ord_["p"], ord_["o"]], seen.setdefault(key, set())
        outcome = "created" if not before else "redelivered" if value in before else "replaced"
        day = expected.setdefault((ord_["t"].date(), kind), {"writes": 0, "created": 0, "redelivered": 0, "replaced": 0})
        day["writes"] += 1
        day[outcome] += 1
        before.add(value)
    got = {(r["run_date"], r["media_type"]): {c: r[c] for c in ("writes", "created", "redelivered", "replaced")}
           for r in media_ingest_overwrites_job(spark, f"{data_dir}/sf0.01").collect()}
    assert got == expected and any(d["replaced"] for d in got.values())


def test_event_training_set_equals_a_search_per_event(spark, data_dir):
    folder, names = f"{data_dir}/sf0.001", ["sensor_features", "audio_features", "no_such_view"]
    got = FC.event_training_set_job(spark, folder, feature_views=names).collect()
    rows = {n: [r.asDict() for r in v.collect()] for n, v in FS.feature_views(spark, folder).items() if n in names}
    end = dt.datetime(2026, 4, 6)
    events = {(r["vehicle_id"], r["event_ts"], r["scenario"]) for r in E.decode_events(vehicle_records(spark, folder)).collect()
              if end - dt.timedelta(hours=168) <= r["event_ts"] <= end and r["scenario"] in E.KNOWN_SCENARIOS}
    expected = set()
    for vehicle, at, label in events:
        features = dict.fromkeys(FS.ALL_FEATURES)
        for view in VIEWS:
            known = [r for r in rows.get(view.name, []) if r["vehicle_id"] == vehicle
                     and at - dt.timedelta(hours=view.ttl_hours) <= r["event_timestamp"] <= at]
            if known:
                newest = max(known, key=lambda r: r["event_timestamp"])
                features |= {f: newest[f] for f in view.feature_names}
        if any(v is not None for v in features.values()):
            expected.add((vehicle, at, *features.values(), label))
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected

    one = got[0]["vehicle_id"]
    fewer = FC.event_training_set_job(spark, folder, feature_views=names, vehicle_ids=[one]).collect()
    assert {tuple(r) for r in fewer} == {r for r in expected if r[0] == one}


def test_event_training_set_errors(spark, data_dir):
    with pytest.raises(ValueError):
        FC.event_training_set_job(spark, f"{data_dir}/sf0.001", start="2026-04-07T00:00:00Z")
    with pytest.raises(ValueError):
        FC.event_training_set_job(spark, f"{data_dir}/sf0.001", feature_views=[])


def test_refresh_goes_on_with_its_store_and_repeats_without_change(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    root = FC.new_store(spark, folder, "refresh_test")
    first, second = "2026-04-05T00:00:00Z", "2026-04-06T00:00:00Z"
    days = FC.daily_feature_refresh_job(spark, folder, first, second, store_root=root).collect()
    by = {(r["run_at"].day, r["view"]): r for r in days}
    for view in VIEWS:
        before, after = by[5, view.name], by[6, view.name]
        assert before["rows_added"] == before["rows_total"] and before["rows_changed"] == 0
        assert after["rows_total"] == before["rows_total"] + after["rows_added"]
    again = FC.daily_feature_refresh_job(spark, folder, second, second, store_root=root).collect()
    for r in again:
        assert (r["rows_added"], r["rows_changed"]) == (0, 0)
        assert (r["rows_total"], r["online_vehicles"]) == (by[6, r["view"]]["rows_total"], by[6, r["view"]]["online_vehicles"])
