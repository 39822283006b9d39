"""The report of a feature build, the choice of feature views, and the learned risk model."""

import datetime as dt
import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from telemetra.operators.features import ALL_FEATURES, IMAGE_VIEW, SENSOR_VIEW, VIEWS
from telemetra.plans import feature_reports as FR
from telemetra.plans import feature_store as FS
from telemetra.plans import risk_model as RM
from telemetra.plans.vehicle_data import sensor_points
from telemetra.session import work_dir
from telemetra.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_counts_the_raw_inputs(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = {(r["vehicle_id"], r["view"]): r for r in FR.feature_build_report_job(spark, folder).collect()}
    points = Counter(r["vehicle_id"] for r in sensor_points(spark, folder).collect())
    found, vehicles = Counter(), set(points)
    for (path,) in read_table(spark, folder, "media_objects").select("path").collect():
        bucket, kind, *rest = path.removeprefix("s3a://").split("/")
        if bucket == "raw-media" and kind in ("images", "audio") and rest:
            vehicles.add(rest[0])
            found[rest[0], "image_features" if kind == "images" else "audio_features"] += path.endswith(".json")
    assert set(got) == {(v, view.name) for v in vehicles for view in VIEWS}
    written = {(r["vehicle_id"], r["view"]): r["rows_written"] for r in FS.build_features_job(spark, folder).collect()}
    for key, r in got.items():
        assert r["inputs"] == (points[key[0]] if key[1] == SENSOR_VIEW.name else found[key])
        assert r["inputs"] >= r["readable"] >= r["in_window"] >= r["rows_written"] == written.get(key, 0)
        assert r["succeeded"] == (key in written)


def test_a_failed_build_leaves_the_others(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    views = FS.feature_views(spark, folder)
    broken = views | {IMAGE_VIEW.name: views[IMAGE_VIEW.name].withColumn("object_count", F.raise_error("unreadable").cast("long"))}
    inputs = spark.createDataFrame([], "vehicle_id string, view string, inputs long, readable long, in_window long, rows_written long")
    vehicles = [r[0] for r in views[SENSOR_VIEW.name].select("vehicle_id").distinct().collect()]
    got = FR.build_and_report(spark, broken, inputs, work_dir(spark, "report_test", uuid.uuid4().hex), vehicles).collect()
    assert len(got) == 3 * len(vehicles)
    assert {r["view"] for r in got if r["succeeded"]} >= {SENSOR_VIEW.name}
    assert not any(r["succeeded"] for r in got if r["view"] == IMAGE_VIEW.name)


def test_history_of_chosen_views(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = FS.historical_features_job(spark, folder, feature_views=[IMAGE_VIEW.name, "unknown"]).collect()
    stop = dt.datetime(2026, 4, 6)
    rows = {(r["vehicle_id"], r["event_timestamp"]): r for r in FS.feature_views(spark, folder)[IMAGE_VIEW.name].collect()
            if stop - dt.timedelta(hours=24) <= r["event_timestamp"] <= stop}
    assert got and {(r["vehicle_id"], r["event_timestamp"]) for r in got} == set(rows)
    for r in got:
        own = rows[r["vehicle_id"], r["event_timestamp"]]
        assert all(r[f] == (own[f] if f in IMAGE_VIEW.feature_names else None) for f in ALL_FEATURES)
    with pytest.raises(ValueError):
        FS.historical_features_job(spark, folder, feature_views=["unknown"])


def test_model_learns_the_score_and_is_stored(spark, data_dir):
    rows = RM.train_risk_model_job(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert rows and all(r["predicted_score"] is not None for r in rows)
    assert min(r["event_timestamp"] for r in rows) >= dt.datetime(2026, 4, 5)
    usual = sum(r["risk_score"] for r in rows) / len(rows)
    error, plain = (sum((r["risk_score"] - x(r)) ** 2 for r in rows) for x in (lambda r: r["predicted_score"], lambda _: usual))
    assert error < plain / 2


def test_model_with_equal_and_absent_features(spark):
    kinds = ", ".join(f"{f} {FS.FEATURE_TYPES[f]}" for f in ALL_FEATURES)
    rows = spark.createDataFrame([(*[None] * len(ALL_FEATURES), 0.25)] * 3, f"{kinds}, risk_score double")
    scored = RM.score_history(RM.fit_risk_model(rows, trees=2), rows).collect()
    assert [r["predicted_score"] for r in scored] == pytest.approx([0.25] * 3)


def test_model_needs_both_parts(spark, data_dir):
    with pytest.raises(ValueError):
        RM.train_risk_model_job(spark, os.path.join(data_dir, "sf0.001"), end="2020-01-01T00:00:00Z")
