import datetime as dt

from pyspark.sql import functions as F

from telemetra.operators.collections import column_totals, group_into_sets, nested_lookup, reduce_by_key, union_tables
from telemetra.operators.online import lookup_online
from telemetra.operators.timeseries import aggregate_window, filter_time_range, pivot_fields, unpivot_fields
from telemetra.plans.feature_store import build_features, read_feature_tables, select_features


def test_reduce_by_key_variants(spark):
    df = spark.createDataFrame([("a1", 10, 1), ("a1", 30, 2), ("a2", 20, 3), ("a3", 40, 4), ("a2", 10, 5), ("a3", 25, 6)],
                               "k string, v int, seq int")
    assert {r.k: r.v for r in reduce_by_key(df, "k", "v", "max").collect()} == {"a1": 30, "a2": 20, "a3": 40}
    assert {r.k: r.v for r in reduce_by_key(df, "k", "v", "last", "seq").collect()} == {"a1": 30, "a2": 10, "a3": 25}
    s = df.withColumn("v", F.col("v").cast("string"))
    assert {r.k: r.v for r in reduce_by_key(s, "k", "v", "concat", "seq", ",").collect()}["a3"] == "40,25"


def test_sets_lookup_totals_union(spark):
    df = spark.createDataFrame([("x", "b"), ("x", "a"), ("x", "a"), ("y", None)], "c string, m string")
    dom = spark.createDataFrame([("x",), ("y",), ("z",)], "c string")
    got = {r.c: r.members for r in group_into_sets(df, "c", "m", dom).collect()}
    assert got == {"x": ["a", "b"], "y": [], "z": []}
    lk = nested_lookup(spark.createDataFrame([("p", "q", 1), ("p", "r", 2)], "o string, i string, v int"), "o", "i", "v")
    assert lk.collect()[0].lookup == {"q": 1, "r": 2}
    empty = spark.createDataFrame([], "x int")
    assert tuple(column_totals(empty, "x").collect()[0]) == (0, 0, 0)
    u = union_tables([spark.createDataFrame([(1,)], "a int"), spark.createDataFrame([(1, 2)], "a int, b int")])
    assert u.count() == 2 and union_tables([u.select("a"), u.select("a")], distinct=True).count() == 1


def test_aggregate_window_labels_and_ranges(spark):
    pts = spark.createDataFrame([("m", "s", "f", dt.datetime(2026, 1, 1, 0, 30), 1.0), ("m", "s", "f", dt.datetime(2026, 1, 1, 0, 45), 5.0)],
                                "measurement string, location string, field string, ts timestamp, value double")
    r = aggregate_window(pts, 3600, F.max).collect()[0]
    assert r.ts == dt.datetime(2026, 1, 1, 1) and r.value == 5.0
    assert aggregate_window(pts, 3600, F.min, label="start").collect()[0].ts == dt.datetime(2026, 1, 1)
    assert filter_time_range(pts, F.lit("2026-01-01 00:40:00").cast("timestamp")).count() == 1
    wide = pivot_fields(pts.withColumn("field", F.lit("air_temp")))
    assert unpivot_fields(wide).count() == 2


def test_feature_store_round_trip_and_selection(spark, tmp_path):
    t = dt.datetime(2026, 4, 1, 10)
    sensor = spark.createDataFrame([("V", t, 50.0, 0.1, 12.0, 100, 0.0)],
                                   "vehicle_id string, event_timestamp timestamp, avg_speed_10s double, accel_std_10s double, "
                                   "obstacle_distance_min double, lidar_point_count bigint, sensor_missing_rate double")
    image = spark.createDataFrame([], "vehicle_id string, event_timestamp timestamp, object_count bigint, pedestrian_count bigint, "
                                      "lane_detect_score double, image_uri string")
    audio = spark.createDataFrame([("V", t, 70.0, True, "u")], "vehicle_id string, event_timestamp timestamp, noise_level double, "
                                                              "siren_detected boolean, audio_uri string")
    root = str(tmp_path / "store")
    views = {"sensor_features": sensor, "image_features": image, "audio_features": audio}
    report = {r.view: r.rows_written for r in build_features(spark, views, root).collect()}
    assert report == {"sensor_features": 1, "audio_features": 1}
    build_features(spark, views, root)
    back = read_feature_tables(spark, root)
    assert back["sensor_features"].count() == 1 and back["audio_features"].count() == 1
    sel = select_features(back["sensor_features"], ["sensor_features:avg_speed_10s", "unknown:x", "noise_level"])
    assert sel.columns == ["vehicle_id", "event_timestamp", "avg_speed_10s", "noise_level"]
    keys = spark.createDataFrame([("V",), ("Q",)], "vehicle_id string")
    snap = spark.createDataFrame([("audio_features", "V", t, 70.0, True)], "view string, vehicle_id string, event_timestamp timestamp, noise_level double, siren_detected boolean")
    for f, ty in [("avg_speed_10s", "double"), ("accel_std_10s", "double"), ("obstacle_distance_min", "double"), ("lidar_point_count", "bigint"),
                  ("sensor_missing_rate", "double"), ("object_count", "bigint"), ("pedestrian_count", "bigint"), ("lane_detect_score", "double")]:
        snap = snap.withColumn(f, F.lit(None).cast(ty))
    got = {r.vehicle_id: r for r in lookup_online(keys, snap, with_defaults=True).collect()}
    assert got["Q"].obstacle_distance_min == 100.0 and got["V"].siren_detected is True and got["Q"].noise_level is None


def test_export_suffix_and_empty_training_set(spark, tmp_path):
    import pytest as _pytest

    from telemetra.plans.feature_store import export_dataset, training_dataset

    df = spark.createDataFrame([(1, "a")], "x int, y string")
    export_dataset(df, str(tmp_path / "out.CSV"))
    assert spark.read.option("header", True).csv(str(tmp_path / "out.CSV")).columns == ["x", "y"]
    export_dataset(df, str(tmp_path / "out.data"))
    assert spark.read.parquet(str(tmp_path / "out.data")).count() == 1
    empty = spark.createDataFrame([], "vehicle_id string, event_timestamp timestamp, avg_speed_10s double")
    with _pytest.raises(ValueError):
        training_dataset(empty, str(tmp_path / "train.csv"))
