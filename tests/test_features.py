import datetime as dt

import pytest
from pyspark.sql import functions as F

from telemetra.functions.risk import risk_level, risk_score
from telemetra.operators.features import audio_features, image_features, sensor_features

D = dt.datetime(2026, 5, 21, 10, 0, 0)
PTS = "vehicle_id string, ts timestamp, speed double, acceleration double, obstacle_distance double, lidar_points bigint"


def test_sensor_window_values(spark):
    df = spark.createDataFrame([("V", D, 50.0, 2.0, 15.0, 1000), ("V", D + dt.timedelta(seconds=5), 55.0, 2.5, 12.0, 1100)], PTS)
    r = sensor_features(df).collect()[0]
    assert r.event_timestamp == D and r.avg_speed_10s == 52.5
    assert r.accel_std_10s == pytest.approx(0.353553, abs=1e-6)
    assert (r.obstacle_distance_min, r.lidar_point_count, r.sensor_missing_rate) == (12.0, 2100, 0.0)


def test_sensor_missing_rate_counts_present_fields_only(spark):
    df = spark.createDataFrame([("V", D, None, None, None, 5), ("V", D, None, None, None, 6),
                                ("W", D, 10.0, None, None, None), ("W", D, None, None, None, None),
                                ("X", D, -5.0, None, -1.0, -3)], PTS)
    got = {r.vehicle_id: r for r in sensor_features(df).collect()}
    assert got["V"].sensor_missing_rate == 0.0 and got["V"].obstacle_distance_min == 0.0
    assert got["W"].sensor_missing_rate == 0.5 and got["W"].accel_std_10s == 0.0
    assert got["X"].corrected and got["X"].avg_speed_10s == 0.0 and got["X"].lidar_point_count == 0


@pytest.mark.parametrize("speed,dist,peds,siren,missing,score,level", [
    (30, 50, 0, False, 0, 0.0, "LOW"),
    (70, 5, 3, True, 0.5, 0.9666666666666667, "HIGH"),
    (45, 15, 2, True, 0.2, 0.64, "MEDIUM"),
    (120, 0, 10, True, 1.0, 1.0, "HIGH"),
    (0, 100, 4, False, 0, 0.39999999999999997, "LOW"),
    (0, 5, 0, True, 0, 0.4000000000000001, "MEDIUM"),
    (None, None, None, None, None, 0.0, "LOW"),
    (float("nan"), 5, None, None, None, 0.26666666666666666, "LOW"),
])
def test_risk_rules(spark, speed, dist, peds, siren, missing, score, level):
    df = spark.createDataFrame([(None if speed is None else float(speed), None if dist is None else float(dist), peds, siren,
                                 None if missing is None else float(missing))],
                               "s double, d double, p bigint, b boolean, m double")
    cols = {"avg_speed_10s": F.col("s"), "obstacle_distance_min": F.col("d"), "pedestrian_count": F.col("p"),
            "siren_detected": F.col("b"), "sensor_missing_rate": F.col("m")}
    r = df.select(risk_score(cols).alias("x")).select("x", risk_level(F.col("x")).alias("l")).collect()[0]
    assert r.x == pytest.approx(score, abs=1e-15) and r.l == level


DOCS = "path string, bucket string, object_key string, kind string, vehicle_id string, doc_ts timestamp, document string, modificationTime timestamp"


def test_image_and_audio_documents(spark):
    t = dt.datetime(2026, 3, 2, 10, 0, 3)
    rows = [
        ("p1", "raw-media", "images/V/a.json", "images", "V", t,
         '{"camera_frames": {"front": {"objects_detected": 3, "pedestrians": 1, "lane_confidence": 0.9}, "rear": {"objects_detected": 2}, "path": "x"}}', t),
        ("p2", "raw-media", "images/W/a.json", "images", "W", t,
         '{"detected_objects": [{"class": "car"}, {"class": "pedestrian"}, {"class": "pedestrian"}, {"class": "bicycle"}], "lane_confidence": 0.89}', t),
        ("p3", "raw-media", "images/W/b.json", "images", "W", t - dt.timedelta(seconds=1), '{"camera_frames": {}}', t),
        ("p4", "raw-media", "audio/V/a.json", "audio", "V", t, '{"audio": {"noise_level_db": 81, "siren_detected": true}}', t),
        ("p5", "raw-media", "audio/W/a.json", "audio", "W", None, '{"noise_level": 60, "events_detected": [{"class": "siren"}]}', t),
    ]
    docs = spark.createDataFrame(rows, DOCS)
    img = {r.vehicle_id: r for r in image_features(docs).collect()}
    assert (img["V"].object_count, img["V"].pedestrian_count, img["V"].lane_detect_score) == (5, 1, 0.45)
    assert (img["W"].object_count, img["W"].pedestrian_count, img["W"].lane_detect_score, img["W"].image_uri) == (4, 2, 0.89, "p2")
    aud = {r.vehicle_id: r for r in audio_features(docs).collect()}
    assert (aud["V"].noise_level, aud["V"].siren_detected) == (81.0, True)
    assert (aud["W"].noise_level, aud["W"].siren_detected) == (60.0, True)
    assert img["V"].event_timestamp == dt.datetime(2026, 3, 2, 10, 0, 0)


def test_sensor_window_end_label(spark):
    df = spark.createDataFrame([("V", D + dt.timedelta(seconds=3), 50.0, 2.0, 15.0, 1000)], PTS)
    assert sensor_features(df, label="end").collect()[0].event_timestamp == D + dt.timedelta(seconds=10)
