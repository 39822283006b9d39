"""Feature views of the vehicle feature store and the operators that build them.

Three views share the entity key ``vehicle_id`` and the time column
``event_timestamp``:

* ``sensor_features`` - 10-second windows of sensor points (one shuffle, keyed on
  vehicle and window, combined map-side).
* ``image_features`` and ``audio_features`` - one row per vehicle and 10-second
  bucket from media metadata documents (narrow JSON work, then one reduce).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions.jsontext import as_bool, is_object_text, json_map, non_empty_object, to_double
from telemetra.functions.timefmt import floor_time
from telemetra.sources.media import RAW_BUCKET

ENTITY = "vehicle_id"
TIME = "event_timestamp"
WINDOW_SECONDS = 10


@dataclass(frozen=True)
class FeatureView:
    """A stored feature view: name, typed features, TTL and serving metadata."""

    name: str
    features: tuple[tuple[str, str], ...]
    source: str
    ttl_hours: int = 168
    online: bool = True
    extra_columns: tuple[tuple[str, str], ...] = field(default_factory=tuple)
    description: str = ""

    @property
    def feature_names(self) -> list[str]:
        return [n for n, _ in self.features]

    def ddl(self) -> str:
        cols = [f"{ENTITY} string", f"{TIME} timestamp"]
        cols += [f"{n} {t}" for n, t in self.features + self.extra_columns]
        return ", ".join(cols)


SENSOR_VIEW = FeatureView(
    "sensor_features",
    (("avg_speed_10s", "double"), ("accel_std_10s", "double"), ("obstacle_distance_min", "double"),
     ("lidar_point_count", "bigint"), ("sensor_missing_rate", "double")),
    source="sensor point store",
    description="10-second sensor window aggregates",
)
IMAGE_VIEW = FeatureView(
    "image_features",
    (("object_count", "bigint"), ("pedestrian_count", "bigint"), ("lane_detect_score", "double")),
    source="raw-media images",
    extra_columns=(("image_uri", "string"),),
    description="camera detections per 10-second bucket",
)
AUDIO_VIEW = FeatureView(
    "audio_features",
    (("noise_level", "double"), ("siren_detected", "boolean")),
    source="raw-media audio",
    extra_columns=(("audio_uri", "string"),),
    description="audio level and siren flag per 10-second bucket",
)
VIEWS = (SENSOR_VIEW, IMAGE_VIEW, AUDIO_VIEW)
ALL_FEATURES = [n for v in VIEWS for n in v.feature_names]
FEATURE_TYPES = {n: t for v in VIEWS for n, t in v.features}


def feature_catalog(registrations: DataFrame, data_path: str = "s3a://feature-store") -> DataFrame:
    """The catalogue of views: each name's latest registration with its source and the features it serves online.

    ``{data_path}`` in a source stands for ``data_path``. Missing online flags count as true.
    """
    latest = registrations.groupBy("name").agg(
        F.max_by(F.struct("source_path", "ttl_hours", "online", "fields"), F.struct("applied_at", "spec_id")).alias("r"))
    served = F.filter("r.fields", lambda f: F.coalesce(f["online"], F.lit(True)) & f["name"].isNotNull())
    return latest.select(
        "name",
        F.replace("r.source_path", F.lit("{data_path}"), F.lit(data_path.rstrip("/"))).alias("source"),
        "r.ttl_hours",
        F.coalesce("r.online", F.lit(True)).alias("online"),
        F.coalesce(F.transform(served, lambda f: f["name"]), F.array().cast("array<string>")).alias("features"),
    )


SENSOR_INPUTS = ("speed", "acceleration", "obstacle_distance", "lidar_points")


def missing_rate(points: Column, counts: list[Column]) -> Column:
    """Null cells over ``points x fields``, counting only fields with a value; 1.0 when none has.

    ``counts`` are the per-field non-null counts of the group and ``points`` its row count.
    """
    present = sum((c > 0).cast("long") for c in counts)
    null_cells = sum(F.when(c > 0, points - c).otherwise(F.lit(0)) for c in counts)
    return F.when(present > 0, null_cells.cast("double") / (points * present).cast("double")).otherwise(F.lit(1.0))


def sanitize_features(windows: DataFrame) -> DataFrame:
    """Replace null or negative window values with 0 and clamp the missing rate to [0, 1].

    ``corrected`` marks rows where a negative value was replaced or the rate clamped.
    """
    def clean(c: Column, zero) -> Column:
        return F.when(c.isNull() | (c < 0), zero).otherwise(c)

    speed, accel, dist, lidar, rate = (F.col(c) for c in (
        "avg_speed_10s", "accel_std_10s", "obstacle_distance_min", "lidar_point_count", "sensor_missing_rate"))
    negative = (speed < 0) | (accel < 0) | (dist < 0) | (lidar < 0)
    clamped = (rate < 0) | (rate > 1)
    return windows.select(
        "vehicle_id", TIME,
        clean(speed, F.lit(0.0)).alias("avg_speed_10s"),
        clean(accel, F.lit(0.0)).alias("accel_std_10s"),
        clean(dist, F.lit(0.0)).alias("obstacle_distance_min"),
        clean(lidar, F.lit(0).cast("bigint")).cast("bigint").alias("lidar_point_count"),
        F.least(F.greatest(rate, F.lit(0.0)), F.lit(1.0)).alias("sensor_missing_rate"),
        F.coalesce(negative | clamped, F.lit(False)).alias("corrected"),
    )


def sensor_features(points: DataFrame, window_seconds: int = WINDOW_SECONDS, label: str = "start") -> DataFrame:
    """Aggregate points into epoch-aligned windows labelled by their start, then sanitize.

    ``label="end"`` stamps each window with its end instead, so a point-in-time
    join never sees data from after the lookup time (the start label lets a
    lookup at ``t`` see up to ``window`` seconds of later points).
    """
    g = points.groupBy(F.col("vehicle_id"), floor_time(F.col("ts"), window_seconds).alias(TIME)).agg(
        F.avg("speed").alias("avg_speed_10s"),
        F.stddev_samp("acceleration").alias("accel_std_10s"),
        F.min("obstacle_distance").alias("obstacle_distance_min"),
        F.sum("lidar_points").alias("lidar_point_count"),
        F.count(F.lit(1)).alias("_n"),
        *[F.count(f).alias(f"_c_{f}") for f in SENSOR_INPUTS],
    )
    g = g.withColumn("sensor_missing_rate", missing_rate(F.col("_n"), [F.col(f"_c_{f}") for f in SENSOR_INPUTS]))
    if label != "start":
        g = g.withColumn(TIME, F.timestamp_micros(F.unix_micros(F.col(TIME)) + F.lit(window_seconds * 1_000_000)))
    return sanitize_features(g)


def _bucketed_documents(documents: DataFrame, kind: str, window_seconds: int) -> DataFrame:
    docs = documents.where((F.col("bucket") == RAW_BUCKET) & (F.col("kind") == kind))
    raw_time = F.coalesce(F.col("doc_ts"), F.col("modificationTime"))
    return docs.withColumn("_t", raw_time).withColumn(TIME, floor_time(F.col("_t"), window_seconds)).withColumn(
        "_m", json_map(F.col("document"))
    )


def _latest_per_bucket(df: DataFrame, cols: list[str], uri_name: str) -> DataFrame:
    """One row per vehicle and bucket: the latest unfloored time wins, then the greatest path."""
    return (
        df.groupBy("vehicle_id", TIME)
        .agg(F.max_by(F.struct(*cols, F.col("path").alias(uri_name)), F.struct("_t", "path")).alias("r"))
        .select("vehicle_id", TIME, *[F.col(f"r.{c}").alias(c) for c in cols + [uri_name]])
    )


def image_document_features(m: Column) -> tuple[Column, Column, Column]:
    """Object count, pedestrian count and lane score of one image metadata document.

    A non-empty ``camera_frames`` object is summed over its object-valued cameras;
    otherwise the detection-list format is read (``detected_objects`` with
    ``lane_detection.confidence`` or ``lane_confidence``).
    """
    cams_text = m["camera_frames"]
    cams = F.map_values(F.coalesce(json_map(cams_text), F.create_map().cast("map<string,string>")))
    frames = F.transform(F.filter(cams, lambda v: is_object_text(v)), lambda v: json_map(v))
    n_frames = F.size(frames)
    cam_objects = F.aggregate(frames, F.lit(0.0), lambda acc, f: acc + F.coalesce(to_double(f["objects_detected"]), F.lit(0.0)))
    cam_peds = F.aggregate(frames, F.lit(0.0), lambda acc, f: acc + F.coalesce(to_double(f["pedestrians"]), F.lit(0.0)))
    cam_lane = F.aggregate(frames, F.lit(0.0), lambda acc, f: acc + F.coalesce(to_double(f["lane_confidence"]), F.lit(0.0)))
    cam_lane_mean = F.when(n_frames > 0, cam_lane / n_frames).otherwise(F.lit(0.0))

    dets = F.coalesce(F.from_json(m["detected_objects"], "array<string>"), F.array().cast("array<string>"))
    det_count = F.size(dets)
    det_peds = F.size(F.filter(dets, lambda d: F.coalesce(json_map(d)["class"] == F.lit("pedestrian"), F.lit(False))))
    lane_block = m["lane_detection"]
    det_lane = F.when(
        lane_block.isNotNull(), F.coalesce(to_double(json_map(lane_block)["confidence"]), F.lit(0.0))
    ).otherwise(F.coalesce(to_double(m["lane_confidence"]), F.lit(0.0)))

    use_cams = non_empty_object(cams_text)
    objects = F.when(use_cams, cam_objects.cast("bigint")).otherwise(det_count.cast("bigint"))
    peds = F.when(use_cams, cam_peds.cast("bigint")).otherwise(det_peds.cast("bigint"))
    lane = F.when(use_cams, cam_lane_mean).otherwise(det_lane)
    return objects, peds, lane


def image_features(documents: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Image features per vehicle and 10-second bucket from scanned metadata documents."""
    d = _bucketed_documents(documents, "images", window_seconds)
    objects, peds, lane = image_document_features(F.col("_m"))
    d = d.select("vehicle_id", TIME, "_t", "path",
                 objects.alias("object_count"), peds.alias("pedestrian_count"), lane.alias("lane_detect_score"))
    return _latest_per_bucket(d, ["object_count", "pedestrian_count", "lane_detect_score"], "image_uri")


def audio_document_features(m: Column) -> tuple[Column, Column]:
    """Noise level and siren flag of one audio metadata document (clip or block format)."""
    audio = json_map(m["audio"])
    noise = F.coalesce(to_double(m["noise_level"]), to_double(audio["noise_level"]),
                       to_double(audio["noise_level_db"]), F.lit(0.0))
    events = F.coalesce(F.from_json(m["events_detected"], "array<string>"), F.array().cast("array<string>"))
    siren_event = F.exists(events, lambda e: F.coalesce(json_map(e)["class"] == F.lit("siren"), F.lit(False)))
    siren = siren_event | as_bool(audio["siren_detected"])
    return noise, siren


def audio_features(documents: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Audio features per vehicle and 10-second bucket from scanned metadata documents."""
    d = _bucketed_documents(documents, "audio", window_seconds)
    noise, siren = audio_document_features(F.col("_m"))
    d = d.select("vehicle_id", TIME, "_t", "path", noise.alias("noise_level"), siren.alias("siren_detected"))
    return _latest_per_bucket(d, ["noise_level", "siren_detected"], "audio_uri")


# Default rows for vehicles without readable media documents.
IMAGE_DEFAULTS = {"object_count": 5, "pedestrian_count": 2, "lane_detect_score": 0.85}
AUDIO_DEFAULTS = {"noise_level": 65.0, "siren_detected": False}


def fill_missing_entities(vehicles: DataFrame, image_rows: DataFrame, audio_rows: DataFrame, as_of) -> DataFrame:
    """One flagged default row per vehicle and media view it has no rows in.

    Vehicles are compared exactly; the missing sets come from ``left_anti`` joins
    against the distinct vehicles of each view, so nothing is collected.
    """
    v = vehicles.select("vehicle_id").distinct()
    stamp = floor_time(as_of, WINDOW_SECONDS)
    no_img = v.join(image_rows.select("vehicle_id").distinct(), "vehicle_id", "left_anti")
    no_aud = v.join(audio_rows.select("vehicle_id").distinct(), "vehicle_id", "left_anti")
    img = no_img.select(
        F.lit("image_features").alias("view"), "vehicle_id", stamp.alias(TIME),
        F.lit(IMAGE_DEFAULTS["object_count"]).cast("bigint").alias("object_count"),
        F.lit(IMAGE_DEFAULTS["pedestrian_count"]).cast("bigint").alias("pedestrian_count"),
        F.lit(IMAGE_DEFAULTS["lane_detect_score"]).cast("double").alias("lane_detect_score"),
        F.lit(None).cast("double").alias("noise_level"),
        F.lit(None).cast("boolean").alias("siren_detected"),
    )
    aud = no_aud.select(
        F.lit("audio_features").alias("view"), "vehicle_id", stamp.alias(TIME),
        F.lit(None).cast("bigint").alias("object_count"),
        F.lit(None).cast("bigint").alias("pedestrian_count"),
        F.lit(None).cast("double").alias("lane_detect_score"),
        F.lit(AUDIO_DEFAULTS["noise_level"]).cast("double").alias("noise_level"),
        F.lit(AUDIO_DEFAULTS["siren_detected"]).alias("siren_detected"),
    )
    return img.unionByName(aud).withColumn("is_default", F.lit(True))
