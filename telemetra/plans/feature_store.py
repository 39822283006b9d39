"""Feature-store jobs: build, history, training set, online snapshot, scoring, diagnostics."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.risk import risk_inputs, risk_level, risk_score
from telemetra.functions.timefmt import add_seconds, utc_instant
from telemetra.operators import online as O
from telemetra.operators.asof import ViewInput, point_in_time_join
from telemetra.operators.features import (
    ALL_FEATURES, AUDIO_VIEW, FEATURE_TYPES, IMAGE_VIEW, SENSOR_VIEW, VIEWS, audio_features, feature_catalog,
    fill_missing_entities, image_features, sensor_features,
)
from telemetra.operators.points import merge_points
from telemetra.operators.spine import downsample_spine, drop_unusable_rows, entity_spine, resolve_history_window
from telemetra.plans.vehicle_data import DEFAULT_AS_OF, sensor_points, vehicle_records
from telemetra.session import ensure_checkpoint_dir, source_tag, work_dir
from telemetra.sources.events import decode_events, sensor_readings_with_order
from telemetra.sources.media import media_object_counts, resolve_metadata, scan_media_documents
from telemetra.sources.store import VersionedSnapshot, damaged_files, merge_partitions
from telemetra.sources.tables import read_table

log = logging.getLogger(__name__)

DEFAULT_END = DEFAULT_AS_OF
DEFAULT_LOOKBACK_HOURS = 168
LABEL_SOURCE = "synthetic_rule_v1"
HISTORY_COLUMNS = ["vehicle_id", "event_timestamp", *ALL_FEATURES]


def _ts(value: str):
    return F.lit(value).cast("timestamp")


def media_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return scan_media_documents(read_table(spark, source_dir, "media_objects"))


def image_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return image_features(media_documents(spark, source_dir))


def audio_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return audio_features(media_documents(spark, source_dir))


def scan_media_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return media_documents(spark, source_dir).drop("modificationTime")


def resolve_metadata_job(spark: SparkSession, source_dir: str) -> DataFrame:
    objects = read_table(spark, source_dir, "media_objects")
    return resolve_metadata(objects, scan_media_documents(objects))


def media_object_counts_job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Raw-data status: sensor field values in the last hour, image and audio objects."""
    from telemetra.operators.points import field_values_in_range

    end = _ts(as_of)
    sensor = field_values_in_range(sensor_points(spark, source_dir), add_seconds(end, -3600.0), end)
    objects = media_object_counts(read_table(spark, source_dir, "media_objects"))
    counts = objects.unpivot([], ["image_objects", "audio_objects"], "metric", "value")
    return sensor.select(F.lit("sensor_field_values").alias("metric"), "value").unionByName(
        counts.select("metric", F.col("value").cast("bigint").alias("value"))
    )


def fill_missing_entities_job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    docs = media_documents(spark, source_dir)
    return fill_missing_entities(sensor_points(spark, source_dir), image_features(docs), audio_features(docs), _ts(as_of))


def feature_views(spark: SparkSession, source_dir: str, end: str = DEFAULT_END,
                  lookback_hours: int = DEFAULT_LOOKBACK_HOURS, materialized: bool = True) -> dict[str, DataFrame]:
    """The three view tables a build over ``[end - lookback, end]`` produces.

    Sensor windows come from points with ``end - lookback <= ts < end``; media rows
    are kept when ``end - lookback <= event_timestamp <= end``. With ``materialized``
    each view is computed once and checkpointed, as the stored tables would be.
    """
    views = views_of(vehicle_records(spark, source_dir), read_table(spark, source_dir, "media_objects"), end, lookback_hours)
    return {name: materialize(df) for name, df in views.items()} if materialized else views


def views_of(records: DataFrame, objects: DataFrame, end: str, lookback_hours: int) -> dict[str, DataFrame]:
    """The views of :func:`feature_views` from event records and media objects."""
    return views_from(sensor_readings_with_order(records), scan_media_documents(objects), end, lookback_hours)


def views_from(readings: DataFrame, docs: DataFrame, end: str, lookback_hours: int) -> dict[str, DataFrame]:
    """The same from decoded sensor readings (with their record order) and media documents."""
    return views_of_points(merge_points(readings.where(in_sensor_window(end, lookback_hours))), docs, end, lookback_hours)


def in_sensor_window(end: str, lookback_hours: int) -> Column:
    """Whether the time ``ts`` of a sensor point lies in the window of a build."""
    return (F.col("ts") >= add_seconds(_ts(end), -lookback_hours * 3600.0)) & (F.col("ts") < _ts(end))


def in_media_window(time: Column, end: str, lookback_hours: int) -> Column:
    """Whether the floored time of a media document lies in the window of a build."""
    return (time >= add_seconds(_ts(end), -lookback_hours * 3600.0)) & (time <= _ts(end))


def views_of_points(points: DataFrame, docs: DataFrame, end: str, lookback_hours: int) -> dict[str, DataFrame]:
    """The same from merged sensor points and media documents."""
    sensor = sensor_features(points.where(in_sensor_window(end, lookback_hours))).select(
        "vehicle_id", "event_timestamp", *SENSOR_VIEW.feature_names)
    in_window = in_media_window(F.col("event_timestamp"), end, lookback_hours)
    image = image_features(docs).where(in_window)
    audio = audio_features(docs).where(in_window)
    return {SENSOR_VIEW.name: sensor, IMAGE_VIEW.name: image, AUDIO_VIEW.name: audio}


def materialize(df: DataFrame) -> DataFrame:
    """Compute a frame once and cut its lineage (reliable checkpoint in the shared folder).

    Feature views are small next to their raw inputs (one row per entity and
    10-second window) and are read several times by spine, join and diagnostics.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def build_features(spark: SparkSession, views: dict[str, DataFrame], store_root: str) -> DataFrame:
    """Store each view partitioned by event date and report rows written per view and vehicle.

    Rows with a null time are dropped; a view with no rows writes nothing. A
    rebuild replaces rows with the same ``(vehicle_id, event_timestamp)``.
    """
    reports = []
    for spec in (v for v in VIEWS if v.name in views):
        rows = materialize(views[spec.name].where(F.col("event_timestamp").isNotNull()).withColumn(
            "event_date", F.to_date("event_timestamp")
        ))
        if rows.isEmpty():
            continue
        written = merge_partitions(spark, rows, f"{store_root}/{spec.name}", ["vehicle_id", "event_timestamp"],
                                   "event_date", materialized=True)
        reports.append(
            written.groupBy("vehicle_id").agg(
                F.count(F.lit(1)).alias("rows_written"),
                F.min("event_timestamp").alias("first_ts"),
                F.max("event_timestamp").alias("last_ts"),
            ).select(F.lit(spec.name).alias("view"), "vehicle_id", "rows_written", "first_ts", "last_ts")
        )
    if not reports:
        return spark.createDataFrame([], "view string, vehicle_id string, rows_written bigint, first_ts timestamp, last_ts timestamp")
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def feature_store_root(spark: SparkSession, source_dir: str) -> str:
    return work_dir(spark, "feature_store", source_tag(source_dir))


def build_features_job(spark: SparkSession, source_dir: str, end: str = DEFAULT_END,
                       lookback_hours: int = DEFAULT_LOOKBACK_HOURS) -> DataFrame:
    views = feature_views(spark, source_dir, end, lookback_hours, materialized=False)
    return build_features(spark, views, feature_store_root(spark, source_dir))


def read_feature_tables(spark: SparkSession, store_root: str) -> dict[str, DataFrame]:
    """Read the stored views back (``event_date`` partitions prune on time filters)."""
    return {v.name: scan_feature_table(spark, store_root, v) for v in VIEWS}


def scan_feature_table(spark: SparkSession, store_root: str, view, vehicle_ids: list[str] | None = None,
                       start: str | None = None, end: str | None = None, skip_damaged: bool = False) -> DataFrame:
    """Read one stored view with its declared schema.

    A damaged file is an error. With ``skip_damaged`` the others are read, and a warning names each skipped file with the
    rows that it held; :func:`telemetra.plans.feature_repair.repair_features` restores them.

    Entity and closed time-range filters are pushed into the scan; the time
    bounds also prune ``event_date`` partitions.
    """
    from pyspark.sql.types import StructType

    from telemetra.sources.store import table_exists

    schema = StructType.fromDDL(view.ddl() + ", event_date date")
    path = f"{store_root}/{view.name}"
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema).drop("event_date")
    df = spark.read.schema(schema).option("ignoreCorruptFiles", skip_damaged).parquet(path)
    if skip_damaged:
        for lost in damaged_files(spark, path).collect():
            log.warning("skipped %s/%s, which held %d rows", path, lost["file"], lost["rows"])
    if vehicle_ids is not None:
        df = df.where(F.col("vehicle_id").isin(vehicle_ids))
    if start is not None:
        df = df.where((F.col("event_date") >= F.to_date(_ts(start))) & (F.col("event_timestamp") >= _ts(start)))
    if end is not None:
        df = df.where((F.col("event_date") <= F.to_date(_ts(end))) & (F.col("event_timestamp") <= _ts(end)))
    return df.drop("event_date")


def select_features(df: DataFrame, refs: list[str]) -> DataFrame:
    """Keep the requested features in request order.

    References are ``view:feature`` or bare feature names; unknown views are
    ignored and features absent from ``df`` are added as typed NULL columns.
    """
    known = {v.name: set(v.feature_names) for v in VIEWS}
    names: list[str] = []
    for ref in refs:
        view, _, feat = ref.rpartition(":")
        if view and view not in known:
            continue
        if feat in FEATURE_TYPES and feat not in names:
            names.append(feat)
    cols = [F.col(n) if n in df.columns else F.lit(None).cast(FEATURE_TYPES[n]).alias(n) for n in names]
    return df.select("vehicle_id", "event_timestamp", *cols)


def historical_features(views: dict[str, DataFrame], start: str | None = None, end: str = DEFAULT_END,
                        interval_minutes: int = 60, drop_all_null_rows: bool = True,
                        threshold: int = 5000, bucket_seconds: int = 6 * 3600) -> DataFrame:
    """Point-in-time history of all views for all vehicles.

    Spine: distinct view times within ``[start, end]`` (default start: 24 h before
    end), thinned by :func:`downsample_spine`; each spine row gets the newest row
    of every view within the view's TTL. ``views`` may hold some views only: then the
    spine comes from those alone, and the features of the others are null.
    ``bucket_seconds`` is the time slice the as-of join partitions each entity by
    (smaller for entities with many rows).
    """
    chosen = [v for v in VIEWS if v.name in views]
    if not chosen:
        raise ValueError("no known feature view was chosen")
    stop = _ts(end)
    begin = _ts(start) if start else add_seconds(stop, -24 * 3600.0)
    if start is not None and utc_instant(start) > utc_instant(end):
        raise ValueError("start must not be after end")
    spine = materialize(
        downsample_spine(entity_spine([views[v.name] for v in chosen], begin, stop), threshold, interval_minutes)
    )
    joined = point_in_time_join(
        spine,
        [ViewInput(v.name, views[v.name], tuple(v.feature_names), v.ttl_hours * 3600.0) for v in chosen],
        bucket_seconds=bucket_seconds,
    )
    joined = joined.withColumns({f: F.lit(None).cast(FEATURE_TYPES[f]) for f in ALL_FEATURES if f not in joined.columns})
    return drop_unusable_rows(joined, ALL_FEATURES, stop, drop_all_null_rows).select(*HISTORY_COLUMNS)


def historical_features_job(spark: SparkSession, source_dir: str, end: str = DEFAULT_END, start: str | None = None,
                            interval_minutes: int = 60, drop_all_null_rows: bool = True,
                            vehicle_ids: list[str] | None = None, feature_views: list[str] | None = None) -> DataFrame:
    """History of all vehicles and views, or of ``vehicle_ids`` and ``feature_views`` only; unknown views are ignored.

    Only the chosen views are built.
    """
    views = views_of(vehicle_records(spark, source_dir), read_table(spark, source_dir, "media_objects"), end, DEFAULT_LOOKBACK_HOURS)
    if feature_views is not None:
        views = {name: rows for name, rows in views.items() if name in feature_views}
    if vehicle_ids is not None:
        views = {name: rows.where(F.col("vehicle_id").isin(vehicle_ids)) for name, rows in views.items()}
    return historical_features({name: materialize(rows) for name, rows in views.items()}, start, end, interval_minutes, drop_all_null_rows)


def entity_spine_job(spark: SparkSession, source_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    views = feature_views(spark, source_dir)
    return entity_spine([views[v.name] for v in VIEWS], _ts(start) if start else None, _ts(end) if end else None)


def downsample_spine_job(spark: SparkSession, source_dir: str, threshold: int = 5000, interval_minutes: int = 60) -> DataFrame:
    return downsample_spine(entity_spine_job(spark, source_dir), threshold, interval_minutes)


def resolve_history_window_job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return resolve_history_window(entity_spine_job(spark, source_dir), _ts(as_of))


def point_in_time_join_job(spark: SparkSession, source_dir: str, ttl_hours: int = 168) -> DataFrame:
    """Image-feature times joined as-of to sensor features (all rows of both views)."""
    docs = media_documents(spark, source_dir)
    spine = materialize(image_features(docs).select("vehicle_id", "event_timestamp"))
    sensor = materialize(sensor_features(sensor_points(spark, source_dir)).drop("corrected"))
    out = point_in_time_join(spine, [ViewInput("sensor", sensor, tuple(SENSOR_VIEW.feature_names), ttl_hours * 3600.0)])
    return out.select("vehicle_id", "event_timestamp", F.col("sensor_matched_ts").alias("matched_ts"),
                      *SENSOR_VIEW.feature_names)


def label_rows(history: DataFrame) -> DataFrame:
    """Attach the rule-based risk label; a null feature takes its rule's null value."""
    score = risk_score(risk_inputs(history))
    return history.withColumn("risk_score", score).withColumn("risk_level", risk_level(F.col("risk_score"))).withColumn(
        "label_source", F.lit(LABEL_SOURCE)
    )


def export_dataset(df: DataFrame, output_path: str) -> None:
    """CSV with a header when the path ends in ``.csv`` (any case), else Parquet."""
    if output_path.lower().endswith(".csv"):
        df.write.mode("overwrite").option("header", True).csv(output_path)
    else:
        df.write.mode("overwrite").parquet(output_path)


def training_dataset(history: DataFrame, output_path: str | None = None) -> DataFrame:
    """Labelled history; an empty result is an error.

    With ``output_path`` the dataset is exported (CSV or Parquet by suffix) and its
    label distribution is written beside it as ``{output_path}.labels``.
    """
    labelled = materialize(label_rows(history))
    if labelled.isEmpty():
        raise ValueError("training dataset is empty")
    if output_path:
        export_dataset(labelled, output_path)
        label_distribution(labelled).write.mode("overwrite").parquet(output_path.rstrip("/") + ".labels")
    return labelled


def training_dataset_job(spark: SparkSession, source_dir: str, output_path: str | None = None, **history_options) -> DataFrame:
    """Labelled history; ``history_options`` are the parameters of :func:`historical_features_job`."""
    history = historical_features_job(spark, source_dir, **history_options)
    if output_path is None:
        output_path = work_dir(spark, "exports", source_tag(source_dir), "training_dataset.parquet")
    training_dataset(history, output_path)
    return spark.read.parquet(output_path) if not output_path.lower().endswith(".csv") else label_rows(history)


def label_distribution(dataset: DataFrame) -> DataFrame:
    """Rows per risk level (NULL its own group) with the dataset total on every row."""
    from pyspark.sql import Window

    per = dataset.groupBy("risk_level").agg(F.count(F.lit(1)).alias("rows"))
    return per.select("risk_level", "rows", F.sum("rows").over(Window.partitionBy()).alias("total"))


def label_distribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return label_distribution(label_rows(historical_features_job(spark, source_dir)))


def view_coverage(history: DataFrame) -> DataFrame:
    """Retrieval diagnostics: rows with values per view, non-null counts per row, time extent."""
    def any_of(names):
        c = F.lit(False)
        for n in names:
            c = c | F.col(n).isNotNull()
        return c

    non_null = sum(F.col(f).isNotNull().cast("int") for f in ALL_FEATURES)
    return history.withColumn("_nn", non_null).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(any_of(SENSOR_VIEW.feature_names)).alias("sensor_rows"),
        F.count_if(any_of(IMAGE_VIEW.feature_names)).alias("image_rows"),
        F.count_if(any_of(AUDIO_VIEW.feature_names)).alias("audio_rows"),
        F.min("_nn").cast("int").alias("min_non_null"),
        F.median("_nn").cast("int").alias("median_non_null"),
        F.max("_nn").cast("int").alias("max_non_null"),
        F.min("event_timestamp").alias("first_ts"),
        F.max("event_timestamp").alias("last_ts"),
    )


def view_coverage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return view_coverage(historical_features_job(spark, source_dir, drop_all_null_rows=False))


def feature_series(history: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Long-form drill-down: one row per row and feature with a value (booleans as 1.0/0.0)."""
    names = list(features or ALL_FEATURES)
    wide = history.select("vehicle_id", "event_timestamp", *[F.col(f).cast("double").alias(f) for f in names])
    return wide.unpivot(["vehicle_id", "event_timestamp"], names, "feature", "value").where(F.col("value").isNotNull())


def feature_series_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return feature_series(historical_features_job(spark, source_dir))


def online_store_root(spark: SparkSession, source_dir: str) -> str:
    return work_dir(spark, "online_store", source_tag(source_dir))


def materialize_online_job(spark: SparkSession, source_dir: str, end_date: str = DEFAULT_END,
                           full_refresh: bool = False) -> DataFrame:
    views = feature_views(spark, source_dir, end_date, DEFAULT_LOOKBACK_HOURS)
    return O.materialize_online(spark, views, online_store_root(spark, source_dir), end_date, full_refresh=full_refresh)


def predict_risk_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return O.predict_risk(materialize_online_job(spark, source_dir))


def feature_freshness_job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, lookback_hours: int = 24) -> DataFrame:
    views = feature_views(spark, source_dir, as_of, DEFAULT_LOOKBACK_HOURS)
    return O.feature_freshness(views, O.snapshot_at(views, as_of), as_of, lookback_hours)


def lookup_online_job(spark: SparkSession, source_dir: str, vehicle_ids: list[str] | None = None, end_date: str = DEFAULT_END) -> DataFrame:
    """The online features of ``vehicle_ids``; by default of the vehicles seen in the last day before ``end_date``.

    Vehicles that the snapshot lacks get the serving defaults. Only their buckets of the snapshot are read.
    """
    materialize_online_job(spark, source_dir, end_date)
    if vehicle_ids is None:
        seen = decode_events(vehicle_records(spark, source_dir))
        keys = seen.where(F.col("event_ts").between(add_seconds(_ts(end_date), -86400.0), _ts(end_date))).select("vehicle_id").distinct()
    else:
        keys = spark.createDataFrame([(v,) for v in vehicle_ids], "vehicle_id string")
    store, keys = VersionedSnapshot(spark, online_store_root(spark, source_dir)), materialize(keys)
    rows = O.snapshot_rows_of(keys, store, store.current_state()["version"])
    return O.lookup_online(keys, rows, with_defaults=True)


FEATURE_CATALOGUE_SQL = """
SELECT name, replace(source_path, '{data_path}', 's3a://feature-store') AS source, ttl_hours,
       coalesce(online, true) AS online,
       coalesce(list_transform(list_filter(fields, lambda f: coalesce(f.online, true) AND f.name IS NOT NULL), lambda f: f.name), []) AS features
FROM feature_view_specs
QUALIFY row_number() OVER (PARTITION BY name ORDER BY applied_at DESC, spec_id DESC) = 1
"""


def feature_catalog_job(spark: SparkSession, source_dir: str, data_path: str = "s3a://feature-store") -> DataFrame:
    """Catalogue of the registered feature views."""
    return feature_catalog(read_table(spark, source_dir, "feature_view_specs"), data_path)
