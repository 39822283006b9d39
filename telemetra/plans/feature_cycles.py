"""Jobs on the stored feature tables: the daily refresh, training rows for observed events, and drift."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.timefmt import add_seconds, utc_instant
from telemetra.operators.asof import ViewInput, point_in_time_join
from telemetra.operators.drift import distribution_drift
from telemetra.operators.features import ALL_FEATURES, FEATURE_TYPES, VIEWS, FeatureView
from telemetra.operators.online import materialize_online
from telemetra.plans import feature_store as FS
from telemetra.plans.vehicle_data import vehicle_records
from telemetra.session import source_tag, work_dir
from telemetra.sources.events import KNOWN_SCENARIOS, decode_events, sensor_readings_with_order
from telemetra.sources.media import scan_media_documents
from telemetra.sources.store import VersionedSnapshot
from telemetra.sources.tables import read_table, stream_table
from telemetra.streaming.online import score_stream

KEYS = ["vehicle_id", "event_timestamp"]


def new_store(spark: SparkSession, source_dir: str, name: str) -> str:
    """A folder for feature tables that no other run uses."""
    return work_dir(spark, name, source_tag(source_dir), uuid.uuid4().hex)


def _differs(feature: str, kind: str):
    """Whether a stored and a new value differ; doubles by more than rounding."""
    old, new = F.col(f"old.{feature}"), F.col(f"new.{feature}")
    if kind != "double":
        return ~old.eqNullSafe(new)
    apart = F.abs(old - new) > F.lit(1e-9) * F.greatest(F.abs(old), F.abs(new))
    return F.coalesce(apart, old.isNull() != new.isNull())


def count_changes(new: DataFrame, stored: DataFrame, view: FeatureView) -> tuple[int, int]:
    """How many rows of ``new`` the stored table lacks, and how many replace one with other feature values."""
    old = stored.select(*KEYS, F.struct(*view.feature_names).alias("old"))
    both = new.select(*KEYS, F.struct(*view.feature_names).alias("new")).join(old, KEYS, "left")
    changed = F.lit(False)
    for feature, kind in view.features:
        changed = changed | _differs(feature, kind)
    found = both.agg(F.count_if(F.col("old").isNull()), F.count_if(F.col("old").isNotNull() & changed)).first()
    return found[0], found[1]


def refresh_features(spark: SparkSession, readings: DataFrame, docs: DataFrame, root: str, run_at: str,
                     lookback_hours: int = FS.DEFAULT_LOOKBACK_HOURS) -> list[tuple]:
    """One daily cycle at ``run_at`` over the decoded readings and media documents that had arrived by then.

    The feature tables below ``root`` are rebuilt for the lookback window, then rows newer than the stored mark
    go to the online snapshot. The mark moves only when all of that succeeded, so a failed run can be repeated.
    Returns ``(run_at, view, rows added, rows changed, rows stored, vehicles online)`` per view.
    """
    now = F.lit(run_at).cast("timestamp")
    views = FS.views_from(readings.where(F.col("ord.t") < now), docs.where(F.col("modificationTime") < now), run_at, lookback_hours)
    views = {name: FS.materialize(rows) for name, rows in views.items()}
    tables, online = f"{root}/tables", f"{root}/online"
    oldest = (utc_instant(run_at) - dt.timedelta(hours=lookback_hours, seconds=10)).isoformat()
    changes = {v.name: count_changes(views[v.name], FS.scan_feature_table(spark, tables, v, start=oldest), v) for v in VIEWS}
    FS.build_features(spark, views, tables)
    state = VersionedSnapshot(spark, online).current_state()
    unseen = {v.name: FS.scan_feature_table(spark, tables, v, start=state and state["mark"], end=run_at) for v in VIEWS}
    snapshot = materialize_online(spark, unseen, online, run_at)
    vehicles = {r["view"]: r["count"] for r in snapshot.groupBy("view").count().collect()}
    return [(utc_instant(run_at), v.name, *changes[v.name], FS.scan_feature_table(spark, tables, v).count(),
             vehicles.get(v.name, 0)) for v in VIEWS]


def daily_feature_refresh_job(spark: SparkSession, source_dir: str, first: str = "2026-03-31T00:00:00Z",
                              last: str = "2026-04-06T00:00:00Z", store_root: str | None = None) -> DataFrame:
    """The daily cycle at each midnight from ``first`` to ``last``, as data arrives.

    The runs share one store; ``store_root`` names an existing one to go on with. Records and documents are decoded once for
    all runs.
    """
    root = store_root or new_store(spark, source_dir, "feature_refresh")
    readings = FS.materialize(sensor_readings_with_order(vehicle_records(spark, source_dir)))
    docs = FS.materialize(scan_media_documents(read_table(spark, source_dir, "media_objects")))
    report, day = [], utc_instant(first)
    while day <= utc_instant(last):
        report += refresh_features(spark, readings, docs, root, day.isoformat())
        day += dt.timedelta(days=1)
    return spark.createDataFrame(report, "run_at timestamp, view string, rows_added bigint, rows_changed bigint, "
                                         "rows_total bigint, online_vehicles bigint")


def serving_skew(tables: dict[str, DataFrame], snapshot: DataFrame) -> DataFrame:
    """Each view's newest stored row per vehicle next to its online row: both times and the features that differ."""
    report = None
    for view in VIEWS:
        features = F.struct(*view.feature_names)
        stored = tables[view.name].groupBy("vehicle_id").agg(F.max_by(F.struct("event_timestamp", features.alias("f")), "event_timestamp").alias("s"))
        online = snapshot.where(F.col("view") == view.name).select("vehicle_id", F.col("event_timestamp").alias("online_ts"), features.alias("old"))
        both = stored.select("vehicle_id", F.col("s.event_timestamp").alias("stored_ts"), F.col("s.f").alias("new")).join(online, "vehicle_id", "left")
        names = F.array(*(F.when(F.col("online_ts").isNull() | _differs(f, kind), F.lit(f)) for f, kind in view.features))
        part = both.select(F.lit(view.name).alias("view"), "vehicle_id", "stored_ts", "online_ts", F.array_compact(names).alias("differing"))
        report = part if report is None else report.unionByName(part)
    in_sync = F.coalesce(F.col("online_ts") == F.col("stored_ts"), F.lit(False)) & (F.size("differing") == 0)
    return report.withColumn("in_sync", in_sync)


def serving_skew_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles whose online features differ from their newest stored ones after a week of daily cycles.

    Rows that arrive after the mark has passed their time are stored but never loaded online; a full refresh would cure that.
    """
    root = new_store(spark, source_dir, "feature_refresh")
    daily_feature_refresh_job(spark, source_dir, store_root=root)
    store = VersionedSnapshot(spark, f"{root}/online")
    return serving_skew(FS.read_feature_tables(spark, f"{root}/tables"), store.read(store.current_state()["version"]))


def live_risk_scores_job(spark: SparkSession, source_dir: str, first: str = "2026-03-31T00:00:00Z") -> DataFrame:
    """A risk score for every event that arrives from ``first`` on, from the features online at that moment."""
    root = new_store(spark, source_dir, "feature_refresh")
    daily_feature_refresh_job(spark, source_dir, first, store_root=root)
    records = stream_table(spark, source_dir, "vehicle_events").where(F.col("timestamp") >= F.lit(first).cast("timestamp"))
    return score_stream(spark, records, f"{root}/online", f"{root}/scores", f"{root}/scores-progress")


def event_training_set(events: DataFrame, views: dict[str, DataFrame]) -> DataFrame:
    """Each observed ``(vehicle_id, event_timestamp, label)`` with the features known at its time.

    ``views`` holds the rows of the chosen views; the features of other views are null. Events without any
    feature are dropped.
    """
    chosen = [v for v in VIEWS if v.name in views]
    known = point_in_time_join(FS.materialize(events), [
        ViewInput(v.name, views[v.name], tuple(v.feature_names), v.ttl_hours * 3600.0) for v in chosen]) if chosen else events
    features = [(F.col(f) if f in known.columns else F.lit(None)).cast(FEATURE_TYPES[f]).alias(f) for f in ALL_FEATURES]
    return known.select(*KEYS, *features, "label").dropna("all", subset=ALL_FEATURES)


def event_training_set_job(spark: SparkSession, source_dir: str, end: str = FS.DEFAULT_END, start: str | None = None,
                           vehicle_ids: list[str] | None = None, feature_views: list[str] | None = None) -> DataFrame:
    """Training rows for the driving scenarios seen from ``start`` (default: 168 hours before ``end``) to ``end``.

    ``vehicle_ids`` and ``feature_views`` choose vehicles and views; unknown views are ignored. An empty result
    is an error.
    """
    if start is not None and utc_instant(start) > utc_instant(end):
        raise ValueError("start must not be after end")
    stop = F.lit(end).cast("timestamp")
    begin = F.lit(start).cast("timestamp") if start else add_seconds(stop, -FS.DEFAULT_LOOKBACK_HOURS * 3600.0)
    events = decode_events(vehicle_records(spark, source_dir)).where(
        F.col("event_ts").between(begin, stop) & F.col("scenario").isin(*KNOWN_SCENARIOS))
    if vehicle_ids is not None:
        events = events.where(F.col("vehicle_id").isin(vehicle_ids))
    events = events.select("vehicle_id", F.col("event_ts").alias("event_timestamp"), F.col("scenario").alias("label")).distinct()

    root = new_store(spark, source_dir, "training_features")
    FS.build_features(spark, FS.feature_views(spark, source_dir, end, materialized=False), root)
    views = {v.name: FS.scan_feature_table(spark, root, v, vehicle_ids) for v in VIEWS
             if feature_views is None or v.name in feature_views}
    rows = FS.materialize(event_training_set(events, views))
    if rows.isEmpty():
        raise ValueError("no event has a known feature")
    return rows


def feature_drift_job(spark: SparkSession, source_dir: str, as_of: str = FS.DEFAULT_END) -> DataFrame:
    """How far each feature's distribution over the last day is from that of the six days before."""
    root = new_store(spark, source_dir, "drift_features")
    FS.build_features(spark, FS.feature_views(spark, source_dir, materialized=False), root)
    stop = F.lit(as_of).cast("timestamp")
    current = F.col("event_timestamp") >= add_seconds(stop, -24 * 3600.0)
    values = None
    for view in VIEWS:
        rows = FS.scan_feature_table(spark, root, view).where(
            (F.col("event_timestamp") >= add_seconds(stop, -168 * 3600.0)) & (F.col("event_timestamp") < stop))
        long = rows.select(F.lit(view.name).alias("view"), current.alias("current"),
                           *(F.col(f).cast("double").alias(f) for f in view.feature_names)
                           ).unpivot(["view", "current"], view.feature_names, "feature", "value")
        values = long if values is None else values.unionByName(long)
    drift = distribution_drift(values, ["view", "feature"])
    every = spark.createDataFrame([(v.name, f) for v in VIEWS for f in v.feature_names], "view string, feature string")
    return every.join(drift, ["view", "feature"], "left").fillna(0, ["current_values", "baseline_values"])
