"""The online store: latest feature row per entity and view, loaded incrementally.

The snapshot is a plain table ``(view, vehicle_id, event_timestamp, features...)``
with one row per view and entity. A run merges the rows that arrived since the
stored high-water mark into the current snapshot with one grouped ``max_by``
(newest time wins, a newer run wins ties), writes it as a new version and only
then advances the mark. The rows of a version lie in folders by a hash of the vehicle, so a lookup opens
only those of the vehicles that it asks for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.timefmt import utc_instant
from telemetra.functions.risk import SERVING_DEFAULTS, risk_level, risk_score
from telemetra.operators.features import ALL_FEATURES, FEATURE_TYPES, VIEWS
from telemetra.sources.store import VersionedSnapshot

SNAPSHOT_COLUMNS = ["view", "vehicle_id", "event_timestamp", *ALL_FEATURES]
BUCKETS = 16


def bucket_of(vehicle_id: str = "vehicle_id") -> Column:
    """The folder of a vehicle's snapshot rows."""
    return F.pmod(F.xxhash64(vehicle_id), F.lit(BUCKETS)).cast("int")


def commit_snapshot(store: VersionedSnapshot, snapshot: DataFrame, state: dict) -> int:
    """Store ``snapshot`` as the next version, in buckets of vehicles."""
    return store.commit(snapshot.withColumn("bucket", bucket_of()).hint("rebalance", "bucket"), state, ("bucket",))


def snapshot_rows_of(keys: DataFrame, store: VersionedSnapshot, version: int) -> DataFrame:
    """The snapshot rows in the buckets of the vehicles in ``keys``; the other folders are not opened."""
    wanted = [r[0] for r in keys.select(bucket_of()).distinct().collect()]
    return store.read(version).where(F.col("bucket").isin(wanted)).select(*SNAPSHOT_COLUMNS)


def wide_view_rows(views: dict[str, DataFrame]) -> DataFrame:
    """Union the views into the snapshot shape; other views' features are NULL."""
    out = None
    for spec in VIEWS:
        df = views[spec.name]
        cols = [F.lit(spec.name).alias("view"), F.col("vehicle_id"), F.col("event_timestamp")]
        for f in ALL_FEATURES:
            cols.append((F.col(f) if f in spec.feature_names else F.lit(None)).cast(FEATURE_TYPES[f]).alias(f))
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def latest_per_entity(rows: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """Newest row per key by ``order_cols`` (a ``max_by`` over a struct, combined map-side)."""
    payload = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(
        F.max_by(F.struct(*payload), F.struct(*order_cols)).alias("_r")
    ).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in payload])


def materialize_online(spark: SparkSession, views: dict[str, DataFrame], store_root: str, end_date: str,
                       full_refresh: bool = False, overlap_seconds: int = 0) -> DataFrame:
    """Load rows with ``mark < event_timestamp <= end_date`` into the snapshot.

    ``overlap_seconds`` re-reads a margin before the mark to pick up late rows;
    ``full_refresh`` ignores the stored state and rebuilds from all rows. For an end before
    the stored mark, the snapshot of that time is computed and returned, and the store stays as it is.
    """
    store = VersionedSnapshot(spark, store_root)
    state = None if full_refresh else store.current_state()
    if state and utc_instant(end_date) < utc_instant(state["mark"]):
        return snapshot_at(views, end_date)
    run = (state["version"] + 1) if state else 1
    end = F.lit(end_date).cast("timestamp")
    rows = wide_view_rows(views).where(F.col("event_timestamp").isNotNull() & (F.col("event_timestamp") <= end))
    if state:
        since = F.timestamp_micros(F.unix_micros(F.lit(state["mark"]).cast("timestamp")) - F.lit(overlap_seconds * 1_000_000))
        rows = rows.where(F.col("event_timestamp") > since)
    rows = rows.withColumn("_run", F.lit(run))
    if state:
        rows = store.read(state["version"]).select(*SNAPSHOT_COLUMNS, "_run").unionByName(rows)
    merged = latest_per_entity(rows, ["view", "vehicle_id"], ["event_timestamp", "_run"])
    version = commit_snapshot(store, merged, {"mark": end_date, "end_date": end_date})
    return store.read(version).select(*SNAPSHOT_COLUMNS)


def snapshot_at(views: dict[str, DataFrame], end_date: str) -> DataFrame:
    """The newest row per view and vehicle up to ``end_date``, without any store."""
    known = wide_view_rows(views).where(F.col("event_timestamp") <= F.lit(end_date).cast("timestamp"))
    return latest_per_entity(known, ["view", "vehicle_id"], ["event_timestamp"]).select(*SNAPSHOT_COLUMNS)


def online_features(snapshot: DataFrame, keys: tuple[str, ...] = ("vehicle_id",)) -> DataFrame:
    """One row per entity with each feature from its own view's snapshot row."""
    owner = {f: v.name for v in VIEWS for f in v.feature_names}
    return snapshot.groupBy(*keys).agg(
        *[F.first(F.when(F.col("view") == owner[f], F.col(f)), ignorenulls=True).alias(f) for f in ALL_FEATURES]
    )


def lookup_online(keys: DataFrame, snapshot: DataFrame, features: list[str] | None = None,
                  with_defaults: bool = False) -> DataFrame:
    """Latest online values for a table of entity keys (left join; unknown keys get NULLs).

    With ``with_defaults`` the five scoring inputs fall back to their serving defaults.
    """
    names = list(features or ALL_FEATURES)
    out = keys.select("vehicle_id").distinct().join(online_features(snapshot).select("vehicle_id", *names),
                                                    "vehicle_id", "left")
    if with_defaults:
        out = out.select("vehicle_id", *[
            F.coalesce(F.col(f), F.lit(SERVING_DEFAULTS[f]).cast(FEATURE_TYPES[f])).alias(f) if f in SERVING_DEFAULTS
            else F.col(f) for f in names])
    return out


def predict_risk(snapshot: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Score entities from online values overlaid on the serving defaults.

    ``keys`` (optional) lists the entities to score; keys absent from the
    snapshot get all defaults. The score is rounded half-up to 4 places, the level
    comes from the unrounded score.
    """
    online = online_features(snapshot)
    if keys is not None:
        online = keys.select("vehicle_id").distinct().join(online, "vehicle_id", "left")
    return with_risk(online.select("vehicle_id", *(v.alias(f) for f, v in serving_inputs().items())))


def serving_inputs() -> dict[str, Column]:
    """The five scoring inputs: a vehicle's online value, else its serving default."""
    return {f: F.coalesce(F.col(f), F.lit(d).cast(FEATURE_TYPES[f])) for f, d in SERVING_DEFAULTS.items()}


def with_risk(online: DataFrame) -> DataFrame:
    """``online`` with ``risk_score``, rounded half-up to 4 places, and ``risk_level``, from the unrounded score."""
    scored = online.withColumn("_score", risk_score(serving_inputs()))
    return scored.select(*online.columns, F.round("_score", 4).alias("risk_score"), risk_level(F.col("_score")).alias("risk_level"))


def feature_freshness(views: dict[str, DataFrame], snapshot: DataFrame, as_of: str, lookback_hours: int = 24) -> DataFrame:
    """Per entity: newest feature time in the lookback, its age in whole seconds, online availability."""
    end = F.lit(as_of).cast("timestamp")
    start = F.timestamp_micros(F.unix_micros(end) - F.lit(lookback_hours * 3600 * 1_000_000))
    times = None
    for spec in VIEWS:
        part = views[spec.name].select("vehicle_id", "event_timestamp")
        times = part if times is None else times.unionByName(part)
    in_range = F.when((F.col("event_timestamp") >= start) & (F.col("event_timestamp") <= end), F.col("event_timestamp"))
    latest = times.groupBy("vehicle_id").agg(F.max(in_range).alias("latest_ts"))
    any_value = F.lit(False)
    for f in ALL_FEATURES:
        any_value = any_value | F.col(f).isNotNull()
    online = snapshot.where(any_value).select("vehicle_id").distinct().withColumn("_online", F.lit(True))
    age = F.floor((F.unix_micros(end) - F.unix_micros(F.col("latest_ts"))) / F.lit(1_000_000)).cast("bigint")
    return latest.join(online, "vehicle_id", "left").select(
        "vehicle_id", "latest_ts", age.alias("age_seconds"),
        F.coalesce(F.col("_online"), F.lit(False)).alias("online_available"),
    )
