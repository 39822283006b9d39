"""Streaming materialization of the online snapshot, and scoring of a stream of events against it.

Feature rows arriving on a stream (snapshot shape: ``view, vehicle_id,
event_timestamp, features...``) are merged per micro-batch into the versioned
snapshot: the newest row per view and entity wins, a later batch wins ties, and
the high-water mark becomes the newest time seen. Each batch commits a new
version only after its data is written, so a failed batch leaves the previous
version current and its replay gives the same snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.timefmt import utc_instant
from telemetra.operators.features import ALL_FEATURES
from telemetra.operators.online import SNAPSHOT_COLUMNS, commit_snapshot, latest_per_entity, online_features, snapshot_rows_of, with_risk
from telemetra.sources.events import parse_event_records
from telemetra.sources.store import VersionedSnapshot
from telemetra.streaming.stores import run_available


def merge_batch_into_snapshot(spark: SparkSession, rows: DataFrame, store_root: str, batch_id: int) -> None:
    store = VersionedSnapshot(spark, store_root)
    state = store.current_state()
    if state is not None and state.get("batch_id", -1) >= batch_id:
        return  # this batch was already committed (a replay after a failure)
    new = rows.select(*SNAPSHOT_COLUMNS).where(F.col("event_timestamp").isNotNull()).withColumn("_run", F.lit(batch_id + 1))
    if state is not None:
        new = store.read(state["version"]).select(*SNAPSHOT_COLUMNS, "_run").unionByName(new)
        mark = state["mark"]
    else:
        mark = None
    merged = latest_per_entity(new, ["view", "vehicle_id"], ["event_timestamp", "_run"]).checkpoint(eager=True)
    newest = merged.agg(F.max("event_timestamp")).collect()[0][0]
    if newest is not None:
        mark = max(filter(None, [mark, newest.strftime("%Y-%m-%d %H:%M:%S.%f")]))
    commit_snapshot(store, merged, {"mark": mark, "batch_id": batch_id})


def materialize_stream(spark: SparkSession, feature_rows: DataFrame, store_root: str, checkpoint_path: str) -> DataFrame:
    """Drain a stream of feature rows into the online snapshot; return the current snapshot."""

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_batch_into_snapshot(batch.sparkSession, batch, store_root, batch_id)

    run_available(feature_rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path))
    store = VersionedSnapshot(spark, store_root)
    return store.read(store.current_state()["version"]).select(*SNAPSHOT_COLUMNS)


SCORES = ["partition", "offset", "vehicle_id", "snapshot_at", *ALL_FEATURES, "risk_score", "risk_level"]


def live_scores(requests: DataFrame, store: VersionedSnapshot, marks: list[tuple[int, str]]) -> DataFrame:
    """A risk score for each of ``requests(partition, offset, vehicle_id, record_ts)``.

    The features come from the snapshot version with the newest mark up to the request's time, so later versions never
    change an answer. Vehicles without features, and requests before the first version, are scored with the defaults.
    """
    versions = F.array(*(F.struct(F.lit(utc_instant(mark)).cast("timestamp").alias("snapshot_at"), F.lit(v).alias("version")) for v, mark in marks))
    asked = requests.withColumn("_v", F.array_max(F.filter(versions, lambda v: v["snapshot_at"] <= F.col("record_ts"))))
    asked = asked.select("partition", "offset", "vehicle_id", "_v.snapshot_at", "_v.version").persist()
    known = None
    for row in asked.where("version is not null").select("version").distinct().collect():
        own = asked.where(F.col("version") == row["version"])
        rows = snapshot_rows_of(own, store, row["version"]).withColumn("version", F.lit(row["version"]))
        known = rows if known is None else known.unionByName(rows)
    if known is None:
        known = store.read(marks[0][0]).select(*SNAPSHOT_COLUMNS, F.lit(None).cast("int").alias("version")).limit(0)
    return with_risk(asked.join(online_features(known, ("version", "vehicle_id")), ["version", "vehicle_id"], "left")).select(*SCORES)


def score_stream(spark: SparkSession, records: DataFrame, store_root: str, sink_path: str, checkpoint_path: str) -> DataFrame:
    """Drain a stream of event records and score each readable one; return all scores.

    The versions are listed once for each micro-batch. Its scores replace the folder of the same batch, so a replay after a
    failure repeats none.
    """
    store = VersionedSnapshot(spark, store_root)

    def write(batch: DataFrame, batch_id: int) -> None:
        requests = parse_event_records(batch).select("partition", "offset", "vehicle_id", "record_ts")
        live_scores(requests, store, store.marks()).write.mode("overwrite").parquet(f"{sink_path}/batch={batch_id}")

    run_available(records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path))
    return spark.read.parquet(sink_path).select(*SCORES)
