"""Point-in-time (as-of) join of a spine to one or more feature views.

For every spine row ``(keys, t)`` and view, the newest **whole** view row with
``t - ttl <= t' <= t`` is attached, or NULLs when there is none. Rows after ``t``
are never used and features are never filled from older rows.

Plan: the spine and all views are unioned into one frame and a single window
pass carries the last struct of every view forward (one shuffle for all views,
no range join, no nested loop). To keep a dominant entity from landing in one
task, the window is partitioned by key *and* a time bucket; each bucket
receives, as an extra feature row, the last row of the latest earlier non-empty
bucket of that key. That carry row is computed from a per-bucket summary (one
row per key and bucket), so the extra work is tiny and independent of skew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.timefmt import add_seconds


@dataclass(frozen=True)
class ViewInput:
    """A view to join: its rows, the feature columns to take and its TTL in seconds."""

    name: str
    rows: DataFrame
    features: tuple[str, ...]
    ttl_seconds: float


def point_in_time_join(
    spine: DataFrame,
    views: list[ViewInput],
    keys: tuple[str, ...] = ("vehicle_id",),
    time_col: str = "event_timestamp",
    bucket_seconds: int = 6 * 3600,
    matched_suffix: str = "_matched_ts",
) -> DataFrame:
    """Left as-of join; output is the spine's columns, then per view its features
    and ``{view}{matched_suffix}`` (the matched row's time)."""
    keys = tuple(keys)
    width = int(bucket_seconds) * 1_000_000
    def bucket(c):
        return F.floor(F.unix_micros(c) / F.lit(width)).cast("bigint")


    spine_cols = spine.columns
    n = len(views)
    vcols = [f"_v{i}" for i in range(n)]

    def struct_of(v: ViewInput):
        return F.struct(F.col(time_col).alias("matched_ts"), *[F.col(f) for f in v.features])

    null_structs = {
        i: F.lit(None).cast(views[i].rows.select(struct_of(views[i]).alias("s")).schema["s"].dataType)
        for i in range(n)
    }

    spine_part = spine.select(
        *[F.col(k) for k in keys],
        F.col(time_col).alias("_t"),
        bucket(F.col(time_col)).alias("_b"),
        F.lit(1).alias("_side"),
        F.struct(*[F.col(c) for c in spine_cols]).alias("_spine"),
        *[null_structs[i].alias(vcols[i]) for i in range(n)],
    )

    feature_parts = []
    summaries = []
    for i, v in enumerate(views):
        rows = v.rows.where(F.col(time_col).isNotNull()).select(
            *[F.col(k) for k in keys], F.col(time_col).alias("_t"), bucket(F.col(time_col)).alias("_b"),
            struct_of(v).alias("_s"),
        )
        feature_parts.append(rows.select(
            *keys, "_t", "_b", F.lit(0).alias("_side"), F.lit(None).cast(spine_part.schema["_spine"].dataType).alias("_spine"),
            *[(F.col("_s") if j == i else null_structs[j]).alias(vcols[j]) for j in range(n)],
        ))
        summaries.append(
            rows.groupBy(*keys, "_b").agg(F.max_by(F.col("_s"), F.col("_t")).alias("_last")).select(
                *keys, "_b", F.lit(i).alias("_view"), F.col("_last")
            )
        )

    # Carry rows: for each spine bucket, each view's last row from an earlier bucket.
    spine_buckets = spine_part.select(*keys, "_b").distinct()
    carries = []
    for i, summ in enumerate(summaries):
        w = Window.partitionBy(*keys).orderBy("_b").rangeBetween(Window.unboundedPreceding, -1)
        marked = summ.select(*keys, "_b", "_last").unionByName(
            spine_buckets.select(*keys, "_b", F.lit(None).cast(summ.schema["_last"].dataType).alias("_last"))
        )
        carried = (
            marked.groupBy(*keys, "_b").agg(F.first("_last", ignorenulls=True).alias("_last"))
            .withColumn("_carry", F.last("_last", ignorenulls=True).over(w))
            .join(spine_buckets, list(keys) + ["_b"], "left_semi")
            .where(F.col("_carry").isNotNull())
        )
        carries.append(carried.select(
            *keys, F.col("_carry.matched_ts").alias("_t"), "_b", F.lit(0).alias("_side"),
            F.lit(None).cast(spine_part.schema["_spine"].dataType).alias("_spine"),
            *[(F.col("_carry") if j == i else null_structs[j]).alias(vcols[j]) for j in range(n)],
        ))

    allrows = spine_part
    for part in feature_parts + carries:
        allrows = allrows.unionByName(part)

    w = (
        Window.partitionBy(*keys, "_b")
        .orderBy(F.col("_t"), F.col("_side"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    picked = allrows.select(
        "_t", "_side", "_spine", *[F.last(F.col(c), ignorenulls=True).over(w).alias(c) for c in vcols]
    ).where(F.col("_side") == 1)

    out = [F.col(f"_spine.{c}").alias(c) for c in spine_cols]
    for i, v in enumerate(views):
        s = F.col(vcols[i])
        fresh = s.isNotNull() & (s["matched_ts"] >= add_seconds(F.col("_t"), -float(v.ttl_seconds)))
        for f in v.features:
            out.append(F.when(fresh, s[f]).alias(f))
        out.append(F.when(fresh, s["matched_ts"]).alias(f"{v.name}{matched_suffix}"))
    return picked.select(*out)
