"""Entity spines: the (entity, time) pairs to look features up for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions.timefmt import add_seconds, floor_time


def entity_spine(views: list[DataFrame], start: Column | None = None, end: Column | None = None,
                 key: str = "vehicle_id", time_col: str = "event_timestamp") -> DataFrame:
    """Distinct ``(key, time)`` pairs present in any view, within optional inclusive bounds."""
    spine = None
    for v in views:
        part = v.select(key, time_col).where(F.col(time_col).isNotNull())
        if start is not None:
            part = part.where(F.col(time_col) >= start)
        if end is not None:
            part = part.where(F.col(time_col) <= end)
        spine = part if spine is None else spine.unionByName(part)
    return spine.distinct()


def downsample_spine(spine: DataFrame, threshold: int = 5000, interval_minutes: int = 60,
                     key: str = "vehicle_id", time_col: str = "event_timestamp") -> DataFrame:
    """Thin entities with more than ``threshold`` rows to the last real time per interval.

    Entities at or under the threshold keep every row. Counting is a grouped
    aggregate joined back on the key (no unbounded window over a hot entity), and
    the thinning itself is a ``max`` per entity and interval bucket.
    """
    counts = spine.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    tagged = spine.join(counts, key, "inner")
    small = tagged.where(F.col("_n") <= threshold).select(key, time_col)
    big = (
        tagged.where(F.col("_n") > threshold)
        .groupBy(key, floor_time(F.col(time_col), interval_minutes * 60).alias("_bucket"))
        .agg(F.max(time_col).alias(time_col))
        .select(key, time_col)
    )
    return small.unionByName(big)


def resolve_history_window(spine: DataFrame, as_of: Column, lookback_days: int = 30, window_hours: int = 24,
                           key: str = "vehicle_id", time_col: str = "event_timestamp") -> DataFrame:
    """Per entity, the default history window when no bounds are given.

    It is the ``window_hours`` ending at the entity's latest row of the last
    ``lookback_days`` before ``as_of``; without such a row, the window ending at
    ``as_of`` with ``aligned = false``.
    """
    recent = F.when(
        (F.col(time_col) >= add_seconds(as_of, -lookback_days * 86400.0)) & (F.col(time_col) <= as_of), F.col(time_col)
    )
    latest = spine.groupBy(key).agg(F.max(recent).alias("_latest"))
    end = F.coalesce(F.col("_latest"), as_of)
    return latest.select(
        key,
        add_seconds(end, -window_hours * 3600.0).alias("window_start"),
        end.alias("window_end"),
        F.col("_latest").isNotNull().alias("aligned"),
    )


def drop_unusable_rows(df: DataFrame, features: list[str], as_of: Column, drop_all_null_rows: bool = True,
                       time_col: str = "event_timestamp") -> DataFrame:
    """Drop rows with a null or future time and, optionally, rows whose features are all null."""
    out = df.where(F.col(time_col).isNotNull() & (F.col(time_col) <= as_of))
    if drop_all_null_rows and features:
        any_value = F.lit(False)
        for f in features:
            any_value = any_value | F.col(f).isNotNull()
        out = out.where(any_value)
    return out
