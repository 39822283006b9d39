"""Metric evaluation over scraped samples: instant vectors, counter rates,
linear forecasts and ratios, evaluated at every tick of an evaluation grid.

Samples are read once and summed up per series and grid step: the latest sample, first and last value with the counter
resets between them, or the sums of a line fit. A tick combines the summaries of the steps in its range. So no
sample is copied to the ticks that it affects, and windows hold one row per series and step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.labels import full_match, label, render_labels, series_name, without_keys

LABELS_SCHEMA = "map<string,string>"


@dataclass(frozen=True)
class EvalGrid:
    """Evaluation ticks ``start, start + step, ..., end`` (inclusive), in UTC."""

    start: str = "2026-04-01 00:00:00"
    end: str = "2026-04-01 08:00:00"
    step_seconds: int = 60

    def start_us(self) -> Column:
        return F.unix_micros(F.lit(self.start).cast("timestamp"))

    def last_index(self) -> Column:
        return F.floor(
            (F.unix_micros(F.lit(self.end).cast("timestamp")) - self.start_us()) / F.lit(self.step_seconds * 1_000_000)
        ).cast("bigint")

    def tick(self, k: Column) -> Column:
        return F.timestamp_micros(self.start_us() + k * F.lit(self.step_seconds * 1_000_000))


DEFAULT_GRID = EvalGrid()


def parse_samples(raw: DataFrame) -> DataFrame:
    """Samples with labels as a map and the series identity ``metric{...}``."""
    labels = F.from_json(F.col("labels"), LABELS_SCHEMA)
    return raw.select(
        "metric", labels.alias("labels"), "ts", "value"
    ).withColumn("series", series_name(F.col("metric"), F.col("labels")))


def dealt(rows: DataFrame, partitions: int | None, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` into ``partitions``; with None Spark decides.

    Spark merges partitions by their compressed size. Rows that repeat their series and labels compress to a small part of
    what they take in memory, so the number of partitions has to follow the number of rows to bound a task's memory.
    """
    return rows.repartition(partitions, *keys) if partitions else rows


def _step(ts: Column, grid: EvalGrid) -> Column:
    """Index ``k`` of the first tick at or after ``ts``: that of the step ``(tick - step, tick]``."""
    return F.ceil((F.unix_micros(ts) - grid.start_us()) / F.lit(grid.step_seconds * 1_000_000)).cast("bigint")


def _steps_of(range_seconds: int, grid: EvalGrid) -> int:
    if range_seconds <= 0 or range_seconds % grid.step_seconds:
        raise ValueError(f"a range of {range_seconds} s is no multiple of the grid step of {grid.step_seconds} s")
    return range_seconds // grid.step_seconds


def _near_grid(samples: DataFrame, steps: int, grid: EvalGrid) -> DataFrame:
    """Samples within the ``steps`` before some tick, with their step ``_k``."""
    return samples.withColumn("_k", _step(F.col("ts"), grid)).where((F.col("_k") > -steps) & (F.col("_k") <= grid.last_index()))


def _until_next(steps: int, grid: EvalGrid) -> Column:
    """The ticks at which a step's row is its series' latest within ``steps``."""
    following = F.lead("_k").over(Window.partitionBy("series").orderBy("_k"))
    last = F.least(F.coalesce(following - 1, grid.last_index()), F.col("_k") + F.lit(steps - 1), grid.last_index())
    return F.sequence(F.col("_k"), F.greatest(last, F.col("_k")))


def instant_vector(samples: DataFrame, grid: EvalGrid = DEFAULT_GRID, lookback_seconds: int = 300, partitions: int | None = None) -> DataFrame:
    """At each tick, the latest sample of every series within the lookback.

    Output keeps ``labels`` for later label arithmetic. For ``partitions``, here and below, see :func:`dealt`.
    """
    steps = _steps_of(lookback_seconds, grid)
    latest = dealt(_near_grid(samples, steps, grid), partitions, "series", "_k").groupBy("series", "_k").agg(
        F.max_by(F.struct("ts", "value", "metric", "labels"), F.col("ts")).alias("s")
    )
    at = dealt(latest, partitions, "series").withColumn("_ticks", _until_next(steps, grid)).select("series", "s", F.explode("_ticks").alias("_k")).where("_k >= 0")
    return at.select(
        grid.tick(F.col("_k")).alias("tick"), "series",
        F.col("s.metric").alias("metric"), F.col("s.ts").alias("sample_ts"), F.col("s.value").alias("value"),
        F.col("s.labels").alias("labels"),
    )


def _step_samples(samples: DataFrame, steps: int, grid: EvalGrid, partitions: int | None) -> DataFrame:
    """``series``, ``_k``, ``labels`` and ``s``, the step's samples in order of time; copied samples count once."""
    found = dealt(_near_grid(samples, steps, grid), partitions, "series", "_k").groupBy("series", "_k").agg(
        F.any_value("labels").alias("labels"), F.sort_array(F.collect_set(F.struct("ts", "value"))).alias("s"))
    return dealt(found, partitions, "series")


def _with_gaps(summaries: DataFrame, steps: int, grid: EvalGrid) -> DataFrame:
    """``summaries`` and a row of nulls for each tick without one of its own but with some in the ``steps`` before."""
    kept = [c for c in summaries.columns if c not in ("series", "labels", "_k")]
    wide = summaries.withColumn("_ticks", _until_next(steps, grid)).withColumnRenamed("_k", "_own").withColumn("_k", F.explode("_ticks"))
    return wide.select("series", "labels", "_k", *(F.when(F.col("_k") == F.col("_own"), F.col(c)).alias(c) for c in kept))


def counter_rate(samples: DataFrame, grid: EvalGrid = DEFAULT_GRID, range_seconds: int = 300, partitions: int | None = None) -> DataFrame:
    """Per-second counter increase over ``(t - range, t]`` with reset correction and
    edge extrapolation; fewer than two samples give no row."""
    steps = _steps_of(range_seconds, grid)
    size = F.size("s")
    drops = F.zip_with(F.slice("s", F.lit(1), size - 1), F.slice("s", F.lit(2), size - 1),
                       lambda a, b: F.when(b["value"] < a["value"], a["value"]).otherwise(F.lit(0.0)))
    first, last = F.element_at("s", 1), F.element_at("s", -1)
    summary = _step_samples(samples, steps, grid, partitions).select(
        "series", "labels", "_k", size.cast("bigint").alias("n"), first.alias("first"), last.alias("last"),
        F.aggregate(drops, F.lit(0.0), lambda a, b: a + b).alias("inside"))
    before = F.lag("last").over(Window.partitionBy("series").orderBy("_k"))
    # A reset between two steps counts with the later one, and not where the range begins with that step.
    summary = summary.withColumn("between", F.when(F.col("first.value") < before["value"], before["value"]).otherwise(F.lit(0.0)))
    w = Window.partitionBy("series").orderBy("_k").rangeBetween(-(steps - 1), 0)
    g = _with_gaps(summary, steps, grid).select(
        "series", "labels", "_k", F.sum("n").over(w).alias("n"), F.min("first").over(w).alias("_first"), F.max("last").over(w).alias("_last"),
        (F.sum(F.col("inside") + F.col("between")).over(w) - F.first("between", ignorenulls=True).over(w)).alias("resets"),
    ).where((F.col("_k") >= 0) & (F.col("n") >= 2)).select(
        "series", "labels", "_k", "n", "resets", F.col("_first.value").alias("first_v"), F.col("_last.value").alias("last_v"),
        F.col("_first.ts").alias("first_ts"), F.col("_last.ts").alias("last_ts"))
    t = grid.tick(F.col("_k"))
    def sec(a, b):
        return (F.unix_micros(a) - F.unix_micros(b)).cast("double") / F.lit(1e6)

    delta = F.col("last_v") - F.col("first_v") + F.col("resets")
    span = sec(F.col("last_ts"), F.col("first_ts"))
    step = span / (F.col("n") - 1)
    start_gap = sec(F.col("first_ts"), t) + F.lit(float(range_seconds))
    end_gap = sec(t, F.col("last_ts"))
    capped = F.when(
        (F.col("_delta") > 0) & (F.col("first_v") >= 0),
        F.least(F.col("_start_gap"), F.col("_span") * F.col("first_v") / F.col("_delta")),
    ).otherwise(F.col("_start_gap"))
    def count_gap(gap):
        return F.when(gap < F.col("_step") * F.lit(1.1), gap).otherwise(F.col("_step") / F.lit(2.0))

    out = g.withColumn("_delta", delta).withColumn("_span", span).withColumn("_step", step).withColumn(
        "_start_gap", start_gap
    ).withColumn("_end_gap", end_gap).withColumn("_start_gap", capped)
    rate = (
        F.col("_delta") * (F.col("_span") + count_gap(F.col("_start_gap")) + count_gap(F.col("_end_gap")))
        / F.col("_span") / F.lit(float(range_seconds))
    )
    return out.select(t.alias("tick"), "series", rate.alias("rate"), "labels")


def linear_forecast(samples: DataFrame, grid: EvalGrid = DEFAULT_GRID, range_seconds: int = 6 * 3600,
                    horizon_seconds: int = 86400, partitions: int | None = None) -> DataFrame:
    """Least-squares line over ``(t - range, t]`` read ``horizon`` seconds after ``t``.

    Samples are summed per series and grid step (``n, Σu, Σy, Σu², Σuy`` with ``u``
    the time since the grid start), a sliding sum over the previous ``range`` of
    steps gives each tick's totals, and the fit is re-centred on the tick so that
    ``x = ts - t``.
    """
    step_s, steps = grid.step_seconds, _steps_of(range_seconds, grid)

    def total(of) -> Column:
        return F.aggregate(F.transform("s", lambda x: of((F.unix_micros(x["ts"]) - grid.start_us()).cast("double") / F.lit(1e6), x["value"])),
                           F.lit(0.0), lambda a, b: a + b)

    buckets = _step_samples(samples, steps, grid, partitions).select(
        "series", "labels", "_k", F.size("s").cast("bigint").alias("n"), total(lambda u, y: u).alias("su"), total(lambda u, y: y).alias("sy"),
        total(lambda u, y: u * u).alias("suu"), total(lambda u, y: u * y).alias("suy"))
    w = Window.partitionBy("series").orderBy("_k").rangeBetween(-(steps - 1), 0)
    tot = _with_gaps(buckets, steps, grid).select(
        "series", "labels", "_k", *[F.sum(c).over(w).alias(c) for c in ("n", "su", "sy", "suu", "suy")]
    ).where((F.col("_k") >= 0) & (F.col("n") >= 2))
    d = (F.col("_k") * F.lit(step_s)).cast("double")
    n = F.col("n").cast("double")
    sx = F.col("su") - n * d
    sxx = F.col("suu") - F.lit(2.0) * d * F.col("su") + n * d * d
    sxy = F.col("suy") - d * F.col("sy")
    slope = (n * sxy - sx * F.col("sy")) / (n * sxx - sx * sx)
    intercept = (F.col("sy") - F.col("_b") * sx) / n
    return tot.withColumn("_b", slope).select(
        grid.tick(F.col("_k")).alias("tick"), "series",
        (intercept + F.col("_b") * F.lit(float(horizon_seconds))).alias("predicted_bytes"),
        F.col("_b").alias("slope_per_second"), "labels",
    )


# Matchers of the disk rules: real filesystems only.
DISK_JOB = "ubuntu-node"
VIRTUAL_FSTYPES = "tmpfs|devtmpfs|overlay|squashfs|fuse.lxcfs"
VIRTUAL_MOUNTPOINTS = "/run.*|/snap.*|/var/lib/docker/overlay2.*"
NODE_JOB = "ubuntu-node"


def disk_matchers(labels: Column) -> Column:
    """``job="ubuntu-node", fstype!~virtual, mountpoint!~virtual`` (anchored, absent = '')."""
    return (
        (label(labels, "job") == F.lit(DISK_JOB))
        & ~full_match(label(labels, "fstype"), VIRTUAL_FSTYPES)
        & ~full_match(label(labels, "mountpoint"), VIRTUAL_MOUNTPOINTS)
    )


def match_labels(samples: DataFrame, metric: str = "node_filesystem_avail_bytes") -> DataFrame:
    """Distinct series of ``metric`` passing the disk matchers."""
    return (
        samples.where((F.col("metric") == metric) & disk_matchers(F.col("labels")))
        .groupBy("series").agg(F.first("labels").alias("labels"))
        .select("series", label(F.col("labels"), "instance").alias("instance"),
                label(F.col("labels"), "fstype").alias("fstype"),
                label(F.col("labels"), "mountpoint").alias("mountpoint"))
    )


def ratio_percent(vector: DataFrame, numerator: str, denominator: str, name: str, partitions: int | None = None) -> DataFrame:
    """``100 * (1 - a / b)`` matching two metrics one-to-one on identical label sets.

    Both sides meet in one group per ``(tick, labels without the metric name)``; no row when a
    side is missing or the denominator is 0.
    """
    side = {name: F.max(F.when(F.col("metric") == metric, F.col("value"))) for name, metric in (("_a", numerator), ("_b", denominator))}
    both = vector.where(F.col("metric").isin(numerator, denominator)).withColumn("_key", render_labels(F.col("labels")))
    j = dealt(both, partitions, "tick", "_key").groupBy("tick", "_key").agg(F.any_value("labels").alias("labels"), *(v.alias(k) for k, v in side.items())).where("_a is not null and _b != 0")
    return j.select("tick", "labels", (F.lit(100.0) * (F.lit(1.0) - F.col("_a") / F.col("_b"))).alias(name))


def aggregate_by_labels(vector: DataFrame, names: list[str], fn=F.avg, value: str = "value",
                        alias: str = "value", partitions: int | None = None) -> DataFrame:
    """Aggregate series per tick over a subset of their labels (absent labels read as '')."""
    rows = vector.select("tick", *[label(F.col("labels"), n).alias(n) for n in names], F.col(value).alias("_value"))
    return dealt(rows, partitions, "tick", *names).groupBy("tick", *names).agg(fn(F.col("_value")).alias(alias))


def cpu_usage_percent(rates: DataFrame, partitions: int | None = None) -> DataFrame:
    """``100 * (1 - avg by(instance, hostname) idle rate)`` per tick."""
    idle = rates.where((label(F.col("labels"), "job") == NODE_JOB) & (label(F.col("labels"), "mode") == "idle"))
    avg_idle = aggregate_by_labels(idle, ["instance", "hostname"], F.avg, "rate", "_idle", partitions)
    return avg_idle.select("tick", "instance", "hostname", (F.lit(100.0) * (F.lit(1.0) - F.col("_idle"))).alias("cpu_percent"))


def attach_target_labels(samples: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each scrape target's ``role`` and ``env`` to its samples (left join on instance and job).

    Existing label keys win. The target list is deduplicated first, so a target
    listed twice with equal labels adds nothing; AQE broadcasts it when small.
    """
    t = targets.select("instance", "job", "role", "env").distinct()
    s = samples.select("metric", "labels", "ts", "value",
                       F.col("labels")["instance"].alias("_instance"), F.col("labels")["job"].alias("_job"))
    j = s.join(t, (s["_instance"] == t["instance"]) & (s["_job"] == t["job"]), "left")
    extra = F.map_filter(
        F.map_from_arrays(F.array(F.lit("role"), F.lit("env")), F.array(F.col("role"), F.col("env"))),
        lambda k, v: v.isNotNull(),
    )
    new_only = F.map_filter(extra, lambda k, v: ~F.map_contains_key(F.col("labels"), k))
    return j.select("metric", F.map_concat(F.col("labels"), new_only).alias("labels"), "ts", "value", "role", "env")


__all__ = [
    "EvalGrid", "DEFAULT_GRID", "parse_samples", "instant_vector", "counter_rate", "linear_forecast",
    "match_labels", "ratio_percent", "cpu_usage_percent", "aggregate_by_labels", "attach_target_labels",
    "disk_matchers", "without_keys",
]
