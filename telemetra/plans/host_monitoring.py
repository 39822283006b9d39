"""Host-monitoring jobs over ``metric_samples`` and ``scrape_targets``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.labels import label
from telemetra.operators import alerts as A
from telemetra.operators import metrics as M
from telemetra.sources.tables import read_table

GRID = M.DEFAULT_GRID
#: Samples for each partition of the rule evaluations and alert states.
PARTITION_SAMPLES = 100_000


def samples(spark: SparkSession, source_dir: str, table: str = "metric_samples") -> DataFrame:
    return M.parse_samples(read_table(spark, source_dir, table))


def partitions_for(spark: SparkSession, source_dir: str, table: str) -> int:
    """Partitions for the samples of ``table``, whose rows Parquet files count themselves."""
    return max(spark.sparkContext.defaultParallelism, -(-read_table(spark, source_dir, table).count() // PARTITION_SAMPLES))


def instant_vector_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.instant_vector(samples(spark, source_dir), GRID).drop("labels")


def match_labels_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.match_labels(samples(spark, source_dir))


def attach_target_labels_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_table(spark, source_dir, "metric_samples").select(
        "metric", F.from_json("labels", M.LABELS_SCHEMA).alias("labels"), "ts", "value"
    )
    return M.attach_target_labels(raw, read_table(spark, source_dir, "scrape_targets"))


def cpu_rates(s: DataFrame, partitions: int | None = None) -> DataFrame:
    return M.counter_rate(s.where(F.col("metric") == "node_cpu_seconds_total"), GRID, partitions=partitions)


def counter_rate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cpu_rates(samples(spark, source_dir)).drop("labels")


def cpu_percent(s: DataFrame, partitions: int | None = None) -> DataFrame:
    return M.cpu_usage_percent(cpu_rates(s, partitions), partitions)


def cpu_usage_percent_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cpu_percent(samples(spark, source_dir))


MEMORY_METRICS = ("node_memory_MemAvailable_bytes", "node_memory_MemTotal_bytes")
DISK_METRICS = ("node_filesystem_avail_bytes", "node_filesystem_size_bytes")


def of_node(metrics: tuple[str, ...]):
    """Samples of ``metrics`` that the node job scraped."""
    return F.col("metric").isin(*metrics) & (label(F.col("labels"), "job") == M.NODE_JOB)


def of_real_disks():
    return F.col("metric").isin(*DISK_METRICS) & M.disk_matchers(F.col("labels"))


def memory_percent(s: DataFrame) -> DataFrame:
    return M.ratio_percent(M.instant_vector(s.where(of_node(MEMORY_METRICS)), GRID), *MEMORY_METRICS, "memory_percent")


def memory_usage_percent_job(spark: SparkSession, source_dir: str) -> DataFrame:
    m = memory_percent(samples(spark, source_dir))
    return m.select("tick", label(F.col("labels"), "instance").alias("instance"),
                    label(F.col("labels"), "hostname").alias("hostname"), "memory_percent")


def disk_percent(s: DataFrame) -> DataFrame:
    return M.ratio_percent(M.instant_vector(s.where(of_real_disks()), GRID), *DISK_METRICS, "disk_percent")


def disk_usage_percent_job(spark: SparkSession, source_dir: str) -> DataFrame:
    d = disk_percent(samples(spark, source_dir))
    return d.select("tick", *[label(F.col("labels"), n).alias(n) for n in ("instance", "hostname", "device", "mountpoint")],
                    "disk_percent")


def disk_forecast(s: DataFrame, partitions: int | None = None) -> DataFrame:
    watched = s.where((F.col("metric") == "node_filesystem_avail_bytes") & M.disk_matchers(F.col("labels")))
    return M.linear_forecast(watched, GRID, partitions=partitions)


def disk_fill_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return disk_forecast(samples(spark, source_dir)).drop("labels")


def rule_values(s: DataFrame, partitions: int | None = None) -> dict[str, DataFrame]:
    """The values the host rules read, each as ``(tick, labels, value)``.

    The gauges (up, memory, disks) share one instant vector, whose shuffle Spark reuses.
    """
    watched = s.where(F.col("metric").isin("up", *MEMORY_METRICS, *DISK_METRICS))  # reaches the scan
    gauges = M.instant_vector(watched.where(of_node(("up", *MEMORY_METRICS)) | of_real_disks()), GRID, partitions=partitions)
    cpu = cpu_percent(s, partitions)
    cpu_labels = F.map_filter(
        F.create_map(F.lit("instance"), F.col("instance"), F.lit("hostname"), F.col("hostname")),
        lambda k, v: v != F.lit(""),
    )
    return {
        "up": gauges.where(F.col("metric") == "up").select("tick", "labels", "value"),
        "cpu_percent": cpu.select("tick", cpu_labels.alias("labels"), F.col("cpu_percent").alias("value")),
        "memory_percent": M.ratio_percent(gauges, *MEMORY_METRICS, "value", partitions),
        "disk_percent": M.ratio_percent(gauges, *DISK_METRICS, "value", partitions),
        "predicted_bytes": disk_forecast(s, partitions).select("tick", "labels", F.col("predicted_bytes").alias("value")),
    }


def breaches(spark: SparkSession, source_dir: str, rules=A.EXPORTED_RULES, table: str = "metric_samples") -> DataFrame:
    return A.threshold_breaches(rule_values(samples(spark, source_dir, table), partitions_for(spark, source_dir, table)), rules)


def threshold_breaches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return breaches(spark, source_dir).drop("labels")


def states(spark: SparkSession, source_dir: str, rules=A.EXPORTED_RULES, table: str = "metric_samples") -> DataFrame:
    """Alert states from checkpointed rule evaluations (read twice: series starts and ticks)."""
    from telemetra.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    evaluated = breaches(spark, source_dir, rules, table).checkpoint(eager=True)
    return A.alert_states(evaluated, GRID.end, GRID.step_seconds, partitions=partitions_for(spark, source_dir, table))


def alert_states_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return states(spark, source_dir).drop("labels", "value")


def host_incidents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incident log of the edge host fleet, with the role and environment of each host."""
    found = A.with_target(A.incidents(states(spark, source_dir, table="fleet_samples")),
                          read_table(spark, source_dir, "fleet_targets"))
    return found.select("rule", "series", "instance", "role", "env", "severity", "pending_since", "started_at",
                        "resolved_at", "peak")


def alerts_on_failure(spark: SparkSession, source_dir: str, failed: Column, table: str = "fleet_samples") -> DataFrame:
    """The alerts that fire, and for how long, with rules that alert if they can't be evaluated at the ticks in ``failed``."""
    from telemetra.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    partitions = partitions_for(spark, source_dir, table)
    evaluated = A.with_failures(breaches(spark, source_dir, table=table).checkpoint(eager=True), failed, partitions).checkpoint(eager=True)
    found = A.alert_states(evaluated, GRID.end, GRID.step_seconds, partitions=partitions)
    return A.failure_incidents(evaluated, A.incidents(found))


def render_annotations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.render_annotations(states(spark, source_dir))


def alert_notifications_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.alert_notifications(states(spark, source_dir, A.HOST_RULES))


def host_alerts_job(spark: SparkSession, source_dir: str, notifications_path: str | None = None) -> DataFrame:
    """All eight rules every minute: state per rule, series and tick, with annotations where a rule
    starts firing; the grouped notifications are written as a table beside them.

    The labels of an alert include the role and environment of its scrape target."""
    from telemetra.session import source_tag, work_dir

    st = states(spark, source_dir, A.HOST_RULES).checkpoint(eager=True)
    path = notifications_path or work_dir(spark, "alerts", source_tag(source_dir), "notifications")
    A.alert_notifications(st).write.mode("overwrite").parquet(path)
    found = A.with_target(A.render_annotations(st), read_table(spark, source_dir, "scrape_targets"))
    target = F.map_filter(F.create_map(F.lit("role"), F.col("role"), F.lit("env"), F.col("env")),
                          lambda k, v: v.isNotNull() & ~F.map_contains_key(F.col("labels"), k))
    notes = found.select("rule", "series", "tick", "summary", "description",
                         F.map_concat("labels", target).alias("alert_labels"))
    return st.drop("labels", "value").join(notes, ["rule", "series", "tick"], "left")


def alert_states_streaming_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alert states from the stateful streaming form.

    Rule evaluations are first added to a table (the batch stage that a
    scheduler would run every minute), then streamed through the state machine
    with a checkpoint, so re-running resumes from the stored state. A later run adds only
    the ticks that the table lacks.
    """
    from telemetra.session import ensure_checkpoint_dir, source_tag, work_dir
    from telemetra.sources.store import table_exists
    from telemetra.streaming.alerts import run_alert_state_stream

    ensure_checkpoint_dir(spark)

    root = work_dir(spark, "alerts", source_tag(source_dir))
    evals = f"{root}/evaluations"
    evaluated = breaches(spark, source_dir).checkpoint(eager=True)
    new = A.on_every_tick(evaluated, GRID.end, GRID.step_seconds).select("rule", "series", "tick", "condition")
    if table_exists(spark, evals):
        new = new.join(spark.read.parquet(evals), ["rule", "series", "tick"], "left_anti").checkpoint(eager=True)
    new.write.mode("append").parquet(evals)
    stream = spark.readStream.schema("rule string, series string, tick timestamp, condition boolean").parquet(evals)
    run_alert_state_stream(stream, f"{root}/states", f"{root}/states_checkpoint", GRID.step_seconds)
    return spark.read.parquet(f"{root}/states")


def alert_notifications_streaming_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Notifications of the edge host fleet from the streaming form, up to a minute before the newest tick.

    The states of new ticks are added to a table, as an evaluation every minute would do, and streamed through the groups'
    timelines. A later run goes on from the stored groups and timers; what was sent is not sent again.
    """
    from telemetra.session import ensure_checkpoint_dir, source_tag, work_dir
    from telemetra.sources.store import table_exists
    from telemetra.streaming.notifications import run_notification_stream

    ensure_checkpoint_dir(spark)
    root = work_dir(spark, "fleet_notifications", source_tag(source_dir))
    table = f"{root}/states"
    new = states(spark, source_dir, A.HOST_RULES, "fleet_samples").drop("value")
    if table_exists(spark, table):
        new = new.join(spark.read.parquet(table), ["rule", "series", "tick"], "left_anti").checkpoint(eager=True)
    new.write.mode("append").parquet(table)
    run_notification_stream(spark.readStream.schema(new.schema).parquet(table), f"{root}/sent", f"{root}/checkpoint")
    return spark.read.schema(A.as_notifications(spark.createDataFrame([], A.message_schema())).schema).parquet(f"{root}/sent")
