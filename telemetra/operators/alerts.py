"""Host alert rules: threshold breaches, alert state machine, annotations, notifications.

State machine (per rule and series, one row per tick from the series' first
row): Normal -> Pending on a true condition; Pending -> Alerting once the
condition has held for the pending time (a false tick returns to Normal);
Alerting -> Recovering on a false tick; Recovering -> Alerting on a true tick,
-> Normal once false has lasted the keep-firing time. A tick without a row keeps
the previous state.

Batch form: runs of equal conditions are found with window functions; the
only memory the machine has is "firing or not", which flips on at a true tick
that completes the pending time and off at a false tick that completes the
keep-firing time, so it is the most recent of those two events (a running
``last`` over one partition per rule and series, bounded by the tick count).
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.labels import render_labels
from telemetra.operators.metrics import dealt


@dataclass(frozen=True)
class AlertRule:
    name: str
    value: str  # which evaluated value the rule reads
    op: str  # 'gt', 'lt' or 'eq'
    threshold: float
    pending_minutes: int
    keep_firing_minutes: int
    labels: tuple[tuple[str, str], ...]
    summary: str
    description: str
    exported: bool = True


# The host rule group "infra-1m": values, conditions, pending / keep-firing minutes,
# rule labels and annotation templates as exported from the alerting configuration.
HOST_RULES = (
    AlertRule("HostDown", "up", "eq", 0.0, 1, 5,
              (("category", "availability"), ("service", "node"), ("severity", "critical"), ("team", "infra")),
              "서버 또는 node_exporter가 응답하지 않습니다.",
              "{{ $labels.hostname }} / {{ $labels.instance }} 의 up 메트릭이 0입니다. 서버 전원, 네트워크, node_exporter, Prometheus scrape 상태를 확인하세요."),
    AlertRule("CPUHighWarning", "cpu_percent", "gt", 80.0, 10, 5,
              (("category", "cpu"), ("service", "node"), ("severity", "warning"), ("team", "infra")),
              "CPU 사용률이 80%를 초과했습니다.",
              "{{ $labels.hostname }} / {{ $labels.instance }} 의 CPU 사용률이 10분 이상 80%를 초과했습니다. 프로세스 부하, 컨테이너 runaway, 배치 작업을 확인하세요."),
    AlertRule("CPUHighCritical", "cpu_percent", "gt", 90.0, 10, 5,
              (("category", "cpu"), ("service", "node"), ("severity", "critical"), ("team", "infra")),
              "CPU 사용률이 90%를 초과했습니다.",
              "{{ $labels.hostname }} / {{ $labels.instance }} 의 CPU 사용률이 10분 이상 90%를 초과했습니다. 프로세스 부하, 컨테이너 runaway, 배치 작업을 확인하세요."),
    AlertRule("MemoryHighWarning", "memory_percent", "gt", 85.0, 10, 5,
              (("category", "memory"), ("service", "node"), ("severity", "warning"), ("team", "infra")),
              "메모리 사용률이 85%를 초과했습니다.",
              "{{ $labels.hostname }} / {{ $labels.instance }} 의 메모리 사용률이 10분 이상 85%를 초과했습니다. 메모리 누수, 컨테이너 제한, swap 사용량을 확인하세요."),
    AlertRule("MemoryHighCritical", "memory_percent", "gt", 95.0, 5, 5,
              (("category", "memory"), ("service", "node"), ("severity", "critical"), ("team", "infra")),
              "메모리 사용률이 95%를 초과했습니다.",
              "{{ $labels.hostname }} / {{ $labels.instance }} 의 메모리 사용률이 5분 이상 95%를 초과했습니다. 메모리 누수, 컨테이너 제한, swap 사용량을 확인하세요."),
    AlertRule("DiskUsageHighWarning", "disk_percent", "gt", 80.0, 10, 10,
              (("category", "disk"), ("service", "node"), ("severity", "warning"), ("team", "infra")),
              "디스크 사용률이 80%를 초과했습니다.",
              "{{ $labels.hostname }} / {{ $labels.instance }} 의 {{ $labels.mountpoint }} 마운트 사용률이 80%를 초과했습니다. Docker 로그, 이미지, 컨테이너, 오래된 파일을 확인하세요."),
    AlertRule("DiskWillFillSoon", "predicted_bytes", "lt", 0.0, 15, 30,
              (("category", "disk"), ("service", "node"), ("severity", "critical"), ("team", "infra")),
              "24시간 안에 디스크가 가득 찰 것으로 예측됩니다.",
              "{{ $labels.hostname }} / {{ $labels.instance }} 의 {{ $labels.mountpoint }} 마운트가 최근 6시간 증가 추세 기준 24시간 안에 가득 찰 가능성이 있습니다. Docker 로그, 대용량 파일, 백업 파일, DB dump를 확인하세요."),
    # Documented as a copy of the disk warning with a higher threshold; not exported.
    AlertRule("DiskUsageHighCritical", "disk_percent", "gt", 90.0, 5, 10,
              (("category", "disk"), ("service", "node"), ("severity", "critical"), ("team", "infra")),
              "디스크 사용률이 90%를 초과했습니다.",
              "{{ $labels.hostname }} / {{ $labels.instance }} 의 {{ $labels.mountpoint }} 마운트 사용률이 90%를 초과했습니다. Docker 로그, 이미지, 컨테이너, 오래된 파일을 확인하세요.",
              exported=False),
)
EXPORTED_RULES = tuple(r for r in HOST_RULES if r.exported)
RULES_BY_NAME = {r.name: r for r in HOST_RULES}


def _condition(value: Column, rule: AlertRule) -> Column:
    t = F.lit(rule.threshold)
    return {"gt": value > t, "lt": value < t, "eq": value == t}[rule.op]


def threshold_breaches(values: dict[str, DataFrame], rules=EXPORTED_RULES) -> DataFrame:
    """Per rule, tick and series: the rule's value and whether its condition holds.

    ``values`` maps a value name to a frame ``(tick, labels, value)``; the series is
    the label set rendered without a metric name. Rules reading the same value
    are evaluated together (one generator over the rule list), so each value is
    computed once however many thresholds watch it.
    """
    out = None
    by_value: dict[str, list[AlertRule]] = {}
    for r in rules:
        by_value.setdefault(r.value, []).append(r)
    for name, group in by_value.items():
        v = values[name].select("tick", "labels", F.col("value").cast("double").alias("value"))
        checks = F.array(*[F.struct(F.lit(r.name).alias("rule"), _condition(F.col("value"), r).alias("condition"))
                           for r in group])
        part = v.select("tick", "labels", "value", F.explode(checks).alias("_c")).select(
            F.col("_c.rule").alias("rule"), "tick", render_labels(F.col("labels")).alias("series"),
            "value", F.col("_c.condition").alias("condition"), "labels",
        )
        out = part if out is None else out.unionByName(part)
    return out


def with_failures(breaches: DataFrame, failed: Column, partitions: int | None = None) -> DataFrame:
    """``breaches`` as they are when no rule can be evaluated at the ticks in the array ``failed``, with a flag ``failed``.

    A rule that fails has no value, and its condition counts as true for every series that it saw at an earlier tick.
    """
    seen = breaches.where(~F.coalesce(F.array_contains(failed, F.col("tick")), F.lit(False)))
    firsts = dealt(seen, partitions, "rule", "series").groupBy("rule", "series").agg(F.min("tick").alias("_first"), F.any_value("labels").alias("labels"))
    lost = firsts.select("rule", "series", "labels", F.explode(F.array_distinct(failed)).alias("tick"), "_first").where("tick > _first").select(
        "rule", "tick", "series", F.lit(None).cast("double").alias("value"), F.lit(True).alias("condition"), "labels", F.lit(True).alias("failed"))
    return seen.select("rule", "tick", "series", "value", "condition", "labels", F.lit(False).alias("failed")).unionByName(lost)


def failure_incidents(evaluated: DataFrame, found: DataFrame) -> DataFrame:
    """Those of the incidents ``found`` whose span holds a failed evaluation, with their failed and their breaching ticks.

    evaluated: the result of :func:`with_failures` from which the incidents come. A span lasts from ``pending_since`` up to
    ``resolved_at``, or to the last tick. Without any breaching tick the failure alone caused the alert.
    """
    keys = ["rule", "series", "pending_since", "started_at", "resolved_at"]
    inside = (F.col("tick") >= F.col("pending_since")) & (F.col("resolved_at").isNull() | (F.col("tick") < F.col("resolved_at")))
    counted = found.select(*keys).join(evaluated.where("condition").select("rule", "series", "tick", "failed"), ["rule", "series"]).where(inside)
    return counted.groupBy(*keys).agg(F.count_if("failed").alias("failed_ticks"), F.count_if(~F.col("failed")).alias("breach_ticks")).where("failed_ticks > 0")


def _rule_param(rules, attr: str) -> Column:
    expr = None
    for r in rules:
        cond = F.col("rule") == F.lit(r.name)
        val = F.lit(getattr(r, attr))
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr


def on_every_tick(breaches: DataFrame, grid_end: str, step_seconds: int = 60, partitions: int | None = None) -> DataFrame:
    """One row per rule, series and tick from the series' first row to ``grid_end``.

    Ticks at which the rule had no value have a null ``value`` and ``condition``.
    """
    seen = dealt(breaches.select("rule", "series", "tick", "labels"), partitions, "rule", "series")
    firsts = seen.groupBy("rule", "series").agg(F.min("tick").alias("_first"), F.first("labels").alias("labels"))
    step = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(step_seconds))
    grid = firsts.select(
        "rule", "series", "labels",
        F.explode(F.sequence(F.col("_first"), F.lit(grid_end).cast("timestamp"), step)).alias("tick"),
    )
    keys, found = ["rule", "series", "tick"], breaches.select("rule", "series", "tick", "value", "condition")
    return dealt(grid, partitions, *keys).join(dealt(found, partitions, *keys), keys, "left")


def alert_states(breaches: DataFrame, grid_end: str, step_seconds: int = 60, rules=HOST_RULES, partitions: int | None = None) -> DataFrame:
    """State and rule value per rule, series and tick from the series' first row to ``grid_end``.

    For ``partitions`` see :func:`telemetra.operators.metrics.dealt`.
    """
    rows = dealt(on_every_tick(breaches, grid_end, step_seconds, partitions), partitions, "rule", "series")
    pending = _rule_param(rules, "pending_minutes") * F.lit(60_000_000)
    keep = _rule_param(rules, "keep_firing_minutes") * F.lit(60_000_000)
    w = Window.partitionBy("rule", "series").orderBy("tick")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    present = F.col("condition").isNotNull()
    s = rows.withColumn("_prev", F.last("condition", ignorenulls=True).over(before))
    s = s.withColumn("_run_start", F.when(present & (F.col("_prev").isNull() | (F.col("_prev") != F.col("condition"))), F.col("tick")))
    s = s.withColumn("_run_start", F.when(present, F.last("_run_start", ignorenulls=True).over(upto)))
    age = F.unix_micros(F.col("tick")) - F.unix_micros(F.col("_run_start"))
    event = F.when(present & F.col("condition") & (age >= pending), F.lit(1)).when(
        present & ~F.col("condition") & (age >= keep), F.lit(0)
    )
    s = s.withColumn("_event", event).withColumn(
        "_firing", F.coalesce(F.last("_event", ignorenulls=True).over(upto), F.lit(0)) == 1
    )
    state = F.when(~present, F.lit(None)).when(
        F.col("condition"), F.when(F.col("_firing"), F.lit("Alerting")).otherwise(F.lit("Pending"))
    ).otherwise(F.when(F.col("_firing"), F.lit("Recovering")).otherwise(F.lit("Normal")))
    s = s.withColumn("_state", state).withColumn(
        "state", F.coalesce(F.last("_state", ignorenulls=True).over(upto), F.lit("Normal"))
    )
    return s.select("rule", "series", "tick", "state", "value", "labels")


def incidents(states: DataFrame, rules=HOST_RULES) -> DataFrame:
    """One row per firing of a rule on a series: a longest run of ticks in state Alerting or Recovering.

    ``pending_since`` is the first tick of the Pending run before it, ``resolved_at`` the tick that turned
    Normal (null while it still fires) and ``peak`` the worst value of the run: the least one for rules
    that watch for low values. The windows hold one series of one rule, so ticks bound their size.
    """
    w = Window.partitionBy("rule", "series").orderBy("tick")
    firing = F.col("state").isin("Alerting", "Recovering")
    s = states.select("*", F.lag("state", 1, "Normal").over(w).alias("_before"), F.lead("state").over(w).alias("_after"),
                      F.lead("tick").over(w).alias("_next_tick"))
    starts = firing & ~F.col("_before").isin("Alerting", "Recovering")
    pending_starts = (F.col("state") == "Pending") & (F.col("_before") != "Pending")
    s = s.select("*", F.count_if(starts).over(w).alias("_incident"),
                 F.last(F.when(pending_starts, F.col("tick")), ignorenulls=True).over(w).alias("_pending_since"))
    watches_low = F.col("rule").isin([r.name for r in rules if r.op != "gt"])
    return s.where(firing).groupBy("rule", "series", "_incident").agg(
        F.any_value("labels").alias("labels"),
        F.min("_pending_since").alias("pending_since"),
        F.min("tick").alias("started_at"),
        F.max(F.when(F.col("_after") == "Normal", F.col("_next_tick"))).alias("resolved_at"),
        F.when(watches_low, F.min("value")).otherwise(F.max("value")).alias("peak"),
    ).select("rule", "series", "labels", _per_rule(rules, lambda r: F.lit(dict(r.labels)["severity"])).alias("severity"),
             "pending_since", "started_at", "resolved_at", "peak")


def with_target(alerts: DataFrame, targets: DataFrame) -> DataFrame:
    """``alerts`` with the ``role`` and ``env`` of the scrape target that their ``instance`` label names.

    Both are null without such a target. Of a target listed several times, the least role and env count.
    """
    known = targets.groupBy("instance").agg(F.min(F.struct("role", "env")).alias("_target"))
    found = alerts.withColumn("instance", F.coalesce(F.col("labels")["instance"], F.lit(""))).join(known, "instance", "left")
    return found.select(*alerts.columns, "instance", "_target.role", "_target.env")


_PLACEHOLDER = re.compile(r"\{\{\s*\$labels\.([A-Za-z_][A-Za-z0-9_]*)\s*\}\}")


def render_template(template: str, labels: Column) -> Column:
    """Fill ``{{ $labels.NAME }}`` placeholders from a label map ('' when absent)."""
    parts: list[Column] = []
    pos = 0
    for m in _PLACEHOLDER.finditer(template):
        parts.append(F.lit(template[pos:m.start()]))
        parts.append(F.coalesce(labels[m.group(1)], F.lit("")))
        pos = m.end()
    parts.append(F.lit(template[pos:]))
    return F.concat(*parts)


def _per_rule(rules, build) -> Column:
    expr = None
    for r in rules:
        cond = F.col("rule") == F.lit(r.name)
        val = build(r)
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr


def render_annotations(states: DataFrame, rules=HOST_RULES) -> DataFrame:
    """Summary, description and labels of every transition into Alerting."""
    w = Window.partitionBy("rule", "series").orderBy("tick")
    prev = F.lag("state").over(w)
    turns = states.withColumn("_prev", prev).where(
        (F.col("state") == "Alerting") & (F.col("_prev").isNull() | (F.col("_prev") != "Alerting"))
    )
    labels = F.col("labels")

    def rule_labels(r: AlertRule) -> Column:
        kv = list(r.labels) + [("alertname", r.name)]
        return F.create_map(*[F.lit(x) for pair in kv for x in pair])

    merged = F.map_concat(
        F.map_filter(labels, lambda k, v: ~k.isin([k2 for k2, _ in HOST_RULES[0].labels] + ["alertname"])),
        _per_rule(rules, rule_labels),
    )
    return turns.select(
        "rule", "series", "tick",
        _per_rule(rules, lambda r: render_template(r.summary, labels)).alias("summary"),
        _per_rule(rules, lambda r: render_template(r.description, labels)).alias("description"),
        merged.alias("labels"),
    )


# Notification policy: group alerts by these labels; first message after the
# group wait, changes at most every group interval, repeats after the repeat interval.
NOTIFY_GROUP_BY = ("grafana_folder", "alertname", "hostname", "severity")
RULE_FOLDER = "Infra Alerts"  # the folder that holds the host rules
GROUP_WAIT_SECONDS = 30
GROUP_INTERVAL_SECONDS = 300
REPEAT_INTERVAL_SECONDS = 4 * 3600


class NotifyPolicy(NamedTuple):
    """When a group's messages go out; all times in seconds."""

    group_wait: int = GROUP_WAIT_SECONDS
    group_interval: int = GROUP_INTERVAL_SECONDS
    repeat_interval: int = REPEAT_INTERVAL_SECONDS
    step: int = 60


class OpenGroup(NamedTuple):
    """A group with something to tell: its next flush, its latest firing tick and its last message; times in microseconds."""

    flush_at: int
    tick: int
    alerts: int
    fingerprint: int
    changed: bool = False
    sent_at: int | None = None
    sent: int | None = None


SECOND = 1_000_000
END_OF_TIME = 1 << 62


def _see(group: OpenGroup | None, tick: int, alerts: int, fingerprint: int, policy: NotifyPolicy) -> OpenGroup:
    if group is None:
        return OpenGroup(tick + policy.group_wait * SECOND, tick, alerts, fingerprint)
    differs = group.sent_at is not None and (fingerprint != group.sent or tick - group.tick > policy.step * SECOND)
    return group._replace(tick=tick, alerts=alerts, fingerprint=fingerprint, changed=group.changed or differs)


def _flush(group: OpenGroup, policy: NotifyPolicy) -> tuple[OpenGroup | None, str | None]:
    if group.tick + policy.step * SECOND <= group.flush_at:
        return None, None if group.sent_at is None else "resolved"
    later = group._replace(flush_at=group.flush_at + policy.group_interval * SECOND)
    if group.sent_at is None:
        reason = "first"
    elif group.changed:
        reason = "changed"
    elif group.flush_at - group.sent_at >= policy.repeat_interval * SECOND:
        reason = "repeat"
    else:
        return later, None
    return later._replace(changed=False, sent_at=group.flush_at, sent=group.fingerprint), reason


def advance_group(group: OpenGroup | None, firing: Iterable[tuple[int, int, int]], until: int,
                  policy: NotifyPolicy) -> tuple[OpenGroup | None, list[tuple[int, int, str]]]:
    """Carry a group on to ``until``: what stays open, and its messages as ``(time, alerts, reason)``.

    ``firing`` holds the group's firing ticks before ``until`` in order, each with the number and fingerprint of its alerts.
    """
    messages = []
    for tick, alerts, fingerprint in chain(firing, [(until, 0, 0)]):
        while group is not None and group.flush_at < tick:
            at, count = group.flush_at, group.alerts
            group, reason = _flush(group, policy)
            if reason:
                messages.append((at, count if group else 0, reason))
        if alerts:
            group = _see(group, tick, alerts, fingerprint, policy)
    return group, messages


def group_labels(rules=HOST_RULES, group_by=NOTIFY_GROUP_BY) -> list[Column]:
    """The labels that alerts are grouped by, from the columns ``rule`` and ``labels``."""
    def value(name: str) -> Column:
        if name == "alertname":
            return F.col("rule")
        if name == "grafana_folder":
            return F.lit(RULE_FOLDER)
        return F.coalesce(_per_rule(rules, lambda r: F.lit(dict(r.labels).get(name))), F.col("labels")[name], F.lit(""))

    return [value(n).alias(n) for n in group_by]


def message_schema(group_by=NOTIFY_GROUP_BY) -> str:
    return ", ".join(f"{g} string" for g in group_by) + ", at bigint, alerts bigint, reason string"


def as_notifications(messages: DataFrame, group_by=NOTIFY_GROUP_BY) -> DataFrame:
    """Messages with their time as a timestamp."""
    return messages.select(*group_by, F.timestamp_micros("at").alias("notified_at"), "alerts", "reason")


def alert_notifications(states: DataFrame, rules=HOST_RULES, group_by=NOTIFY_GROUP_BY, policy: NotifyPolicy = NotifyPolicy()) -> DataFrame:
    """Notifications per alert group.

    A group opens when one of its series is Alerting; the first message goes out after the group wait. Afterwards the group
    is flushed at every group interval: a flush sends ``changed`` when the firing set differed from the last message at any
    evaluation since then, ``repeat`` when the repeat interval has passed since the last message, and ``resolved`` once
    nothing in the group fires, which closes it. A group that stops and fires again between two flushes stays open.

    Firing series are first reduced to one row per group and tick, so the timeline that ``applyInPandas`` walks is bounded
    by the number of ticks, not by the number of series.
    """
    def walk(key, pdf):
        import pandas as pd

        rows = pdf.sort_values("at")
        _, messages = advance_group(None, zip(rows["at"].tolist(), rows["alerts"].tolist(), rows["fingerprint"].tolist()), END_OF_TIME, policy)
        return pd.DataFrame([(*key, *m) for m in messages], columns=[*group_by, "at", "alerts", "reason"])

    firing = states.where(F.col("state") == "Alerting").select(*group_labels(rules, group_by), F.unix_micros("tick").alias("at"), "series")
    sets = firing.groupBy(*group_by, "at").agg(F.count(F.lit(1)).alias("alerts"), F.bit_xor(F.xxhash64("series")).alias("fingerprint"))
    return as_notifications(sets.groupBy(*group_by).applyInPandas(walk, message_schema(group_by)), group_by)
