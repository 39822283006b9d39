"""Notifications from a stream of alert states: the same group timelines as the batch form, kept across micro-batches.

Input is a stream of states ``(rule, series, tick, state, labels)``. The state store holds each group that fires: its
timeline up to the watermark, and the firing sets of the few ticks behind it, which late series may still join. A timer in
event time wakes a group at its next flush, so messages go out when their time has come, also without new rows.

A group can hold a large part of all series, such as those of every host without a name. So each task first sums up the
alerts that it reads per group and tick, and the task that keeps a group gets these sums instead of all its states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import LongType

from telemetra.operators.alerts import (
    HOST_RULES,
    NOTIFY_GROUP_BY,
    NotifyPolicy,
    OpenGroup,
    advance_group,
    as_notifications,
    group_labels,
    message_schema,
)
from telemetra.streaming.stores import run_available

GROUP_SCHEMA = """ticks array<bigint>, counts array<bigint>, fingerprints array<bigint>,
    flush_at bigint, tick bigint, alerts bigint, fingerprint bigint, changed boolean, sent_at bigint, sent bigint"""
CLOSED = (None,) * len(OpenGroup._fields)
#: Sums of groups and ticks that a task holds before it passes them on.
MOST_SUMS = 50_000


def firing_sets(states: DataFrame, rules=HOST_RULES, group_by=NOTIFY_GROUP_BY) -> DataFrame:
    """Number and fingerprint of the firing series per group and tick ``at``, summed up within each task.

    A tick can thus have several rows, whose numbers add up and whose fingerprints combine by exclusive or. Of the rows
    that don't fire only some of the newest stay in, with no alerts: they move a watermark on.
    """
    keys = [*group_by, "at"]

    def sum_up(batches):
        import pandas as pd

        def found():
            return pd.DataFrame([(*key, *total) for key, total in sums.items()], columns=[*keys, "alerts", "fingerprint"])

        sums = {}
        for rows in batches:
            firing = rows[rows["fires"].astype(bool)]
            for key, series in zip(zip(*(firing[k].tolist() for k in keys), strict=True), firing["series_hash"].tolist(), strict=True):
                alerts, fingerprint = sums.get(key, (0, 0))
                sums[key] = (alerts + 1, fingerprint ^ series)
            if len(rows):
                sums.setdefault(tuple(rows.loc[rows["at"].idxmax(), keys]), (0, 0))
            if len(sums) >= MOST_SUMS:
                yield found()
                sums = {}
        if sums:
            yield found()

    rows = states.select(*group_labels(rules, group_by), F.unix_micros("tick").alias("at"), F.xxhash64("series").alias("series_hash"),
                         (F.col("state") == "Alerting").alias("fires"))
    schema = rows.select(*keys).schema.add("alerts", LongType()).add("fingerprint", LongType())
    return rows.mapInPandas(sum_up, schema)


def notification_stream(states: DataFrame, rules=HOST_RULES, group_by=NOTIFY_GROUP_BY, policy: NotifyPolicy = NotifyPolicy(),
                        lateness: str = "1 minute") -> DataFrame:
    """Stateful stream of notifications; write it with the ``append`` output mode. States later than ``lateness`` are ignored."""
    def carry_on(key, batches, state):
        import pandas as pd

        ahead, group = {}, None
        if state.exists:
            ticks, counts, fingerprints, *stored = state.get
            ahead = {t: (n, f) for t, n, f in zip(ticks, counts, fingerprints, strict=True)}
            group = None if stored[0] is None else OpenGroup(*stored)
        for rows in batches:
            rows = rows[rows["alerts"] > 0]
            for tick, alerts, series in zip(*(rows[c].tolist() for c in ("at", "alerts", "fingerprint")), strict=True):
                count, fingerprint = ahead.get(tick, (0, 0))
                ahead[tick] = (count + alerts, fingerprint ^ series)
        now = state.getCurrentWatermarkMs() * 1000
        due = [(t, *ahead.pop(t)) for t in sorted(ahead) if t <= now]
        group, messages = advance_group(group, due, now, policy)
        if group or ahead:
            state.update((list(ahead), [n for n, _ in ahead.values()], [f for _, f in ahead.values()], *(group or CLOSED)))
            wake = min([*ahead, *([group.flush_at] if group else [])])
            state.setTimeoutTimestamp(-(-wake // 1000))
        elif state.exists:
            state.remove()
        yield pd.DataFrame([(*key, *m) for m in messages], columns=[*group_by, "at", "alerts", "reason"])

    sets = firing_sets(states, rules, group_by).withColumn("tick", F.timestamp_micros("at")).withWatermark("tick", lateness)
    return as_notifications(sets.groupBy(*group_by).applyInPandasWithState(
        carry_on, message_schema(group_by), GROUP_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout), group_by)


def run_notification_stream(states: DataFrame, sink_path: str, checkpoint_path: str, **options) -> None:
    """Drain the available states into a Parquet sink of notifications (exactly once with the checkpoint)."""
    run_available(notification_stream(states, **options).writeStream.format("parquet").option("path", sink_path)
                  .option("checkpointLocation", checkpoint_path).outputMode("append"))
