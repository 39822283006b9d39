"""Streaming alert states: the same state machine as the batch form, kept across micro-batches.

Input is a stream of rule evaluations ``(rule, series, tick, condition)``. State per
rule and series is ``(state, since, last tick)``, stored in the query's state store,
so a restarted query resumes where it stopped. Each micro-batch emits one row per
tick from the previous tick up to the newest one; ticks without an evaluation, or
with a null condition, keep the previous state, as in batch. Null conditions thus carry a
series that stopped reporting to the newest tick. Evaluations older than the
stored tick cannot change the past and are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout

from telemetra.operators.alerts import HOST_RULES

OUTPUT_SCHEMA = "rule string, series string, tick timestamp, state string"
STATE_SCHEMA = "state string, since timestamp, last_tick timestamp"


def alert_state_stream(evaluations: DataFrame, step_seconds: int = 60, rules=HOST_RULES) -> DataFrame:
    """Stateful stream of alert states; write it with the ``append`` output mode."""
    pending = {r.name: r.pending_minutes * 60 for r in rules}
    keep = {r.name: r.keep_firing_minutes * 60 for r in rules}

    def advance(key, batches, group_state):
        import pandas as pd

        rule, series = key
        step = pd.Timedelta(seconds=step_seconds)
        if group_state.exists:
            state, since, last_tick = group_state.get
            since = pd.Timestamp(since) if since is not None else None
            last_tick = pd.Timestamp(last_tick)
        else:
            state, since, last_tick = "Normal", None, None
        rows = pd.concat(list(batches)) if batches is not None else None
        out = []
        if rows is not None and len(rows):
            rows = rows.sort_values("tick")
            conds = {}
            for t, c in zip(rows["tick"], rows["condition"]):
                t = pd.Timestamp(t)
                if last_tick is None or t > last_tick:
                    conds[t] = None if pd.isna(c) else bool(c)
            if conds:
                t = min(conds) if last_tick is None else last_tick + step
                end = max(conds)
                while t <= end:
                    c = conds.get(t)
                    if c is not None:
                        elapsed = (t - since).total_seconds() if since is not None else 0.0
                        if state == "Normal" and c:
                            state, since = "Pending", t
                        elif state == "Pending":
                            if not c:
                                state = "Normal"
                            elif elapsed >= pending[rule]:
                                state = "Alerting"
                        elif state == "Alerting" and not c:
                            state, since = "Recovering", t
                        elif state == "Recovering":
                            if c:
                                state = "Alerting"
                            elif elapsed >= keep[rule]:
                                state = "Normal"
                    out.append((rule, series, t, state))
                    t = t + step
                last_tick = end
                group_state.update((state, since.to_pydatetime() if since is not None else None,
                                    last_tick.to_pydatetime()))
        yield pd.DataFrame(out, columns=["rule", "series", "tick", "state"])

    return evaluations.select("rule", "series", "tick", "condition").groupBy("rule", "series").applyInPandasWithState(
        advance, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def run_alert_state_stream(evaluations: DataFrame, sink_path: str, checkpoint_path: str, step_seconds: int = 60) -> None:
    """Drain available evaluations into a Parquet sink of states (exactly-once with the checkpoint)."""
    from telemetra.streaming.stores import run_available

    states = alert_state_stream(evaluations, step_seconds)
    run_available(states.writeStream.format("parquet").option("path", sink_path)
                  .option("checkpointLocation", checkpoint_path).outputMode("append"))
