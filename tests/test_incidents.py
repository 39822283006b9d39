import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from telemetra.operators import alerts as A
from telemetra.streaming.alerts import run_alert_state_stream

T0 = dt.datetime(2026, 4, 1)
LAST = 240
END = "2026-04-01 04:00:00"


def breaches(spark):
    """Made-up evaluations of two rules; some ticks are missing and one series stops reporting early."""
    rnd, rows = random.Random(8), []
    for rule in ("CPUHighWarning", "HostDown"):
        for series in ("a", "b", "stops"):
            high = False
            for k in range(100 if series == "stops" else LAST + 1):
                high ^= rnd.random() < 0.08
                if k == 0 or rnd.random() > 0.1:
                    rows.append((rule, series, T0 + dt.timedelta(minutes=k), rnd.random(), high))
    df = spark.createDataFrame(rows, "rule string, series string, tick timestamp, value double, condition boolean")
    return rows, df.withColumn("labels", F.create_map(F.lit("instance"), F.col("series")))


def walk(rows):
    """Incidents found by stepping through each series' ticks."""
    rules = {r.name: r for r in A.HOST_RULES}
    found = set()
    for rule, series in {r[:2] for r in rows}:
        at = {r[2]: r[3:] for r in rows if r[:2] == (rule, series)}
        state, since, pending, run = "Normal", None, None, None
        for k in range(LAST + 1):
            t = T0 + dt.timedelta(minutes=k)
            value, high = at.get(t, (None, None))
            minutes = (t - since).total_seconds() / 60 if since else 0
            if high is not None:
                if state == "Normal" and high:
                    state, since, pending = "Pending", t, t
                elif state == "Pending" and not high:
                    state = "Normal"
                elif state == "Pending" and minutes >= rules[rule].pending_minutes:
                    state, run = "Alerting", {"pending": pending, "start": t, "values": []}
                elif state == "Alerting" and not high:
                    state, since = "Recovering", t
                elif state == "Recovering" and high:
                    state = "Alerting"
                elif state == "Recovering" and minutes >= rules[rule].keep_firing_minutes:
                    state = "Normal"
            if run and state == "Normal":
                found.add((rule, series, run["pending"], run["start"], t, (min if rule == "HostDown" else max)(run["values"])))
                run = None
            elif run and value is not None:
                run["values"].append(value)
        if run:
            found.add((rule, series, run["pending"], run["start"], None, (min if rule == "HostDown" else max)(run["values"])))
    return found


def test_incidents_equal_a_walk_over_the_ticks(spark):
    rows, df = breaches(spark)
    got = A.incidents(A.alert_states(df, END)).collect()
    expected = walk(rows)
    assert len(got) == len(expected) > 3
    assert {(r["rule"], r["series"], r["pending_since"], r["started_at"], r["resolved_at"], r["peak"]) for r in got} == expected
    assert {r["severity"] for r in got if r["rule"] == "HostDown"} == {"critical"}


def test_streamed_states_go_on_after_a_series_stops(spark):
    _, df = breaches(spark)
    work = tempfile.mkdtemp(prefix="incidents-")
    A.on_every_tick(df, END).select("rule", "series", "tick", "condition").write.parquet(f"{work}/evaluations")
    stream = spark.readStream.schema("rule string, series string, tick timestamp, condition boolean").parquet(f"{work}/evaluations")
    run_alert_state_stream(stream, f"{work}/states", f"{work}/checkpoint")
    columns = ["rule", "series", "tick", "state"]
    assert sorted(spark.read.parquet(f"{work}/states").select(columns).collect()) == sorted(A.alert_states(df, END).select(columns).collect())


def test_targets_join_on_the_exact_instance(spark):
    alerts = spark.createDataFrame([({"instance": "h1"},), ({"instance": "H1"},), ({"job": "x"},)], "labels map<string,string>")
    targets = spark.createDataFrame([("h1", "db", None), ("h1", "db", None), ("h2", "web", "prod"), (None, "web", "prod")],
                                    "instance string, role string, env string")
    got = {r["instance"]: (r["role"], r["env"]) for r in A.with_target(alerts, targets).collect()}
    assert got == {"h1": ("db", None), "H1": (None, None), "": (None, None)}


def test_alerts_during_failed_evaluations(spark):
    rows, df = breaches(spark)
    failed = [T0 + dt.timedelta(minutes=k) for k in range(90, 115)]
    kept = [r for r in rows if r[2] not in failed]
    lost = [(rule, series, t, 0.0, True) for rule, series in {r[:2] for r in rows} for t in failed]
    wanted = set()
    for rule, series, pending, start, end, _ in walk(kept + lost):
        def within(group):
            return sum(r[:2] == (rule, series) and r[4] and pending <= r[2] and (end is None or r[2] < end) for r in group)

        if within(lost):
            wanted.add((rule, series, pending, start, end, within(lost), within(kept)))
    ticks = F.array(*(F.lit(t) for t in failed))
    evaluated = A.with_failures(df, ticks)
    found = A.failure_incidents(evaluated, A.incidents(A.alert_states(evaluated, END)))
    assert {tuple(r) for r in found.collect()} == wanted and any(w[-1] == 0 for w in wanted)
    none = A.with_failures(df, F.array().cast("array<timestamp>"))
    assert A.failure_incidents(none, A.incidents(A.alert_states(none, END))).isEmpty()
