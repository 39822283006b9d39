import datetime as dt
import random

from pyspark.sql import functions as F

from telemetra.operators.alerts import NotifyPolicy, alert_notifications
from telemetra.streaming import notifications as N
from telemetra.streaming.notifications import run_notification_stream

T0 = dt.datetime(2026, 4, 1)


def states(spark, rows):
    df = spark.createDataFrame(rows, "rule string, series string, tick timestamp, state string")
    return df.withColumn("labels", F.create_map(F.lit("hostname"), F.lit("h1")))


def test_first_after_wait_changes_after_interval_and_repeats(spark):
    rows = []
    for k in range(0, 300):
        t = T0 + dt.timedelta(minutes=k)
        rows.append(("CPUHighWarning", "a", t, "Alerting"))
        if 2 <= k < 4:
            rows.append(("CPUHighWarning", "b", t, "Alerting"))
    got = [(r.notified_at, r.alerts, r.reason) for r in
           alert_notifications(states(spark, rows)).orderBy("notified_at").collect()]
    assert got == [(T0 + dt.timedelta(seconds=30), 1, "first"),
                   (T0 + dt.timedelta(minutes=5, seconds=30), 1, "changed"),
                   (T0 + dt.timedelta(hours=4, minutes=5, seconds=30), 1, "repeat"),
                   (T0 + dt.timedelta(hours=5, seconds=30), 0, "resolved")]


def test_groups_are_separate_and_gaps_restart(spark):
    rows = [("CPUHighWarning", "a", T0 + dt.timedelta(minutes=k), "Alerting") for k in (0, 1, 2, 10, 11)]
    rows += [("MemoryHighWarning", "a", T0, "Alerting"), ("MemoryHighWarning", "a", T0 + dt.timedelta(minutes=1), "Normal")]
    got = sorted((r.alertname, r.notified_at, r.reason) for r in alert_notifications(states(spark, rows)).collect())
    assert got == [("CPUHighWarning", T0 + dt.timedelta(seconds=30), "first"),
                   ("CPUHighWarning", T0 + dt.timedelta(minutes=5, seconds=30), "resolved"),
                   ("CPUHighWarning", T0 + dt.timedelta(minutes=10, seconds=30), "first"),
                   ("CPUHighWarning", T0 + dt.timedelta(minutes=15, seconds=30), "resolved"),
                   ("MemoryHighWarning", T0 + dt.timedelta(seconds=30), "first"),
                   ("MemoryHighWarning", T0 + dt.timedelta(minutes=5, seconds=30), "resolved")]


def test_a_group_that_fires_again_before_its_flush_stays_open(spark):
    rows = [("CPUHighWarning", "a", T0 + dt.timedelta(minutes=k), "Alerting") for k in (0, 1, 3, 4, 5, 6)]
    got = [(r.notified_at, r.reason) for r in alert_notifications(states(spark, rows)).orderBy("notified_at").collect()]
    assert got == [(T0 + dt.timedelta(seconds=30), "first"), (T0 + dt.timedelta(minutes=5, seconds=30), "changed"),
                   (T0 + dt.timedelta(minutes=10, seconds=30), "resolved")]


def test_stream_sends_what_the_batch_form_sends_across_restarts(spark, tmp_path):
    rnd, policy = random.Random(5), NotifyPolicy(repeat_interval=900)
    rows, minutes = [], 600
    for rule, series in [(r, s) for r in ("CPUHighWarning", "MemoryHighWarning") for s in "abc"]:
        fires = False
        for k in range(minutes):
            fires ^= rnd.random() < (0.02 if k < 300 or rule[0] == "C" else 0.0)
            if k < 500 or series == "a":  # two series of each rule stop reporting
                rows.append((rule, series, T0 + dt.timedelta(minutes=k), "Alerting" if fires else "Normal"))
    table, sent = str(tmp_path / "states"), str(tmp_path / "sent")
    every = states(spark, rows)
    for part in range(3):
        k = F.floor((F.unix_seconds("tick") - int(T0.replace(tzinfo=dt.UTC).timestamp())) / 60)
        every.where(F.floor(k / 200) == part).coalesce(1).write.mode("append").parquet(table)
        run_notification_stream(spark.readStream.schema(every.schema).parquet(table), sent, str(tmp_path / "checkpoint"), policy=policy)
    until = T0 + dt.timedelta(minutes=minutes - 2)
    columns = ["alertname", "hostname", "notified_at", "alerts", "reason"]
    expected = sorted(map(tuple, alert_notifications(every, policy=policy).select(*columns).where(F.col("notified_at") < F.lit(until)).collect()))
    assert len({r[-1] for r in expected}) == 4
    assert sorted(map(tuple, spark.read.parquet(sent).select(*columns).collect())) == expected


def test_a_large_group_sends_one_row_per_task_and_tick_to_the_timelines(spark, monkeypatch):
    series, ticks, tasks = 300, 20, 3
    rows = [("HostDown", f"s{i}", T0 + dt.timedelta(minutes=k), "Alerting" if (i + k) % 3 and k < ticks - 1 else "Normal")
            for i in range(series) for k in range(ticks)]
    every = states(spark, rows).repartition(tasks, "series").localCheckpoint()
    firing = every.where("state = 'Alerting'").groupBy(F.unix_micros("tick").alias("at")).agg(F.count("*"), F.bit_xor(F.xxhash64("series")))
    expected = sorted(map(tuple, firing.collect()))

    def found():
        sets = N.firing_sets(every).localCheckpoint()
        total = sets.where("alerts > 0").groupBy("at").agg(F.sum("alerts"), F.bit_xor("fingerprint"))
        assert sorted(map(tuple, total.collect())) == expected
        newest = T0 + dt.timedelta(minutes=ticks - 1)  # nothing fires at it, but the watermark needs it
        assert sets.agg(F.timestamp_micros(F.max("at"))).first()[0] == newest
        return sets.count()

    assert found() == tasks * ticks
    monkeypatch.setattr(N, "MOST_SUMS", 1)  # sums passed on early still add up
    assert found() >= tasks * ticks
