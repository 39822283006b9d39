import datetime as dt

import pytest
from pyspark.sql import functions as F

from telemetra.operators import alerts as A
from telemetra.operators import metrics as M
from telemetra.plans import host_monitoring as HM

HOSTS, MINUTES = 12, 50


@pytest.fixture
def fleet(spark, tmp_path, monkeypatch):
    """Made-up samples of hosts that go down now and then, in small partitions."""
    monkeypatch.setattr(HM, "PARTITION_SAMPLES", 40)
    start = dt.datetime(2026, 4, 1, 0, 0, 30)
    rows = [("up", f'{{"job":"ubuntu-node","instance":"h{h}"}}', start + dt.timedelta(minutes=m), float((m // (h + 3)) % 3 > 0))
            for h in range(HOSTS) for m in range(MINUTES)]
    spark.createDataFrame(rows, "metric string, labels string, ts timestamp, value double").write.parquet(f"{tmp_path}/fleet_samples.parquet")
    spark.createDataFrame([("h1", "ubuntu-node", "db", "prod")], "instance string, job string, role string, env string").write.parquet(
        f"{tmp_path}/fleet_targets.parquet")
    return str(tmp_path)


def test_partitions_of_alert_states_follow_the_samples(spark, fleet, monkeypatch):
    found = HM.states(spark, fleet, A.HOST_RULES, "fleet_samples")
    assert found.rdd.getNumPartitions() == HOSTS * MINUTES // 40
    columns = ["rule", "series", "tick", "state", "value"]
    rows = {tuple(r) for r in found.select(columns).collect()}
    monkeypatch.setattr(HM, "partitions_for", lambda *_: None)
    assert rows == {tuple(r) for r in HM.states(spark, fleet, A.HOST_RULES, "fleet_samples").select(columns).collect()} and len(rows) > 1000


@pytest.fixture
def partitions_seen(monkeypatch):
    """The number of partitions of all states that incidents are found in."""
    seen, incidents = [], A.incidents
    monkeypatch.setattr(A, "incidents", lambda states: seen.append(states.rdd.getNumPartitions()) or incidents(states))
    return seen


def test_partitions_of_incidents_follow_the_samples(spark, fleet, partitions_seen):
    assert not HM.host_incidents_job(spark, fleet).isEmpty() and partitions_seen == [HOSTS * MINUTES // 40]


def test_partitions_of_failure_alerts_follow_the_samples(spark, fleet, partitions_seen):
    failed = F.array(*(F.lit(dt.datetime(2026, 4, 1, 0, m)) for m in range(20, 30)))
    assert not HM.alerts_on_failure(spark, fleet, failed).isEmpty() and partitions_seen == [HOSTS * MINUTES // 40]


def test_partitions_of_streamed_notifications_follow_the_samples(spark, fleet, monkeypatch):
    seen, alert_states = [], A.alert_states

    def recorded(*args, **options):
        found = alert_states(*args, **options)
        seen.append(found.rdd.getNumPartitions())
        return found

    monkeypatch.setattr(A, "alert_states", recorded)
    assert not HM.alert_notifications_streaming_job(spark, fleet).isEmpty() and seen == [HOSTS * MINUTES // 40]


def test_no_step_of_cpu_values_or_alert_states_leaves_its_partitions_to_their_compressed_size(spark):
    """Spark would merge the partitions of exchanges that it adds itself."""
    labels = F.create_map(F.lit("job"), F.lit("ubuntu-node"), F.lit("mode"), F.lit("idle"), F.lit("instance"), F.lit("h1"))
    rows = spark.range(9).select(F.timestamp_seconds("id").alias("tick"), F.lit("HostDown").alias("rule"), F.lit("s").alias("series"),
                                 F.lit(0.5).alias("value"), F.lit(0.5).alias("rate"), F.lit(True).alias("condition"), labels.alias("labels"))
    breaches = rows.localCheckpoint()
    failed = F.array(F.timestamp_seconds(F.lit(5)))
    for found in (M.cpu_usage_percent(breaches, 15), A.alert_states(breaches, "1970-01-01 00:01:00", partitions=15), A.with_failures(breaches, failed, 15)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "REPARTITION_BY_NUM" in plan and "ENSURE_REQUIREMENTS" not in plan
