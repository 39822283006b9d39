import datetime as dt
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from telemetra.operators import alerts as A
from telemetra.streaming.alerts import run_alert_state_stream

T0 = dt.datetime(2026, 4, 1)


def test_stream_states_equal_batch_across_restart(spark):
    rnd = random.Random(21)
    rows = []
    for series in ("a", "b", "c"):
        c = False
        for k in range(90):
            if rnd.random() < 0.2:
                c = not c
            if rnd.random() > 0.1 or k == 0:
                rows.append(("CPUHighWarning", series, T0 + dt.timedelta(minutes=k), c))
    src, work = tempfile.mkdtemp(prefix="evals-"), tempfile.mkdtemp(prefix="alerts-")
    schema = pa.schema([("rule", pa.string()), ("series", pa.string()), ("tick", pa.timestamp("us", tz="UTC")), ("condition", pa.bool_())])

    def write(chunk, name):
        pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in chunk], schema), os.path.join(src, name))

    cut1, cut2 = [r for r in rows if r[2] < T0 + dt.timedelta(minutes=30)], [r for r in rows if r[2] >= T0 + dt.timedelta(minutes=30)]
    write(cut1, "evals-0.parquet")
    def stream():
        return spark.readStream.schema("rule string, series string, tick timestamp, condition boolean").parquet(src)

    sink, ck = f"{work}/states", f"{work}/ck"
    run_alert_state_stream(stream(), sink, ck)
    write(cut2, "evals-1.parquet")
    run_alert_state_stream(stream(), sink, ck)
    got = {(r.rule, r.series, r.tick): r.state for r in spark.read.parquet(sink).collect()}
    b = spark.createDataFrame(rows, "rule string, series string, tick timestamp, condition boolean").withColumn(
        "value", F.lit(1.0)).withColumn("labels", F.create_map(F.lit("s"), F.col("series")))
    last = max(r[2] for r in rows)
    expected = {(r.rule, r.series, r.tick): r.state for r in A.alert_states(b, last.strftime("%Y-%m-%d %H:%M:%S")).collect()}
    lasts = {}
    for r in rows:
        lasts[r[1]] = max(lasts.get(r[1], r[2]), r[2])
    expected = {k: v for k, v in expected.items() if k[2] <= lasts[k[1]]}
    assert got == expected
