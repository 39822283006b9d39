import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from telemetra.streaming.routing import fanout_stream

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
MSG = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()), ("key", pa.string()),
                 ("value", pa.string()), ("timestamp", pa.timestamp("us", tz="UTC"))])
SUB = pa.schema([("user_id", pa.string()), ("seq", pa.int64()), ("ts", pa.timestamp("us", tz="UTC")), ("message", pa.string())])


def test_fanout_rereads_subscriptions_each_batch(spark):
    src, subs, out = (tempfile.mkdtemp(prefix=p) for p in ("devmsgs-", "subs-", "fanout-"))
    topic = "site-1-2-aa_bb_cc_dd_ee_ff-temp"

    def messages(name, offset, minutes):
        rows = [dict(topic=topic, partition=0, offset=offset, key=None, value='{"v": 1}', timestamp=T0 + dt.timedelta(minutes=minutes))]
        pq.write_table(pa.Table.from_pylist(rows, MSG), os.path.join(src, name))

    def subscriptions(rows):
        pq.write_table(pa.Table.from_pylist(rows, SUB), os.path.join(subs, "subscription_messages.parquet"))

    def read_subs():
        return spark.read.parquet(os.path.join(subs, "subscription_messages.parquet"))

    def stream():
        schema = "topic string, partition int, offset bigint, key string, value string, timestamp timestamp"
        return spark.readStream.schema(schema).parquet(src)

    subscriptions([dict(user_id="u1", seq=1, ts=T0, message="[aa_bb_cc_dd_ee_ff]")])
    messages("m-0.parquet", 0, 10)
    fanout_stream(spark, stream(), read_subs, out, os.path.join(out, "_ck"))
    subscriptions([dict(user_id="u1", seq=1, ts=T0, message="[aa_bb_cc_dd_ee_ff]"),
                   dict(user_id="u2", seq=1, ts=T0 + dt.timedelta(minutes=15), message="aa_bb_cc_dd_ee_ff")])
    messages("m-1.parquet", 1, 20)
    fanout_stream(spark, stream(), read_subs, out, os.path.join(out, "_ck"))
    got = sorted((r.user_id, r.offset) for r in spark.read.parquet(out).collect())
    assert got == [("u1", 0), ("u1", 1), ("u2", 1)]
