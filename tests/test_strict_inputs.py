"""Inputs at the edge of what is accepted, and stores fed in several batches. All records are made up for the test."""

import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F

from telemetra.functions.jsontext import allow_repeated_keys, is_json
from telemetra.operators.online import materialize_online
from telemetra.operators.routing import subscription_sets
from telemetra.operators.validation import validate_rows
from telemetra.sources.archives import expand_entries
from telemetra.sources.events import decode_events, publish_messages

RECORD = "partition int, offset bigint, key string, value string, timestamp timestamp"
T0 = dt.datetime(2026, 3, 5)


def records(spark, values, hour=0):
    return spark.createDataFrame([(0, hour * 100 + i, None, v, T0 + dt.timedelta(hours=hour)) for i, v in enumerate(values)], RECORD)


def test_only_one_whole_json_value_counts(spark):
    good = ['{"a":1}', ' {"a":1,"a":2} ', "[]", "42", '"x"', "null"]
    bad = ['{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1},"x":{"b":2}', "{'a':1}", "{a:1}", '{"a":1,}', "", " ", None, "1,2"]
    df = allow_repeated_keys(spark.createDataFrame([(x,) for x in good + bad], "v string"))
    assert [r[0] for r in df.select(is_json(F.col("v"))).collect()] == [True] * len(good) + [False] * len(bad)


def test_decoding_drops_what_is_not_one_object(spark):
    values = ['{"event_id":"a"}', '{"event_id":"b"} xyz', '{"event_id":"c"}{"event_id":"d"}', "{'event_id':'e'}"]
    assert [r.event_id for r in decode_events(records(spark, values)).collect()] == ["a"]


def test_published_blocks_are_json(spark):
    values = ['{"event_id":"a","sensor_data":"o\\"ff","media_data":{"x":[1]}}']
    out = allow_repeated_keys(publish_messages(records(spark, values))).select("value", is_json(F.col("value")).alias("ok")).first()
    assert out.ok and '"sensor_data":"o\\"ff"' in out.value and '"media_data":{"x":[1]}' in out.value


def test_subscription_of_only_commas_has_no_device(spark):
    rows = [("a", "[,]"), ("b", ","), ("c", "x, "), ("d", "x,,"), ("e", "[]"), ("f", ",x")]
    found = subscription_sets(spark.createDataFrame([(u, 1, T0, m) for u, m in rows], "user_id string, seq bigint, ts timestamp, message string"))
    assert {(r.user_id, r.device) for r in found.collect()} == {("c", "x"), ("c", ""), ("d", "x"), ("e", ""), ("f", ""), ("f", "x")}


def test_line_separators_are_content_of_a_name(spark):
    rows = spark.createDataFrame([("\u0085", 5), ("\u2028", 5), (" \n", 5), ("\n", 5)], "name string, age int")
    assert [r.valid for r in validate_rows(rows).collect()] == [True, True, False, False]


def test_every_entry_of_a_damaged_archive_is_rejected(spark):
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w") as z:
        for name in ("r/a.txt", "r/b.txt", "r/c.txt"):
            z.writestr(name, name * 20)
    broken = held.getvalue().replace(b"r/b.txt" * 20, b"?" * 140)
    found = expand_entries(spark.createDataFrame([(1, broken), (2, held.getvalue())], "archive_id bigint, content binary")).collect()
    assert sorted((r.archive_id, r.path, r.reason is None) for r in found) == [
        (i, f"r/{x}.txt", i == 2) for i in (1, 2) for x in "abc"]


def test_online_store_loads_only_newer_rows_and_answers_for_earlier_ends(spark, tmp_path):
    from telemetra.operators.features import VIEWS, FEATURE_TYPES

    def views(hours):
        return {v.name: spark.createDataFrame([("V", T0 + dt.timedelta(hours=h)) for h in hours], "vehicle_id string, event_timestamp timestamp")
                .select("*", *(F.lit(None).cast(FEATURE_TYPES[f]).alias(f) for f in v.feature_names)) for v in VIEWS}

    def newest(hours, end):
        return {r.event_timestamp for r in materialize_online(spark, views(hours), str(tmp_path), end).collect()}

    assert newest([1, 2, 9], "2026-03-05T03:00:00Z") == {T0 + dt.timedelta(hours=2)}
    assert newest([9], "2026-03-05T10:00:00+00:00") == {T0 + dt.timedelta(hours=9)}
    assert newest([1, 2, 9], "2026-03-05 01:30:00") == {T0 + dt.timedelta(hours=1)}
    assert newest([], "2026-03-05T11:00:00Z") == {T0 + dt.timedelta(hours=9)}
