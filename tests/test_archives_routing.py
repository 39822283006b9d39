import datetime as dt
import io
import zipfile

from telemetra.operators import routing as R
from telemetra.sources.archives import expand_archives, expand_entries, pack_archives


def make_zip(entries, flag_utf8=True):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in entries:
            zf.writestr(name, data)
    return buf.getvalue()


def test_expand_pack_round_trip_and_rejects(spark):
    good = make_zip([("root/", b""), ("root/a.txt", b"hello"), ("root/sub/b.bin", b"\x00\x01"), ("__MACOSX/x", b"z"),
                     ("root/empty.txt", b""), ("root/a.txt", b"again"), ("../evil", b"x"), ("/abs", b"y"), ("root/한글.txt", b"k")])
    # Deliberately damaged archives, made up for the test.
    truncated = good[: len(good) // 2]
    rows = [(1, "a.zip", dt.datetime(2026, 1, 1), good), (2, "b.ZIP", dt.datetime(2026, 1, 1), truncated),
            (3, "c.zip", dt.datetime(2026, 1, 1), b"not a zip")]
    up = spark.createDataFrame(rows, "archive_id bigint, file_name string, uploaded_at timestamp, content binary")
    files = {(r.archive_id, r.path): bytes(r.content) for r in expand_archives(up).collect()}
    assert files == {(1, "root/a.txt"): b"again", (1, "root/sub/b.bin"): b"\x00\x01", (1, "root/empty.txt"): b"",
                     (1, "root/한글.txt"): b"k"}
    reasons = {(r.archive_id, r.path): r.reason for r in expand_entries(up).collect() if r.reason}
    assert reasons[(1, "../evil")] and reasons[(1, "/abs")]
    assert any(k[0] == 2 for k in reasons) and any(k[0] == 3 for k in reasons)
    packed = pack_archives(expand_archives(up)).collect()
    assert len(packed) == 1 and packed[0].entries == 4
    back = spark.createDataFrame([(1, "x.zip", dt.datetime(2026, 1, 1), bytes(packed[0].content))],
                                 "archive_id bigint, file_name string, uploaded_at timestamp, content binary")
    assert {(r.archive_id, r.path): bytes(r.content) for r in expand_archives(back).collect()} == files


def test_route_device_messages(spark):
    # Made-up device records for the test, including deliberately invalid payloads.
    rows = [("site-1-2-2c_cf_67_df_76_88-temp", '{"v":1}'), ("site-1-2-2c_cf_67_df_76_88-temp-a", '{"v":1}'),
            ("site-1-2-2C_CF_67_DF_76_88-hum", '{"v":1,"v":2}'), ("site-1-2-2c_cf_67_df_76_88-temp", "{v:1}"),
            ("site-1-2-2c_cf_67_df_76_88-temp", '{"v":1,}'), ("site-1-2-2c_cf_67_df_76_88-temp", ""),
            ("site-1-2-2c_cf_67_df_76_88-pwr", "42"), ("bad-topic", '{"v":1}'), ("site-1-2-2c_cf_67_df_76_88-temp", None)]
    df = spark.createDataFrame([(t, 0, i, None, v, dt.datetime(2026, 1, 1)) for i, (t, v) in enumerate(rows)],
                               "topic string, partition int, offset bigint, key string, value string, timestamp timestamp")
    got = {r.offset: (r.destination, r.message) for r in R.route_device_messages(df).collect()}
    assert got == {0: ("/come-out/2c_cf_67_df_76_88", '{"temp":{"v":1}}'),
                   2: ("/come-out/2C_CF_67_DF_76_88", '{"hum":{"v":1,"v":2}}'),
                   6: ("/come-out/2c_cf_67_df_76_88", '{"pwr":42}')}


def test_subscription_sets_and_fanout(spark):
    t = dt.datetime(2026, 1, 1)
    msgs = spark.createDataFrame([("u", 1, t, "[a, b]"), ("u", 2, t + dt.timedelta(hours=1), "c"),
                                  ("v", 1, t, " [ a ,b ] "), ("w", 1, t, "[]"), ("x", 1, t, "a,,b,,")],
                                 "user_id string, seq bigint, ts timestamp, message string")
    sets = {}
    for r in R.subscription_sets(msgs).collect():
        sets.setdefault(r.user_id, set()).add(r.device)
    assert sets == {"u": {"c"}, "v": {"[ a", "b ]"}, "w": {""}, "x": {"a", "", "b"}}
    routed = spark.createDataFrame([("s-1-2-a-temp", 0, 0, "{}", t + dt.timedelta(minutes=30), "a"),
                                    ("s-1-2-a-temp", 0, 1, "{}", t + dt.timedelta(hours=2), "a"),
                                    ("s-1-2-c-temp", 0, 2, "{}", t + dt.timedelta(hours=2), "c")],
                                   "topic string, partition int, offset bigint, message string, timestamp timestamp, device string")
    got = sorted((r.user_id, r.offset) for r in R.subscription_fanout(routed, msgs).collect())
    assert got == [("u", 0), ("u", 2), ("x", 0), ("x", 1)]


def test_scan_objects_lists_recursively(spark, tmp_path):
    from telemetra.sources.media import scan_objects

    (tmp_path / "a" / "b").mkdir(parents=True)
    (tmp_path / "a" / "x.json").write_bytes(b'{"k": 1}')
    (tmp_path / "a" / "b" / "y.jpg").write_bytes(b"\xff\xd8")
    rows = {r.path.rsplit("/", 1)[-1]: bytes(r.content) for r in scan_objects(spark, str(tmp_path)).collect()}
    assert rows == {"x.json": b'{"k": 1}', "y.jpg": b"\xff\xd8"}
    only_json = scan_objects(spark, str(tmp_path), "*.json").collect()
    assert [r.path.rsplit("/", 1)[-1] for r in only_json] == ["x.json"]


def test_subscription_intervals_across_days(spark):
    from telemetra.operators.routing import subscription_intervals

    d = dt.datetime(2026, 1, 1)
    msgs = spark.createDataFrame([
        ("u", 5, d + dt.timedelta(hours=1), "a"),
        ("u", 3, d + dt.timedelta(days=1, hours=2), "b"),   # lower seq later: never in force
        ("u", 7, d + dt.timedelta(days=3), "c"),
        ("u", 6, d + dt.timedelta(days=3), "x"),            # same time, lower seq
        ("v", 1, d + dt.timedelta(days=2), "a"),
    ], "user_id string, seq bigint, ts timestamp, message string")
    got = sorted((r.user_id, r.device, r.valid_from, r.valid_to) for r in subscription_intervals(msgs).collect())
    assert got == [("u", "a", d + dt.timedelta(hours=1), d + dt.timedelta(days=3)),
                   ("u", "c", d + dt.timedelta(days=3), None),
                   ("v", "a", d + dt.timedelta(days=2), None)]
