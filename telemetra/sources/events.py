"""Vehicle event records: decoding, sensor projection, media split and re-publishing.

Records arrive as topic rows ``(partition, offset, key, value, timestamp)`` whose
``value`` is UTF-8 JSON. Decoding is JVM-side (``try_parse_json`` for validity,
``from_json`` into string fields that keep nested blocks as raw JSON), so the whole
path stays inside whole-stage code generation and scales with the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions.jsontext import (
    allow_repeated_keys,
    is_json,
    json_map,
    only_parsed,
    parse_object,
    parsed_ok,
    non_empty_container,
    non_empty_object,
    to_double,
    to_long,
)
from telemetra.functions.timefmt import iso_utc_text, parse_iso_utc, path_date
from telemetra.session import ensure_checkpoint_dir

ENVELOPE_SCHEMA = (
    "struct<event_id string, vehicle_id string, timestamp string, scenario string, "
    "sensor_data string, media_data string>"
)
SENSOR_FIELDS = ("speed", "acceleration", "obstacle_distance", "lidar_points")
# The five driving scenarios the event producer knows.
KNOWN_SCENARIOS = ("normal", "heavy_traffic", "pedestrian_nearby", "sensor_missing", "emergency_vehicle")
UNKNOWN_ID = "unknown"
DEFAULT_SCENARIO = "normal"


def record_order(timestamp: str = "timestamp", partition: str = "partition", offset: str = "offset") -> Column:
    """The order in which records were appended: broker time, then partition and offset."""
    return F.struct(F.col(timestamp).alias("t"), F.col(partition).alias("p"), F.col(offset).alias("o"))


def parse_event_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode topic rows, keeping the raw sensor and media blocks for later steps.

    Rows whose value is not a JSON object are dropped. Absent ids become
    ``'unknown'``, an absent scenario ``'normal'``; an absent or unparsable event
    time falls back to the record time and is flagged. ``keep`` names further columns to carry along.
    """
    parsed_ts = parse_iso_utc(F.col("_env.timestamp"))
    env = only_parsed(parse_object(F.when(is_json(F.col("value")), F.col("value")), ENVELOPE_SCHEMA), parsed_ok)
    return (
        allow_repeated_keys(records).select("partition", "offset", "timestamp", *keep, env.alias("_env"))
        .select(
            *keep,
            "partition",
            "offset",
            F.col("timestamp").alias("record_ts"),
            F.coalesce(F.col("_env.event_id"), F.lit(UNKNOWN_ID)).alias("event_id"),
            F.coalesce(F.col("_env.vehicle_id"), F.lit(UNKNOWN_ID)).alias("vehicle_id"),
            F.coalesce(F.col("_env.scenario"), F.lit(DEFAULT_SCENARIO)).alias("scenario"),
            F.coalesce(parsed_ts, F.col("timestamp")).alias("event_ts"),
            parsed_ts.isNull().alias("ts_from_record"),
            non_empty_object(F.col("_env.sensor_data")).alias("has_sensor"),
            non_empty_object(F.col("_env.media_data")).alias("has_media"),
            F.col("_env.sensor_data").alias("sensor_json"),
            F.col("_env.media_data").alias("media_json"),
        )
    )


def decode_events(records: DataFrame) -> DataFrame:
    """Typed event envelopes, one per readable record (redeliveries stay separate)."""
    return parse_event_records(records).select(
        "partition", "offset", "event_id", "vehicle_id", "scenario", "event_ts",
        "ts_from_record", "has_sensor", "has_media",
    )


def sensor_values(sensor_map: Column, aliases: dict[str, str] | None = None) -> list[Column]:
    """The four sensor fields from a parsed ``sensor_data`` object (``map<string,string>``).

    An absent key reads as 0, an explicit null stays NULL, numeric strings parse
    and other text is NULL; ``lidar_points`` truncates to an integer. ``aliases``
    maps a field to another key to read instead (for producers that name fields
    differently); by default only the canonical names are read.
    """
    m = sensor_map
    out = []
    for name in SENSOR_FIELDS:
        key = (aliases or {}).get(name, name)
        raw = m[key]
        value = to_long(raw) if name == "lidar_points" else to_double(raw)
        zero = F.lit(0).cast("bigint") if name == "lidar_points" else F.lit(0.0)
        out.append(F.when(F.map_contains_key(m, key), value).otherwise(zero).alias(name))
    return out


def _with_sensor_map(ev: DataFrame) -> DataFrame:
    """Decoded records with a non-empty ``sensor_data`` object, parsed once into ``_sensor``."""
    sensor = only_parsed(json_map(F.col("sensor_json")), lambda m: F.coalesce(F.size(m) > 0, F.lit(False)))
    return ev.select("*", sensor.alias("_sensor"))


def extract_sensor_readings(records: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """One row of sensor values per decoded record with a non-empty ``sensor_data``."""
    return _with_sensor_map(parse_event_records(records)).select(
        "partition", "offset", "vehicle_id", F.col("event_ts").alias("ts"),
        *sensor_values(F.col("_sensor"), aliases),
    )


def sensor_readings_with_order(records: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Sensor readings plus the record order needed to merge them into points."""
    return ordered_sensor_readings(parse_event_records(records), aliases)


def ordered_sensor_readings(ev: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """:func:`sensor_readings_with_order` of records that :func:`parse_event_records` has decoded."""
    return _with_sensor_map(ev).select(
        "vehicle_id", F.col("event_ts").alias("ts"),
        record_order("record_ts").alias("ord"),
        *sensor_values(F.col("_sensor"), aliases),
    )


def media_blocks(ev: DataFrame) -> DataFrame:
    """Explode decoded events into their non-empty ``images`` and ``audio`` blocks."""
    m = json_map(F.col("media_json"))
    cams = m["camera_frames"]
    audio = m["audio"]
    blocks = F.filter(
        F.array(
            F.struct(F.lit("images").alias("media_type"), cams.alias("payload"),
                     non_empty_container(cams).alias("keep")),
            F.struct(F.lit("audio").alias("media_type"), audio.alias("payload"),
                     non_empty_object(audio).alias("keep")),
        ),
        lambda b: b["keep"],
    )
    return ev.where("has_media").withColumn("_block", F.explode(blocks)).select(
        "*", F.col("_block.media_type").alias("media_type"), F.col("_block.payload").alias("payload")
    ).drop("_block")


def split_media(records: DataFrame) -> DataFrame:
    """An images row and an audio row per decoded event, each only when its block is non-empty."""
    return media_blocks(parse_event_records(records)).select(
        "partition", "offset", "media_type", "event_id", "vehicle_id", "scenario", "event_ts", "payload"
    )


def media_object_key(media_type: Column, vehicle_id: Column, event_ts: Column, event_id: Column) -> Column:
    """``{media_type}/{vehicle_id}/{yyyy}/{MM}/{dd}/{event_id}.json`` with the UTC event date."""
    return F.concat_ws("/", media_type, vehicle_id, path_date(event_ts), F.concat(event_id, F.lit(".json")))


def media_documents_with_order(records: DataFrame) -> DataFrame:
    """Media documents keyed by object key, with the record order that decides overwrites."""
    return ordered_media_documents(parse_event_records(records))


def ordered_media_documents(ev: DataFrame) -> DataFrame:
    """:func:`media_documents_with_order` of records that :func:`parse_event_records` has decoded."""
    return media_blocks(ev).select(
        media_object_key(F.col("media_type"), F.col("vehicle_id"), F.col("event_ts"), F.col("event_id")).alias("object_key"),
        "media_type", "vehicle_id", "event_id", "event_ts", "scenario", "payload",
        F.to_date("event_ts").alias("event_date"),
        record_order("record_ts").alias("ord"),
    )


def media_overwrites(records: DataFrame) -> DataFrame:
    """Per UTC day of ingest and kind: document writes, and how many were new, redelivered or replaced.

    A key's first write creates its document. Later writes of a record text that the key had before are
    redeliveries; those of a new text replace the document. So the first day of each key, and of each key and
    text, tells all counts, and no history of a key has to be sorted.
    """
    events = parse_event_records(records.withColumn("text_id", F.sha2("value", 256)), keep=("text_id",))
    writes = media_blocks(events).groupBy(
        "media_type",
        media_object_key(F.col("media_type"), F.col("vehicle_id"), F.col("event_ts"), F.col("event_id")).alias("object_key"),
        "text_id", F.to_date("record_ts").alias("run_date"),
    ).agg(F.count(F.lit(1)).alias("writes"))
    ensure_checkpoint_dir(records.sparkSession)
    writes = writes.checkpoint(eager=True)
    first_day = F.min("run_date").alias("run_date")
    none = F.lit(0).cast("bigint")
    texts = writes.groupBy("media_type", "object_key", "text_id").agg(first_day)
    keys = writes.groupBy("media_type", "object_key").agg(first_day)
    counted = [
        writes.select("run_date", "media_type", "writes", none.alias("texts"), none.alias("keys")),
        texts.select("run_date", "media_type", none.alias("writes"), F.lit(1).alias("texts"), none.alias("keys")),
        keys.select("run_date", "media_type", none.alias("writes"), none.alias("texts"), F.lit(1).alias("keys")),
    ]
    total = reduce(DataFrame.unionByName, counted).groupBy("run_date", "media_type").agg(
        *(F.sum(c).alias(c) for c in ("writes", "texts", "keys")))
    return total.select("run_date", "media_type", "writes", F.col("keys").alias("created"),
                        (F.col("writes") - F.col("texts")).alias("redelivered"),
                        (F.col("texts") - F.col("keys")).alias("replaced"))


def latest_media_documents(docs_with_order: DataFrame) -> DataFrame:
    """Keep the last document per object key in record order (a redelivery overwrites)."""
    cols = ["media_type", "vehicle_id", "event_id", "event_ts", "scenario", "payload", "event_date", "ord"]
    return (
        docs_with_order.groupBy("object_key")
        .agg(F.max_by(F.struct(*cols), F.col("ord")).alias("d"))
        .select("object_key", *[F.col(f"d.{c}").alias(c) for c in cols])
    )


def publish_messages(records: DataFrame) -> DataFrame:
    """Outgoing messages: one per event id (last in record order), keyed by vehicle.

    The value is a JSON object with the envelope fields, the event time as ISO-8601
    UTC with 'Z', and the received sensor and media blocks when present.
    """
    ev = parse_event_records(records).where(F.col("event_id") != F.lit(UNKNOWN_ID))
    latest = (
        ev.groupBy("event_id")
        .agg(F.max_by(F.struct("vehicle_id", "scenario", "event_ts", "sensor_json", "media_json"),
                      record_order("record_ts")).alias("e"))
        .select("event_id", "e.*")
    )
    head = F.to_json(F.struct(
        F.col("event_id"), F.col("vehicle_id"), F.col("scenario"), iso_utc_text(F.col("event_ts")).alias("timestamp")
    ))
    body = F.expr("substring(_head, 1, length(_head) - 1)")

    def block(name: str, text: Column) -> Column:
        quoted = F.regexp_extract(F.to_json(F.struct(text.alias("v"))), r'(?s)^\{"v":(.*)\}$', 1)
        return F.when(text.isNull(), "").otherwise(F.concat(F.lit(f',"{name}":'), F.when(is_json(text), text).otherwise(quoted)))

    extra = F.concat(block("sensor_data", F.col("sensor_json")), block("media_data", F.col("media_json")))
    return latest.withColumn("_head", head).select(
        "event_id", F.col("vehicle_id").alias("key"), F.concat(body, extra, F.lit("}")).alias("value")
    )


def write_messages(messages: DataFrame, sink_path: str, fmt: str = "json") -> None:
    """Write messages (``key``, ``value`` and any extra columns) to a file sink standing in for a topic."""
    messages.write.mode("overwrite").format(fmt).save(sink_path)


def vehicles_by_scenario(records: DataFrame, scenarios=KNOWN_SCENARIOS) -> DataFrame:
    """Vehicles seen per known scenario, all scenarios listed (empty when unseen).

    Vehicles are first reduced to distinct ``(scenario, vehicle)`` pairs with record
    counts (map-side combined), so a dominant scenario never ships raw records.
    """
    ev = parse_event_records(records).where(F.col("scenario").isin(list(scenarios)))
    pairs = ev.groupBy("scenario", "vehicle_id").agg(F.count(F.lit(1)).alias("n"))
    per = pairs.groupBy("scenario").agg(
        F.array_sort(F.collect_list("vehicle_id")).alias("vehicles"), F.sum("n").alias("records")
    )
    spark = records.sparkSession
    domain = spark.createDataFrame([(s,) for s in scenarios], "scenario string")
    return F.broadcast(domain).join(per, "scenario", "left").select(
        "scenario",
        F.coalesce(F.col("vehicles"), F.array().cast("array<string>")).alias("vehicles"),
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
    )


def event_quality(records: DataFrame, scenarios=KNOWN_SCENARIOS) -> DataFrame:
    """Counts of what decoding did to the topic records, one row per measure.

    Dropped records are split by reason (no value, text that is not JSON, JSON
    that is not an object); kept records count defaulted ids and scenarios,
    event times taken from the record, unknown scenario spellings and empty
    sensor or media blocks. One aggregate pass, combined map-side.
    """
    checked = allow_repeated_keys(records).select("value", is_json(F.col("value")).alias("_json"))
    r = checked.select("value", "_json", parse_object(F.when(F.col("_json"), F.col("value")), ENVELOPE_SCHEMA).alias("_env"))
    ok = parsed_ok(F.col("_env"))
    has_text = F.coalesce(F.col("value").rlike(r"\S"), F.lit(False))
    other_json = F.col("_json")
    parsed_ts = parse_iso_utc(F.col("_env.timestamp"))
    measures = [
        ("records", F.lit(True)),
        ("dropped_without_value", ~has_text),
        ("dropped_not_json", ~ok & has_text & ~other_json),
        ("dropped_not_object", ~ok & has_text & other_json),
        ("kept", ok),
        ("defaulted_event_id", ok & F.col("_env.event_id").isNull()),
        ("defaulted_vehicle_id", ok & F.col("_env.vehicle_id").isNull()),
        ("defaulted_scenario", ok & F.col("_env.scenario").isNull()),
        ("unknown_scenario", ok & F.col("_env.scenario").isNotNull() & ~F.col("_env.scenario").isin(list(scenarios))),
        ("event_time_from_record", ok & parsed_ts.isNull()),
        ("without_sensor_data", ok & ~non_empty_object(F.col("_env.sensor_data"))),
        ("without_media_data", ok & ~non_empty_object(F.col("_env.media_data"))),
    ]
    counts = r.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(name) for name, c in measures])
    return counts.unpivot([], [name for name, _ in measures], "measure", "records")
