"""Device message routing and session subscriptions.

Topics look like ``{site}-{floor}-{line}-{mac}-{channel}``. A record is routed
when its topic fully matches the device pattern and splits on '-' into exactly
five parts; its payload must be one strict JSON text. The routed message is
``{"<channel>": <payload>}`` sent to ``/come-out/<mac>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.functions.jsontext import allow_repeated_keys, is_json
from telemetra.functions.timefmt import floor_time

# The device topic pattern (site, floor, line, mac as six hex pairs joined by '_', channel).
DEVICE_TOPIC_PATTERN = r"^([A-Za-z0-9]+)-([0-9]+)-([0-9]+)-([0-9A-Za-z]{2}_){5}([0-9A-Za-z]{2})-([A-Za-z0-9_-]+)$"
DESTINATION_PREFIX = "/come-out/"


def route_device_messages(records: DataFrame, prefix: str = DESTINATION_PREFIX) -> DataFrame:
    """Kept records with their destination and wrapped message (topic order kept by key)."""
    parts = F.split(F.col("topic"), "-")
    candidates = allow_repeated_keys(records).where(F.col("topic").rlike(DEVICE_TOPIC_PATTERN) & (F.size(parts) == 5))
    valid = candidates.where(is_json(F.col("value")))
    p = F.split(F.col("topic"), "-")
    return valid.select(
        "topic", "partition", "offset",
        F.concat(F.lit(prefix), F.element_at(p, 4)).alias("destination"),
        F.concat(F.lit('{"'), F.element_at(p, 5), F.lit('":'), F.col("value"), F.lit("}")).alias("message"),
        F.col("timestamp"),
        F.element_at(p, 4).alias("device"),
    )


def subscription_remainder(message: "F.Column") -> "F.Column":
    """A subscription message without its surrounding '[' and ']' (removed only when both are present)."""
    bracketed = message.startswith("[") & message.endswith("]") & (F.length(message) >= 2)
    return F.when(bracketed, message.substr(F.lit(2), F.length(message) - 2)).otherwise(message)


def subscription_pieces(remainder: "F.Column") -> "F.Column":
    """Device ids of a message remainder.

    The remainder is split on ','. Trailing pieces that are empty before trimming are
    dropped, but an empty remainder gives one empty piece. Each piece is then trimmed
    of characters up to U+0020.
    """
    kept = F.regexp_replace(remainder, r",+\z", "")
    pieces = F.when(remainder == "", F.array(F.lit(""))).when(kept == "", F.array().cast("array<string>")).otherwise(F.split(kept, ",", -1))
    return F.transform(pieces, lambda s: F.regexp_replace(s, r"^[\x00-\x20]+|[\x00-\x20]+\z", ""))


def subscription_sets(messages: DataFrame) -> DataFrame:
    """Each user's current devices: the message with the greatest ``seq`` replaces all earlier ones."""
    latest = messages.groupBy("user_id").agg(F.max_by(F.struct("seq", "message"), F.col("seq")).alias("m"))
    m = latest.select("user_id", F.col("m.seq").alias("seq"), F.col("m.message").alias("_msg"))
    devices = subscription_pieces(subscription_remainder(F.col("_msg")))
    return m.select("user_id", "seq", F.explode(devices).alias("device")).select(
        "user_id", "device", "seq"
    ).distinct()


def subscription_history(messages: DataFrame) -> DataFrame:
    """Per user: the last message, all messages in ``seq`` order joined by ' | ', count and max seq."""
    return messages.groupBy("user_id").agg(
        F.max_by("message", "seq").alias("last_message"),
        F.expr("listagg(message, ' | ') WITHIN GROUP (ORDER BY seq)").alias("all_messages"),
        F.count(F.lit(1)).alias("messages"),
        F.max("seq").alias("max_seq"),
    )


def subscription_intervals(messages: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """When each user's subscription is in force.

    At time ``τ`` a user's subscription is its message with the greatest ``seq``
    among those with ``ts <= τ``. A message takes effect at its ``ts`` when its
    ``seq`` beats every earlier one, and lasts until the next message that does.
    Returns ``(user_id, device, valid_from, valid_to)`` with ``valid_to`` NULL
    for the open interval.

    Windows run per user *and* day, so one very active user is split over many
    tasks: the greatest ``seq`` of earlier days and the first change of later
    days come from per-day summaries (one row per user and day).
    """
    from pyspark.sql import Window

    per_ts = messages.groupBy("user_id", "ts").agg(F.max_by(F.struct("seq", "message"), F.col("seq")).alias("m"))
    per_ts = per_ts.withColumn("_d", F.floor(F.unix_micros(F.col("ts")) / F.lit(bucket_seconds * 1_000_000)).cast("bigint"))
    by_user = Window.partitionBy("user_id").orderBy("_d")
    days = per_ts.groupBy("user_id", "_d").agg(F.max("m.seq").alias("_day_max")).withColumn(
        "_before", F.max("_day_max").over(by_user.rowsBetween(Window.unboundedPreceding, -1))
    )
    in_day = Window.partitionBy("user_id", "_d").orderBy("ts")
    prior = F.greatest(F.col("_before"), F.max(F.col("m.seq")).over(in_day.rowsBetween(Window.unboundedPreceding, -1)))
    effective = per_ts.join(days.select("user_id", "_d", "_before"), ["user_id", "_d"], "inner").withColumn(
        "_prior", prior
    ).where(F.col("_prior").isNull() | (F.col("m.seq") > F.col("_prior")))
    firsts = effective.groupBy("user_id", "_d").agg(F.min("ts").alias("_first")).withColumn(
        "_next_day", F.first("_first", ignorenulls=True).over(by_user.rowsBetween(1, Window.unboundedFollowing))
    )
    eff = effective.join(firsts.select("user_id", "_d", "_next_day"), ["user_id", "_d"], "inner").select(
        "user_id", F.col("ts").alias("valid_from"),
        F.coalesce(F.lead("ts").over(in_day), F.col("_next_day")).alias("valid_to"),
        F.col("m.message").alias("_msg"),
    )
    devices = subscription_pieces(subscription_remainder(F.col("_msg")))
    return eff.select("user_id", "valid_from", "valid_to", F.explode(F.array_distinct(devices)).alias("device"))


def subscription_fanout(routed: DataFrame, messages: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Deliver routed messages to every user subscribed to the device at the record time.

    Closed subscription intervals are copied into the days they span and joined
    to messages on ``(device, day)``, so a message only meets intervals of its own
    device and day. Each user has at most one open interval (its newest
    effective message); those join on the device with ``valid_from <= τ`` and
    are almost all real deliveries. No bound is collected to the driver.
    """
    iv = subscription_intervals(messages)
    width = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(bucket_seconds))
    closed = iv.where(F.col("valid_to").isNotNull()).select(
        "user_id", "device", "valid_from", "valid_to",
        F.explode(F.sequence(floor_time(F.col("valid_from"), bucket_seconds),
                             floor_time(F.col("valid_to"), bucket_seconds), width)).alias("_day"),
    )
    msgs = routed.select("topic", "partition", "offset", "message", "timestamp", "device")
    by_day = msgs.withColumn("_day", floor_time(F.col("timestamp"), bucket_seconds)).join(
        closed, ["device", "_day"], "inner"
    ).where((F.col("timestamp") >= F.col("valid_from")) & (F.col("timestamp") < F.col("valid_to")))
    open_ended = msgs.join(iv.where(F.col("valid_to").isNull()), "device", "inner").where(
        F.col("timestamp") >= F.col("valid_from")
    )
    cols = ["user_id", "topic", "partition", "offset", "message"]
    return by_day.select(*cols).unionByName(open_ended.select(*cols))
