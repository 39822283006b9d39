"""JSON helpers: validity checks and lenient field access on JSON text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRING_MAP = "map<string,string>"
CORRUPT_FIELD = "_corrupt_record"


def parse_object(text: Column, ddl: str) -> Column:
    """Parse a JSON object into the struct ``ddl`` plus a corrupt-record field.

    Text that is not a JSON object (broken, an array, a scalar, ``null``) yields a
    struct whose ``_corrupt_record`` holds the text; empty or NULL text yields NULL.
    Use :func:`parsed_ok` to keep only real objects. Duplicate keys keep the last value.
    """
    schema = ddl[: ddl.rindex(">")] + f", {CORRUPT_FIELD} string>"
    return F.from_json(text, schema, {"columnNameOfCorruptRecord": CORRUPT_FIELD})


def is_json(text: Column) -> Column:
    """True when the text is exactly one JSON value; nothing may follow it, and strings need double quotes.

    Wrapped in an array and in an object it must stay valid, which two values in a row can't. Repeated keys are
    allowed where ``spark.sql.variant.allowDuplicateKeys`` is set (see :func:`allow_repeated_keys`).
    """
    wrapped = [F.concat(F.lit(a), text, F.lit(b)) for a, b in (("[", "]"), ('{"v":', "}"))]
    return F.coalesce(text.rlike(r"\S") & F.try_parse_json(wrapped[0]).isNotNull() & F.try_parse_json(wrapped[1]).isNotNull(), F.lit(False))


def allow_repeated_keys(df: DataFrame) -> DataFrame:
    """``df``, after telling its session that a JSON object may repeat a key (the last one counts)."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def only_parsed(parsed: Column, ok) -> Column:
    """A generator giving ``parsed`` once when ``ok(parsed)`` holds, else nothing.

    Used with ``explode`` instead of a ``where`` on the parsed value: a filter on
    a parse result is pushed below exchanges into the scan (and parses twice),
    while a generator keeps the single parse where the plan puts it.
    """
    return F.explode(F.filter(F.array(parsed), ok))


def parsed_ok(parsed: Column) -> Column:
    """True for values of :func:`parse_object` that came from a JSON object."""
    return F.coalesce(parsed.isNotNull() & parsed[CORRUPT_FIELD].isNull(), F.lit(False))


def json_map(text: Column) -> Column:
    """Parse a JSON object into ``map<string,string>``.

    Every value keeps its JSON text (objects and arrays as raw JSON, numbers as
    written, strings unquoted, JSON null as NULL), so absent keys, explicit nulls
    and odd types stay distinguishable and one bad value never nulls the map.
    """
    return F.from_json(text, STRING_MAP)


def is_object_text(text: Column) -> Column:
    """True when a raw JSON value (as kept by :func:`json_map`) is an object."""
    return F.coalesce(text.rlike(r"^\s*\{"), F.lit(False))


def is_array_text(text: Column) -> Column:
    """True when a raw JSON value (as kept by :func:`json_map`) is an array."""
    return F.coalesce(text.rlike(r"^\s*\["), F.lit(False))


def non_empty_object(text: Column) -> Column:
    """True when a raw JSON value is an object with at least one key."""
    return is_object_text(text) & F.coalesce(F.size(json_map(text)) > 0, F.lit(False))


def non_empty_container(text: Column) -> Column:
    """True when a raw JSON value is a non-empty object or a non-empty array."""
    arr = F.from_json(text, "array<string>")
    return non_empty_object(text) | (is_array_text(text) & F.coalesce(F.size(arr) > 0, F.lit(False)))


def to_double(text: Column) -> Column:
    """Best-effort number from a JSON value: numbers and numeric strings parse, others are NULL.

    NaN and infinities are treated as missing so that they never reach scoring.
    """
    d = F.trim(text).try_cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def to_long(text: Column) -> Column:
    """Best-effort integer from a JSON value; fractions are truncated toward zero."""
    return to_double(text).try_cast("bigint")


def as_bool(text: Column) -> Column:
    """JSON ``true`` as True, anything else (absent, null, other values) as False."""
    return F.coalesce(F.trim(text) == F.lit("true"), F.lit(False))
