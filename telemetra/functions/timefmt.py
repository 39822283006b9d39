"""Time parsing, flooring and formatting as Column expressions (all UTC)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 shapes accepted by the event and document parsers: a date, optionally a
# time with seconds and fraction, optionally 'Z' or a +hh:mm / -hh:mm offset.
ISO_8601_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?$"


def utc_instant(text: str) -> datetime:
    """An ISO-8601 text as an instant; without a zone it is UTC."""
    found = datetime.fromisoformat(text.strip())
    return found if found.tzinfo else found.replace(tzinfo=timezone.utc)


def parse_iso_utc(text: Column) -> Column:
    """Parse ISO-8601 text to a UTC instant; NULL when absent or not ISO-shaped.

    Blanks around the text are trimmed. 'Z' and offsets convert to UTC, a naive
    time is taken as UTC and a bare date means midnight UTC. Fractions are kept
    to the microsecond. The shape guard rejects inputs such as '2026' that the
    lenient cast would accept.
    """
    t = F.trim(text)
    # Spark's parser wants seconds when a zone follows; 'HH:MM' gets ':00'.
    with_seconds = F.regexp_replace(t, r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$", "$1:00$2")
    return F.when(t.rlike(ISO_8601_PATTERN), F.try_to_timestamp(with_seconds))


def floor_time(ts: Column, seconds: int, offset_seconds: int = 0) -> Column:
    """Floor an instant to an epoch-aligned bucket of ``seconds`` shifted by ``offset_seconds``."""
    width = int(seconds) * 1_000_000
    off = int(offset_seconds) * 1_000_000
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us - F.lit(off), F.lit(width)))


def add_seconds(ts: Column, seconds: float) -> Column:
    """Shift an instant by a number of seconds (may be negative)."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(int(round(seconds * 1_000_000))))


def iso_utc_text(ts: Column) -> Column:
    """Render an instant as ISO-8601 UTC text with microseconds and 'Z'."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def local_date(ts: Column, zone: str) -> Column:
    """The calendar date of an instant in a named time zone."""
    return F.to_date(F.from_utc_timestamp(ts, zone))


def local_midnight_utc(day: Column, zone: str) -> Column:
    """The UTC instant of local midnight at the start of ``day`` in ``zone``."""
    return F.to_utc_timestamp(day.cast("timestamp"), zone)


def path_date(ts: Column) -> Column:
    """The ``yyyy/MM/dd`` folder text of an instant, as used in media object keys."""
    return F.date_format(ts, "yyyy/MM/dd")
