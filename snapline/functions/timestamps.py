"""Timestamp parsing for the event-time texts the providers send.

Parsers return ``TimestampType`` instants in UTC and never raise: text that does not match a
supported form gives null. Every form is rewritten to one canonical text with an explicit offset
before parsing, so the result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: 'T' or one space between date and time, optional fraction,
# then 'Z', a +hh:mm / -hh:mm offset, or no zone (read as UTC).
_ISO = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"
# The same with a mandatory zone.
_ISO_ZONED = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
# Compact news form yyyyMMdd'T'HHmmss, always UTC.
_COMPACT = r"^\d{8}T\d{6}$"
# Canonical text parsed by Spark: 'T' separator, 1 to 9 fraction digits, explicit zone.
_CANONICAL = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"
# Epoch seconds of the years 1 and 9999, the range of calendar dates in Spark and in databases.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _iso(c: Column, pattern: str) -> Column:
    with_t = F.regexp_replace(c, r"^(\d{4}-\d{2}-\d{2}) ", "$1T")
    # No zone means UTC: append 'Z' when the text ends right after the seconds or fraction.
    zoned = F.regexp_replace(with_t, r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?)$", "$1Z")
    parsed = F.try_to_timestamp(zoned, F.lit(_CANONICAL))
    return F.when(c.rlike(pattern), F.date_trunc("millisecond", parsed))


def parse_iso_instant(c: Column | str, require_zone: bool = False) -> Column:
    """ISO-8601 text to a UTC instant, floored to the millisecond; null when it does not parse."""
    c = _col(c)
    return _iso(c, _ISO_ZONED if require_zone else _ISO)


def _compact(c: Column) -> Column:
    return F.when(c.rlike(_COMPACT), F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyyMMdd'T'HHmmssXXX")))


def parse_news_time(c: Column | str, require_zone: bool = True) -> Column:
    """News publication time: ``yyyyMMdd'T'HHmmss`` as UTC, else ISO-8601 (with a zone by default)."""
    c = _col(c)
    return F.coalesce(_compact(c), _iso(c, _ISO_ZONED if require_zone else _ISO))


def parse_any_event_time(c: Column | str) -> Column:
    """Either provider form: ISO-8601 (zone optional) or the compact news form."""
    c = _col(c)
    return F.coalesce(_iso(c, _ISO), _compact(c))


def floor_millis(c: Column | str) -> Column:
    """Floor a timestamp to whole milliseconds."""
    return F.date_trunc("millisecond", _col(c))


def epoch_seconds_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds given as a number (text or numeric, exponents allowed) to a timestamp.

    Null for anything that is not a number or lies outside the years 1 to 9999.
    """
    text = _col(c).cast("string")
    seconds = F.when(text.rlike(r"^-?\d+(\.\d+)?([eE][+]?\d+)?$"), text.try_cast("decimal(38,6)"))
    return F.when(seconds.between(*EPOCH_RANGE), F.timestamp_seconds(seconds.try_cast("decimal(18,6)")))


def epoch_nanos_to_timestamp(c: Column | str) -> Column:
    """Nanoseconds since the epoch (as stored by pandas-written Parquet) to a timestamp.

    The division is done in exact decimal arithmetic and floored, so every microsecond is right,
    where dividing as a double is not.
    """
    nanos = _col(c).cast("decimal(20,0)")
    return F.timestamp_micros(F.floor(nanos / F.lit(1000)).cast("long"))


def utc_date(c: Column | str) -> Column:
    """UTC calendar date of a timestamp (the session time zone is pinned to UTC by every job)."""
    return F.to_date(_col(c))


def base_name(path: Column | str) -> Column:
    """The file name: the text after the last '/'."""
    return F.regexp_extract(_col(path), r"[^/]*$", 0)


def date_after(path: Column | str, prefix: str) -> Column:
    """The ``yyyy-MM-dd`` date that follows ``prefix`` in a file name; null if absent or invalid."""
    text = F.regexp_extract(base_name(path), _escape(prefix) + r"(\d{4}-\d{2}-\d{2})", 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def _escape(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != "_" else ch for ch in s)
