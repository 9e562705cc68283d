"""Beacon query-string fields, decoding and receive-time parsing.

A beacon path looks like ``/i?e=se&se_ca=Property&se_la=101``. A field
``K`` is the first ``&``-separated item after the first ``?`` that reads
``K=v`` with a non-empty ``v``; blank repeats such as ``se_la=&se_la=2`` are
skipped. Values are percent-encoded with ``+`` for a space.

Everything here returns a Spark ``Column`` built from JVM-side expressions,
so many fields of one line are extracted inside one code-generated stage.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A '%' that does not start a two-digit hex escape; such a '%' stays literal.
_STRAY_PERCENT = r"%(?![0-9A-Fa-f]{2})"

# An ISO-8601 date-time with an explicit offset (or Z), optional fraction.
_ISO_WITH_OFFSET = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _java_quote(text: str) -> str:
    return re.sub(r"([\\.^$|?*+()\[\]{}])", r"\\\1", text)


def query_items(path) -> Column:
    """The query string after the first ``?``, prefixed by ``&`` so every item starts with ``&``.

    Identical in every field of a projection, so Spark evaluates it once per row.
    """
    return F.concat(F.lit("&"), F.regexp_extract(_col(path), r"(?s)^[^?]*\?(.*)$", 1))


def raw_field(path, key: str) -> Column:
    """First non-blank raw (undecoded) value of query parameter ``key``, or NULL.

    The search starts from the literal ``&key=``, which the regex engine
    scans for quickly; ``[^&]+`` skips items whose value is blank.
    """
    pattern = "&" + _java_quote(key) + "=([^&]+)"
    return F.nullif(F.regexp_extract(query_items(path), pattern, 1), F.lit(""))


def percent_decode(value, plus_as_space: bool = True) -> Column:
    """Percent-decode once; a stray ``%`` stays literal, bad UTF-8 becomes U+FFFD.

    With ``plus_as_space=False`` a raw ``+`` is kept as ``+`` (needed for
    base64 payloads, whose alphabet contains ``+``).
    """
    v = F.regexp_replace(_col(value), _STRAY_PERCENT, "%25")
    if not plus_as_space:
        v = F.replace(v, F.lit("+"), F.lit("%2B"))
    return F.try_url_decode(v)


def field(path, key: str) -> Column:
    """Decoded value of beacon field ``key`` (``+`` as space), NULL if absent."""
    return percent_decode(raw_field(path, key))


def parse_offset_time(text) -> Column:
    """Parse an ISO-8601 date-time carrying its own offset into an instant.

    The offset in the text decides the instant, so the result does not
    depend on the session time zone. Anything else gives NULL.
    """
    t = _col(text)
    return F.when(t.rlike(_ISO_WITH_OFFSET), t.try_cast("timestamp"))


def parse_utc_text(text, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse a zone-less text as a UTC wall-clock time, whatever the session zone."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit("+0000")), F.lit(fmt + "Z"))


# Milliseconds since 1970-01-01 UTC of 0001-01-01T00:00:00 and 9999-12-31T23:59:59.999.
_MIN_MILLIS = -62135596800000
_MAX_MILLIS = 253402300799999


def epoch_millis_time(text) -> Column:
    """Whole milliseconds since 1970-01-01 UTC as an instant.

    NULL unless the text is an integer; an integer outside years 1-9999 is
    also NULL, rather than an overflow that would fail the whole job.
    """
    t = _col(text)
    millis = F.when(t.rlike(r"^[+-]?[0-9]{1,18}$"), t.try_cast("bigint"))
    return F.when(millis.between(_MIN_MILLIS, _MAX_MILLIS), F.timestamp_millis(millis))


def utc_date(ts) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts) -> Column:
    """An instant truncated to its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def not_blank(c) -> Column:
    """True when a text column is neither NULL nor the empty string."""
    return _col(c).isNotNull() & (_col(c) != F.lit(""))


def clean_text(c) -> Column:
    """Export text with the literal ``NULL`` and the empty string read as NULL."""
    x = _col(c)
    return F.when(x.isNull() | (x == F.lit("NULL")) | (x == F.lit("")), F.lit(None).cast("string")).otherwise(x)


def join_name(first, last) -> Column:
    """First and last name joined by a space, a missing part left out, NULL if both missing."""
    return F.nullif(F.concat_ws(" ", clean_text(first), clean_text(last)), F.lit(""))
