"""Built-in column expressions shared by the jobs.

All of these are JVM-side expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def millis(ts) -> Column:
    """A timestamp as whole milliseconds since the epoch (truncating micros).

    Session, join and latency logic works on this integer record time.
    """
    return F.unix_millis(_col(ts))


def from_millis(ms) -> Column:
    """Milliseconds since the epoch back to a timestamp."""
    return F.timestamp_millis(_col(ms))


def correlation_key(prefix="prefix", seq="seq") -> Column:
    """The correlation key of a call: ``ID_<prefix>_<seq>``.

    The serving process supplies its two-letter prefix and its call counter, so
    the key is a pure function of the call row and a retried task gives the
    same key.
    """
    return F.concat(F.lit("ID_"), _col(prefix), F.lit("_"), _col(seq).cast("string"))


# Keys of the form ID_<prefix>_<digits>; the prefix is everything up to the last
# underscore before the digits.
_KEY_PATTERN = r"(?s)\AID_(.*)_[0-9]+\z"


def process_prefix(key="key") -> Column:
    """The serving process of a correlation key, or null for other key shapes."""
    k = _col(key)
    return F.when(k.rlike(_KEY_PATTERN), F.regexp_extract(k, _KEY_PATTERN, 1))


def request_path(url="url") -> Column:
    """Path of a request URI reference, without query or fragment; case kept.

    Null when the URI cannot be parsed or its path is empty.
    """
    p = F.try_parse_url(_col(url), F.lit("PATH"))
    return F.when(p != "", p)


def json_string(s) -> Column:
    """A string as a JSON string literal (quoted, escaped, non-ASCII kept);
    ``null`` for a null string."""
    arr = F.to_json(F.array(_col(s)))
    return F.substring(arr, F.lit(2), F.length(arr) - 2)


def response_body(key="key") -> Column:
    """The body a successful call logs: ``{"key":"<key>"}`` without spaces."""
    return F.to_json(F.struct(_col(key).alias("key")))


def _headers_json(h: Column) -> Column:
    entries = F.array_sort(F.map_entries(h))
    parts = F.transform(
        entries, lambda e: F.concat(json_string(e["key"]), F.lit(": "), json_string(e["value"])))
    return F.concat(F.lit("{"), F.array_join(parts, ", "), F.lit("}"))


def render_value(url="url", action="action", headers="headers", body="body",
                 status="status") -> Column:
    """Render a log record value as one line of text.

    ``{"url": U, "action": "A", "headers": H, "body": B, "status": S}`` with
    strings JSON-quoted, nulls as ``null``, the status as a plain integer and
    the headers as an object sorted by name.
    """
    st = _col(status)
    return F.concat(
        F.lit('{"url": '), json_string(_col(url)),
        F.lit(', "action": '), json_string(_col(action)),
        F.lit(', "headers": '), F.coalesce(_headers_json(_col(headers)), F.lit("null")),
        F.lit(', "body": '), json_string(_col(body)),
        F.lit(', "status": '), F.coalesce(st.cast("string"), F.lit("null")),
        F.lit("}"),
    )


# Calendar buckets in UTC, computed from epoch time so that they do not depend
# on the session time zone.
_HOUR_S = 3600
_DAY_S = 86400


def utc_hour(ts) -> Column:
    """The start of the UTC hour holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / _HOUR_S) * _HOUR_S)


def utc_date(ts) -> Column:
    """The UTC date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / _DAY_S).cast("int"))


def utc_hour_of_day(ts) -> Column:
    """The hour of the day (0-23) of ``ts`` in UTC."""
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / _HOUR_S), F.lit(24)).cast("int")
