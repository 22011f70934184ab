"""Reading JSON texts strictly (RFC 8259), a batch at a time.

Spark's own JSON functions accept more than the standard and don't tell ``1`` from
``1.0``. A name repeated in an object counts with its last value. A text nested deeper
than Python's parser can follow counts as not JSON.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# In alphabetical order; a value's kind is a bit at its place here.
KINDS = ["array", "boolean", "decimal", "integer", "null", "object", "string"]
_BITS = {kind: 1 << KINDS.index(name) for kind, name in [
    (list, "array"), (bool, "boolean"), (float, "decimal"), (int, "integer"), (type(None), "null"), (dict, "object"),
    (str, "string")]}
_PROFILE = pa.list_(pa.struct([("path", pa.string()), ("kinds", pa.int32()), ("n", pa.int64())]))


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


# Only the kind of a number matters, not its value, which can have any length.
_DECODER = json.JSONDecoder(parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=_refuse)


def _writable(text: str) -> str:
    """``text`` with half surrogate pairs, which JSON can name but UTF-8 can't hold, as question marks."""
    return text if text.isascii() else text.encode("utf-8", "replace").decode()


def profile(text: str) -> list[dict]:
    """Every path of a JSON text with the kinds and number of its values; path ``''`` alone if it isn't JSON."""
    try:
        value = _DECODER.decode(text)
    except (ValueError, RecursionError):
        return [{"path": "", "kinds": 0, "n": 0}]
    found: dict[str, dict] = {}
    rest = [("$", value)]
    while rest:
        path, value = rest.pop()
        at = found.setdefault(path, {"path": path, "kinds": 0, "n": 0})
        at["kinds"] |= _BITS[type(value)]
        at["n"] += 1
        if isinstance(value, dict):
            rest.extend((f"{path}.{_writable(name)}", inner) for name, inner in value.items())
        elif isinstance(value, list):
            rest.extend((f"{path}[]", inner) for inner in value)
    return list(found.values())


def string_fields(text: str) -> list[str]:
    """``name=value`` for each field of a JSON object that holds a string; none for any other text."""
    try:
        value = _DECODER.decode(text)
    except (ValueError, RecursionError):
        return []
    fields = value.items() if isinstance(value, dict) else ()
    return [_writable(f"{name}={inner}") for name, inner in fields if isinstance(inner, str)]


def json_profile(text: str) -> Column:
    """:func:`profile` of a string column: an array of (path, kinds, n); null for null."""
    def profiles(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else profile(t) for t in texts.to_pylist()], _PROFILE)

    return F.arrow_udf(profiles, "array<struct<path string, kinds int, n long>>")(F.col(text))


def json_string_fields(text: str) -> Column:
    """:func:`string_fields` of a string column; no fields for null."""
    def fields(texts: pa.Array) -> pa.Array:
        return pa.array([[] if t is None else string_fields(t) for t in texts.to_pylist()], pa.list_(pa.string()))

    return F.arrow_udf(fields, "array<string>")(F.col(text))


def kind_names(kinds: str) -> Column:
    """The names of a set of kinds, in alphabetical order."""
    return F.array_compact(F.array(*[
        F.when(F.col(kinds).bitwiseAND(F.lit(1 << i)) != 0, F.lit(name)) for i, name in enumerate(KINDS)]))
