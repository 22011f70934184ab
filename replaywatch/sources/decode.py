"""Decode raw topic records into typed log records, and classify the rest.

A raw record carries its correlation key and value as bytes. A valid value is
UTF-8 text holding exactly one JSON object with

* ``url``: a string (required),
* ``action``: exactly ``REQUEST`` or ``RESPONSE`` (required),
* ``headers``: an object whose values are strings (required),
* ``body``: a string, null or absent,
* ``status``: a JSON integer that fits an int, null or absent;

other fields are ignored. Parsing uses Spark's VARIANT type, which keeps the
JSON type of every field, so a number is never mistaken for a string. The
text is parsed once, as the first element of ``[<text>,<hash of the value>]``:
the hash is the second element only when the text is one JSON value with nothing
after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replaywatch.schema import ACTIONS

# Defect classes, in the order they are tested; the first that applies wins.
DEFECTS = ("null_value", "not_json", "missing_field", "bad_action", "bad_type")
VALID = "valid"

_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _field_type(obj: Column, name: str) -> Column:
    """JSON type of a top-level field: STRING, BIGINT, VOID (JSON null), ...;
    SQL null when the field is absent."""
    return F.schema_of_variant(F.try_variant_get(obj, f"$.{name}", "variant"))


def with_defect(raw: DataFrame, value: str = "value") -> DataFrame:
    """Add ``defect`` (one of :data:`DEFECTS`, or ``valid``) and ``_obj``, the
    parsed JSON object (null unless the text is one JSON object)."""
    text = F.col(value).cast("string")
    digest = F.xxhash64(value)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), digest.cast("string"), F.lit("]")))
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    single = F.coalesce(F.try_variant_get(wrapped, "$[1]", "bigint") == digest, F.lit(False))
    is_object = F.try_variant_get(first, "$", "map<string,variant>").isNotNull()
    df = raw.withColumn("_obj", F.when(F.is_valid_utf8(text) & single & is_object, first))
    obj = F.col("_obj")
    url_t, action_t, headers_t = (_field_type(obj, n) for n in ("url", "action", "headers"))
    body_t, status_t = _field_type(obj, "body"), _field_type(obj, "status")

    def absent(t: Column) -> Column:
        return t.isNull() | (t == "VOID")

    headers = F.try_variant_get(obj, "$.headers", "map<string,variant>")
    headers_ok = headers.isNotNull() & F.forall(
        F.map_values(headers), lambda v: F.schema_of_variant(v) == "STRING")
    status_ok = absent(status_t) | (
        status_t.isin(*_INT_TYPES) & F.try_variant_get(obj, "$.status", "int").isNotNull())
    body_ok = absent(body_t) | (body_t == "STRING")
    action = F.try_variant_get(obj, "$.action", "string")
    defect = (F.when(F.col(value).isNull(), F.lit("null_value"))
               .when(obj.isNull(), F.lit("not_json"))
               .when(absent(url_t) | absent(action_t) | absent(headers_t), F.lit("missing_field"))
               .when((action_t != "STRING") | ~action.isin(*ACTIONS), F.lit("bad_action"))
               .when((url_t != "STRING") | ~headers_ok | ~body_ok | ~status_ok, F.lit("bad_type"))
               .otherwise(F.lit(VALID)))
    return df.withColumn("defect", defect)


def decoded_columns(ts: str = "timestamp") -> list[Column]:
    """Typed log columns of a record that passed :func:`with_defect`."""
    obj = F.col("_obj")
    return [
        F.col("key").cast("string").alias("key"),
        F.col(ts).alias("ts"),
        F.variant_get(obj, "$.url", "string").alias("url"),
        F.variant_get(obj, "$.action", "string").alias("action"),
        F.variant_get(obj, "$.headers", "map<string,string>").alias("headers"),
        F.try_variant_get(obj, "$.body", "string").alias("body"),
        F.try_variant_get(obj, "$.status", "int").alias("status"),
        F.col("topic"), F.col("partition"), F.col("offset"),
    ]


def raw_positions(raw: DataFrame) -> DataFrame:
    """Raw records with repeated positions removed (copies are identical)."""
    return raw.dropDuplicates(["topic", "partition", "offset"])


def decode(raw: DataFrame, ts: str = "timestamp") -> tuple[DataFrame, DataFrame]:
    """Split raw records into (typed log records, rejects).

    Rejects keep key, value, topic, partition and offset as delivered, with
    ``error``, the defect class. Works on batch and streaming frames alike.
    """
    checked = with_defect(raw)
    # Rows are kept or dropped by a generator over a zero- or one-element
    # array rather than by a filter: a filter would be pushed below the
    # projection and the JSON parse repeated for every decoded column.
    valid = F.col("defect") == VALID
    good = checked.select(F.inline(F.array_compact(F.array(
        F.when(valid, F.struct(*decoded_columns(ts)))))))
    bad = checked.select(F.inline(F.array_compact(F.array(F.when(~valid, F.struct(
        "key", "value", "topic", "partition", "offset", F.col("defect").alias("error")))))))
    return good, bad
