"""Avro payloads framed for a schema registry: one magic byte 0, a 4-byte
big-endian schema id, then the Avro binary record.

Decoding needs Spark's Avro support (the ``spark-avro`` package) on the
classpath; :func:`avro_available` tells whether the session has it.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.avro.functions import from_avro, to_avro

# The log record as an Avro schema: five fields, the action an enum.
LOG_RECORD_AVRO = json.dumps({
    "type": "record", "name": "CommitLog",
    "fields": [
        {"name": "url", "type": "string"},
        {"name": "action", "type": {"type": "enum", "name": "Action",
                                    "symbols": ["REQUEST", "RESPONSE"]}},
        {"name": "headers", "type": {"type": "map", "values": "string"}},
        {"name": "body", "type": ["null", "string"], "default": None},
        {"name": "status", "type": ["null", "int"], "default": None},
    ],
})


def avro_available(spark: SparkSession) -> bool:
    """Whether the session can run ``from_avro``/``to_avro`` (checked by
    analysing, not running, a query that uses them)."""
    try:
        spark.range(0).select(to_avro(F.lit(1))).schema
        return True
    except AnalysisException:
        return False


def framed_schema_id(value: str = "value") -> Column:
    """The schema id of a framed value, or null when the frame is not valid."""
    v = F.col(value)
    ok = (F.length(v) > 5) & (F.substring(v, 1, 1) == F.lit(bytes([0])))
    return F.when(ok, F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("long"))


def decode_framed(raw: DataFrame, schema_id: int, avro_schema: str = LOG_RECORD_AVRO,
                  ts: str = "timestamp") -> tuple[DataFrame, DataFrame]:
    """Split raw records with framed Avro values into (typed log, rejects).

    A value is rejected when it is null, shorter than the frame, has another
    magic byte or schema id, or does not decode with ``avro_schema``.
    """
    sid = framed_schema_id()
    body = F.expr("substring(value, 6)")
    rec = from_avro(body, avro_schema, {"mode": "PERMISSIVE"})
    checked = raw.withColumn("_sid", sid).withColumn(
        "_rec", F.when(F.col("_sid") == schema_id, rec))
    error = (F.when(F.col("value").isNull(), "null_value")
              .when(F.col("_sid").isNull(), "bad_frame")
              .when(F.col("_sid") != schema_id, "unknown_schema")
              .when(F.col("_rec").isNull() | F.col("_rec.url").isNull(), "bad_record"))
    checked = checked.withColumn("_error", error)
    ok = F.col("_error").isNull()
    good = checked.select(F.inline(F.array_compact(F.array(F.when(ok, F.struct(
        F.col("key").cast("string").alias("key"), F.col(ts).alias("ts"),
        F.col("_rec.url").alias("url"), F.col("_rec.action").alias("action"),
        F.col("_rec.headers").alias("headers"), F.col("_rec.body").alias("body"),
        F.col("_rec.status").alias("status"), "topic", "partition", "offset"))))))
    bad = checked.select(F.inline(F.array_compact(F.array(F.when(~ok, F.struct(
        "key", "value", "topic", "partition", "offset", F.col("_error").alias("error")))))))
    return good, bad


def encode_framed(log: DataFrame, schema_id: int, avro_schema: str = LOG_RECORD_AVRO) -> DataFrame:
    """Typed log records as key bytes and framed Avro values."""
    header = F.unhex(F.concat(F.lit("00"), F.lpad(F.hex(F.lit(schema_id)), 8, "0")))
    value = F.concat(header, to_avro(F.struct("url", "action", "headers", "body", "status"),
                                     avro_schema))
    return log.select(F.encode("key", "UTF-8").alias("key"), value.alias("value"),
                      F.col("ts").alias("timestamp"), "topic", "partition", "offset")
