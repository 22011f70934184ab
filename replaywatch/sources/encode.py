"""Encode typed log records as key and value bytes for a topic or folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def encode(log: DataFrame) -> DataFrame:
    """Key as UTF-8 bytes, value as UTF-8 JSON of the record's five fields.

    ``to_json`` escapes quotes, backslashes and control characters and keeps
    all other characters, so decoding the value gives back the exact fields;
    a null body or status is left out, which decodes to null again.
    """
    value = F.to_json(F.struct("url", "action", "headers", "body", "status"))
    return log.select(F.encode(F.col("key"), "UTF-8").alias("key"),
                      F.encode(value, "UTF-8").alias("value"),
                      F.col("ts").alias("timestamp"), "topic", "partition", "offset")
