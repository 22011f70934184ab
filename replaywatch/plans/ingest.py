"""Ingest and export jobs: raw topic records to the typed log and back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaywatch.functions import render_value
from replaywatch.operators import records as R
from replaywatch.operators import replay as RP
from replaywatch.session import job_folder
from replaywatch.sources import decode as D
from replaywatch.sources.encode import encode
from replaywatch.sources.tables import read_log, read_table


def log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Decode and validate raw records; the typed log of the valid ones."""
    good, _ = D.decode(D.raw_positions(read_table(spark, folder, "raw_records")))
    return good


def log_skip_corrupt(spark: SparkSession, folder: str) -> DataFrame:
    """The raw records that cannot be decoded, with the reason."""
    _, bad = D.decode(D.raw_positions(read_table(spark, folder, "raw_records")))
    return bad


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw records per defect class (or valid) and their share."""
    raw = D.raw_positions(read_table(spark, folder, "raw_records").select(
        "value", "topic", "partition", "offset"))
    counts = D.with_defect(raw).groupBy("defect").agg(F.count(F.lit(1)).alias("records"))
    total = counts.agg(F.sum("records")).scalar()
    return counts.select("defect", "records", (F.col("records") / total).alias("share"))


def log_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the typed log as key and value bytes, one row per record, to the
    folder ``target`` (default: a new one); returns the exported records."""
    path = target or job_folder(spark, "log_export")
    records = encode(R.distinct_positions(read_log(spark, folder)))
    records.write.parquet(path)
    return spark.read.schema(records.schema).parquet(path)


def replay_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Replay detection straight from raw records, stamped with arrival time."""
    good, _ = D.decode(D.raw_positions(read_table(spark, folder, "raw_records")))
    return RP.replay_requests(good)


def audit_feed(log: DataFrame) -> DataFrame:
    """One audit line per record: topic, offset, key and the rendered value."""
    line = F.concat(F.lit("topic="), F.col("topic"), F.lit(", offset="), F.col("offset").cast("string"),
                    F.lit(", key="), F.coalesce(F.col("key"), F.lit("null")),
                    F.lit(", value="), render_value())
    return log.select("topic", "partition", "offset", line.alias("line"))


def audit_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Audit lines for every distinct record of the log."""
    return audit_feed(R.distinct_positions(read_log(spark, folder)))


def reject_rate_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC minute of broker time: distinct raw records, those that cannot
    be decoded, and their share, to see when a producer starts sending bad
    records."""
    raw = D.raw_positions(read_table(spark, folder, "raw_records").select(
        "value", "topic", "partition", "offset", "timestamp"))
    minute = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 60) * 60)
    g = (D.with_defect(raw).groupBy(minute.alias("minute"))
           .agg(F.count(F.lit(1)).alias("records"),
                F.count(F.when(F.col("defect") != D.VALID, 1)).alias("rejects")))
    return g.withColumn("reject_rate", F.col("rejects") / F.col("records"))
