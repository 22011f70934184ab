"""Planning the re-sending of requests that got no answer in time."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaywatch.functions import from_millis, millis, utc_date
from replaywatch.operators import records as R
from replaywatch.operators.numbering import number_rows, running_max
from replaywatch.operators.pairing import unanswered_requests
from replaywatch.plans.backfill import update_dates
from replaywatch.schema import REQUEST
from replaywatch.session import job_folder
from replaywatch.sources.tables import read_log

BUCKET_MS = 10_000


def replay_schedule(log: DataFrame, sla_ms: int = 250, busy_ms: int = 250) -> DataFrame:
    """When one sender would send each unanswered request again, taking them in the order they fall due.

    A request is due ``sla_ms`` after its time, and the sender is busy for ``busy_ms``
    with each. The i-th is sent at the latest of ``due_j + (i - j) * busy_ms`` over all
    j up to i, which is a running maximum and so needs no pass over one long queue.
    """
    late = unanswered_requests(log, sla_ms, ["key", "ts", *R.POSITION])
    late = late.select("key", *R.POSITION, (millis("ts") + sla_ms).alias("due"))
    order, bucket = ["due", *R.POSITION], F.floor(F.col("due") / BUCKET_MS)
    placed = number_rows(late, [], order, bucket, "place")
    lead = F.col("place") * busy_ms
    sent = running_max(placed, [], order, bucket, F.col("due") - lead, "start").withColumn("send", F.col("start") + lead)
    payload = log.where(F.col("key").isNotNull() & (F.col("action") == REQUEST)).select(*R.POSITION, "url", "body")
    return sent.join(payload.dropDuplicates(R.POSITION), R.POSITION).select(
        (F.col("place") + 1).alias("position"), *R.POSITION, "key", "url", "body", from_millis("due").alias("due_at"),
        from_millis("send").alias("send_at"), (F.col("send") - F.col("due")).alias("wait_ms"))


def replay_schedule_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Bring the schedule at ``target`` (default: a new one) up to date with the log, and return it.

    The table holds each request once; a rerun over the same log writes nothing.
    """
    base = job_folder(spark, "replay_schedule")
    table, staged = target or os.path.join(base, "schedule"), os.path.join(base, "staged")
    schedule = replay_schedule(read_log(spark, folder))
    schedule.withColumn("due_date", utc_date("due_at")).write.parquet(staged)
    rows = spark.read.parquet(staged)
    update_dates(rows, table, "due_date")
    return spark.read.schema(rows.schema).parquet(table).select(*schedule.columns)
