"""A lasting table of calls, rebuilt from the log and kept up to date by date.

The log has a request and, with luck, a response for each call, some of them sent
again. A call is all records of a key that follow each other within an idle time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaywatch.functions import from_millis, utc_date
from replaywatch.operators import records as R
from replaywatch.operators._plan import spread
from replaywatch.operators.asof import Lookup, nearest_events
from replaywatch.operators.neighbours import with_session_start
from replaywatch.plans.backfill import update_dates
from replaywatch.schema import REQUEST, RESPONSE
from replaywatch.session import job_folder
from replaywatch.sources.tables import read_log

CALL_TABLE = ("call_date date, key string, started_at timestamp, ended_at timestamp, requests long, responses long, "
              "url string, body string, latency_ms long, status int")


def calls_in_log(log: DataFrame, idle_ms: int = 60_000) -> DataFrame:
    """One row per call: its times, attempts, answer and latency, with ``url`` and ``body`` of its first request.

    Calls are found on narrow rows; the payload of the first requests joins them by
    position at the end.
    """
    is_request, is_response = F.col("action") == REQUEST, F.col("action") == RESPONSE
    recs = R.records(log, ["key", "action", "status"], dedupe=False)
    recs = nearest_events(recs, [Lookup("answer_t", F.when(is_response, F.col("t")))], dedupe=True)
    calls = with_session_start(recs, idle_ms).groupBy("key", "session_start").agg(
        F.max("t").alias("end"), F.count(F.when(is_request, 1)).alias("requests"),
        F.count(F.when(is_response, 1)).alias("responses"),
        F.min(F.when(is_request, F.struct("t", *R.POSITION, "answer_t"))).alias("first"),
        F.max(F.when(is_response, F.struct("t", *R.POSITION, "status"))).alias("last"))
    # The next answer of the key belongs to this call unless it comes after the call's end.
    latency = F.when(F.col("first.answer_t") <= F.col("end"), F.col("first.answer_t") - F.col("first.t"))
    calls = calls.select("key", from_millis("session_start").alias("started_at"), from_millis("end").alias("ended_at"),
                         "requests", "responses", latency.alias("latency_ms"), F.col("last.status").alias("status"),
                         *[F.col(f"first.{c}").alias(c) for c in R.POSITION])
    payload = log.where(F.col("key").isNotNull() & is_request).select(*R.POSITION, "url", "body")
    payload = spread(payload, R.POSITION).dropDuplicates(R.POSITION)
    return calls.join(payload, R.POSITION, "left").select(
        utc_date("started_at").alias("call_date"), "key", "started_at", "ended_at", "requests", "responses",
        "url", "body", "latency_ms", "status")


def call_table_job(spark: SparkSession, folder: str, target: str | None = None, idle_ms: int = 60_000) -> DataFrame:
    """Bring the call table at ``target`` (default: a new one) up to date with the log, and return it.

    Only dates whose calls changed are written, so a rerun over the same log writes
    nothing. A late record can join two calls across midnight; the date that loses its
    call is written too.
    """
    base = job_folder(spark, "call_table")
    table, staged = target or os.path.join(base, "calls"), os.path.join(base, "staged")
    calls_in_log(read_log(spark, folder), idle_ms).write.parquet(staged)
    calls = spark.read.schema(CALL_TABLE).parquet(staged)
    update_dates(calls, table, "call_date")
    return spark.read.schema(CALL_TABLE).parquet(table).select(*calls.columns)
