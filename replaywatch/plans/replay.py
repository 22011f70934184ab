"""Replay detection jobs: sessions, markers and the replay joins, in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaywatch.operators import records as R
from replaywatch.operators import replay as RP
from replaywatch.operators import sessions as S
from replaywatch.operators.neighbours import with_session_start
from replaywatch.sources.tables import read_log


def replay_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests within 2000 ms of a one-record session (250 ms gap) of their
    key; one row per (request, marker) pair, with the request's columns."""
    return RP.replay_requests(read_log(spark, folder))


def replay_requests_reversed(spark: SparkSession, folder: str) -> DataFrame:
    """The replay join written with markers on the left; same rows."""
    return RP.replay_requests_reversed(read_log(spark, folder))


def replay_once(spark: SparkSession, folder: str) -> DataFrame:
    """Requests needing replay, each listed once."""
    return RP.replay_once(read_log(spark, folder))


def replay_with_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Each replay pair with the marker that caused it."""
    return RP.replay_with_markers(read_log(spark, folder))


def session_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-key sessions at a 250 ms gap with their record counts."""
    return S.session_counts(R.records(read_log(spark, folder), ["key"], dedupe=False), dedupe=True)


def missing_responses(spark: SparkSession, folder: str) -> DataFrame:
    """One-record sessions (markers): key, marker_ts, n = 1."""
    return S.missing_responses(R.records(read_log(spark, folder), ["key"], dedupe=False))


def long_sessions(spark: SparkSession, folder: str, gap_ms: int = 250) -> DataFrame:
    """Sessions lasting longer than the gap although no step exceeds it, with
    their duration and number of requests."""
    recs = R.records(read_log(spark, folder), ["key", "action"])
    s = with_session_start(recs.select("key", "t", "action"), gap_ms)
    g = (s.groupBy("key", "session_start")
          .agg(F.max("t").alias("_end"), F.count(F.lit(1)).alias("n"),
               F.count(F.when(F.col("action") == "REQUEST", 1)).alias("requests")))
    return (g.where(F.col("_end") - F.col("session_start") > gap_ms)
             .select("key", F.timestamp_millis("session_start").alias("session_start"),
                     F.timestamp_millis("_end").alias("session_end"), "n",
                     (F.col("_end") - F.col("session_start")).alias("duration_ms"), "requests"))


def log_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed log as stored, read with its declared schema."""
    return read_log(spark, folder)


def assign_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each log record with ``record_time``, its time truncated to
    milliseconds: the time sessions and joins use."""
    return read_log(spark, folder).withColumn("record_time", F.date_trunc("millisecond", "ts"))


def filter_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Log records whose action is exactly REQUEST (case-sensitive)."""
    return read_log(spark, folder).where(F.col("action") == "REQUEST")


def session_rekey(spark: SparkSession, folder: str) -> DataFrame:
    """The session table re-keyed by the plain correlation key: one row per
    session with key, the time of its last record and its count; a key can
    appear several times."""
    s = S.session_counts(R.records(read_log(spark, folder), ["key"], dedupe=False), dedupe=True)
    return s.select("key", F.col("session_end").alias("session_time"), "n")
