"""Session-store jobs: merging stores, applying and producing changelogs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaywatch.functions import from_millis, millis, utc_date
from replaywatch.operators import changelog as CL
from replaywatch.operators import records as R
from replaywatch.operators.sessions import merge_intervals, session_counts
from replaywatch.plans.backfill import update_dates
from replaywatch.session import job_folder
from replaywatch.sources.steps import CarriedRows
from replaywatch.sources.tables import read_log, read_table


def merge_session_tables(sessions: DataFrame, gap_ms: int = 250) -> DataFrame:
    """Merge session rows from several stores: rows of a key whose intervals
    overlap or lie within the gap join one session (transitively); counts add
    up and ``stores`` counts the distinct stores involved."""
    s = (sessions.distinct()
                 .withColumn("s", millis("session_start")).withColumn("e", millis("session_end")))
    g = merge_intervals(s, gap_ms)
    return (g.groupBy("key", "group_start")
             .agg(F.min("s").alias("s"), F.max("e").alias("e"), F.sum("n").alias("n"),
                  F.count_distinct("store").alias("stores"))
             .select("key", from_millis("s").alias("session_start"),
                     from_millis("e").alias("session_end"), "n", "stores"))


def session_merge(spark: SparkSession, folder: str) -> DataFrame:
    """One session table from the disjoint session tables of several stores."""
    return merge_session_tables(read_table(spark, folder, "session_store"))


def stored_sessions(path: str) -> CarriedRows:
    """The lasting session table at ``path``: each session's last change, deletes included."""
    return CarriedRows(path, "key string, session_start timestamp, session_end timestamp, seq long, op string, n long",
                       ["key", "session_start", "session_end"], "seq")


def changelog_apply(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge a changelog into the session table at ``target`` (default: a new one) and return its sessions.

    Only the sessions that the changes name are written. Changes may come in any order
    and again in later runs: a session's last change by ``seq`` decides.
    """
    table = stored_sessions(target or os.path.join(job_folder(spark, "changelog_apply"), "sessions"))
    table.write(CL.last_changes(read_table(spark, folder, "session_changes")), table.next_step(spark))
    return CL.sessions_present(table.current(spark))


def session_history_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Bring the history of the session table at ``target`` (default: a new one) up to date, and return it.

    Each count of a session is valid from the moment its change took effect until the
    session's next change did, so a filter on both gives the table as of any moment. A
    rerun over the same changes writes nothing; late changes rewrite the dates they touch.
    """
    base = job_folder(spark, "session_history")
    table, staged = target or os.path.join(base, "history"), os.path.join(base, "staged")
    history = CL.session_history(read_table(spark, folder, "session_changes"))
    history.withColumn("valid_from_date", utc_date("valid_from")).write.parquet(staged)
    rows = spark.read.parquet(staged)
    update_dates(rows, table, "valid_from_date")
    return spark.read.schema(rows.schema).parquet(table).select(*history.columns)


def session_store_drift(spark: SparkSession, folder: str, gap_ms: int = 250) -> DataFrame:
    """Sessions whose record count in the exported stores differs from a recount of the log.

    A stored and a recounted session are the same if key and start are equal; a session
    that only one side has shows null for the other.
    """
    stored = merge_session_tables(read_table(spark, folder, "session_export"), gap_ms)
    recs = R.records(read_log(spark, folder), ["key"], dedupe=False)
    counted = session_counts(recs, gap_ms, dedupe=True)
    both = stored.select("key", "session_start", F.col("n").alias("stored_n")).join(
        counted.select("key", "session_start", F.col("n").alias("log_n")), ["key", "session_start"], "full_outer")
    return both.where(~F.col("stored_n").eqNullSafe(F.col("log_n")))


def session_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Every change to the session table of the log (gap 250 ms), in batch."""
    recs = R.records(read_log(spark, folder), ["key"])
    return CL.session_changes(recs)
