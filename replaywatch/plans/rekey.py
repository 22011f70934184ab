"""Rewriting the log so that every call has a key of its own."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from replaywatch.operators import records as R
from replaywatch.operators.brackets import match_brackets
from replaywatch.schema import LOG_COLUMNS, LOG_SCHEMA, REQUEST, RESPONSE
from replaywatch.session import job_folder
from replaywatch.sources.tables import read_log


def call_keys(log: DataFrame, horizon_ms: int = 60_000, skew_ms: int = 1000) -> DataFrame:
    """The log's distinct keyed records with ``call_key``, shared by a request and its own response only.

    A response answers the latest request of its key that has no answer yet, at most
    ``horizon_ms`` before it. Those left over may answer a request up to ``skew_ms``
    after them, as clocks differ. The call key names the request's position, or the
    record's own where it has no partner.
    """
    recs = R.records(log, ["key", "action"]).where(F.col("action").isin(REQUEST, RESPONSE))
    recs = recs.select("key", "t", (F.col("action") == REQUEST).alias("opens"), *R.POSITION)
    first = match_brackets(recs, R.POSITION, horizon_ms)
    second = match_brackets(first.where("partner is null").drop("partner"), R.POSITION, skew_ms, backwards=True)
    answers = first.unionByName(second).where("not opens and partner is not null").select(*R.POSITION, "partner")
    own = F.struct(*R.POSITION)
    at = F.coalesce("partner", own)
    keyed = log.where(F.col("key").isNotNull()).dropDuplicates(R.POSITION).join(answers, R.POSITION, "left")
    name = F.concat("key", F.lit("@"), F.concat_ws("-", *[at[c].cast("string") for c in R.POSITION]))
    return keyed.select(name.alias("call_key"), *LOG_COLUMNS)


def log_rekey_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the log with call keys as a new table at ``target``, which must not exist yet, and return it."""
    table = target or os.path.join(job_folder(spark, "log_rekey"), "commit_log")
    call_keys(read_log(spark, folder)).write.parquet(table)
    return spark.read.schema(T.StructType([T.StructField("call_key", T.StringType()), *LOG_SCHEMA.fields])).parquet(table)
