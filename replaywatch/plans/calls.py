"""Jobs over the calls recorded at the endpoint, before they are logged."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaywatch.functions import correlation_key, request_path, response_body, utc_hour
from replaywatch.schema import HEADERS_TYPE, REQUEST, RESPONSE
from replaywatch.session import job_folder
from replaywatch.sources.steps import read_steps, write_step
from replaywatch.sources.tables import read_table

LOG_RECORD_COLUMNS = ["key", "ts", "url", "action", "headers", "body", "status"]


def _with_key_and_path(calls: DataFrame) -> DataFrame:
    return calls.withColumn("_path", request_path("url")).withColumn("_key", correlation_key())


def request_record(c: DataFrame) -> F.Column:
    """The REQUEST record of a call: url path, raw body, empty headers, null status."""
    empty = F.create_map().cast(HEADERS_TYPE)
    return F.struct(F.col("_key").alias("key"), F.col("ts").alias("ts"), F.col("_path").alias("url"),
                    F.lit(REQUEST).alias("action"), empty.alias("headers"),
                    F.col("body").alias("body"), F.lit(None).cast("int").alias("status"))


def response_record(c: DataFrame) -> F.Column:
    """The RESPONSE record of an answered call (null otherwise): at start +
    latency, body ``{"key":"<key>"}``, empty headers, status 200."""
    empty = F.create_map().cast(HEADERS_TYPE)
    answered = ~F.col("force_failure") & F.col("latency_ms").isNotNull()
    resp_ts = F.timestamp_micros(F.unix_micros("ts") + F.col("latency_ms") * 1000)
    return F.when(answered, F.struct(
        F.col("_key").alias("key"), resp_ts.alias("ts"), F.col("_path").alias("url"),
        F.lit(RESPONSE).alias("action"), empty.alias("headers"),
        response_body("_key").alias("body"), F.lit(200).alias("status")))


def calls_to_log(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Turn recorded calls into log records; return (records, rejected calls).

    Each call with a usable path yields a REQUEST (its body, null status) and,
    unless it failed or was not measured, a RESPONSE at start + latency with
    body ``{"key":"<key>"}`` and status 200. Both records come out of one scan
    through ``inline`` over an array of at most two structs.
    """
    c = _with_key_and_path(calls)
    req, resp = request_record(c), response_record(c)
    good = c.where(F.col("_path").isNotNull())
    records = good.select(F.inline(F.filter(F.array(req, resp), lambda x: x.isNotNull())))
    rejects = c.where(F.col("_path").isNull()).drop("_path", "_key")
    return records, rejects


def _fingerprint(calls: DataFrame) -> str:
    """A name for a batch of calls that depends on its rows alone, whatever their order."""
    row = F.xxhash64(*calls.columns)
    n, total, mixed = calls.agg(F.count(F.lit(1)), F.sum(row.cast("decimal(20, 0)")), F.bit_xor(row)).first()
    return f"{n}-{total or 0}-{mixed or 0}"


def call_logging(spark: SparkSession, folder: str, target: str | None = None, batch: str | None = None) -> DataFrame:
    """Append the log records of a batch of recorded calls to the log below ``target`` (default: a new one).

    The log keeps the name of every batch it holds, so a batch that is run again, after a
    failure or by mistake, adds nothing. ``batch`` names it; by default its name comes from
    its rows. Calls without a usable path go to the rejects beside the log. Returns the
    whole log.
    """
    calls = read_table(spark, folder, "api_calls")
    records, rejects = calls_to_log(calls)
    base, name = target or job_folder(spark, "call_logging"), batch or _fingerprint(calls)
    write_step(rejects, os.path.join(base, "rejects"), name)
    write_step(records, os.path.join(base, "log"), name)
    return read_steps(spark, os.path.join(base, "log"), records.schema)


def endpoint_sla_report(spark: SparkSession, folder: str, sla_ms: int = 250) -> DataFrame:
    """Per path and hour: calls, forced failures, calls slower than the SLA and
    unmeasured calls; calls without a usable path form the null path."""
    calls = read_table(spark, folder, "api_calls")
    return (calls.groupBy(request_path("url").alias("path"), utc_hour("ts").alias("hour"))
                 .agg(F.count(F.lit(1)).alias("calls"),
                      F.count(F.when(F.col("force_failure"), 1)).alias("failed"),
                      F.count(F.when(F.col("latency_ms") > sla_ms, 1)).alias("slow"),
                      F.count(F.when(F.col("latency_ms").isNull() & ~F.col("force_failure"), 1))
                       .alias("unmeasured")))


def request_records(spark: SparkSession, folder: str) -> DataFrame:
    """The REQUEST log record of every call with a usable path."""
    c = _with_key_and_path(read_table(spark, folder, "api_calls")).where(F.col("_path").isNotNull())
    return c.select(request_record(c).alias("r")).select("r.*")


def response_records(spark: SparkSession, folder: str) -> DataFrame:
    """The RESPONSE log record of every answered call with a usable path."""
    c = _with_key_and_path(read_table(spark, folder, "api_calls")).where(F.col("_path").isNotNull())
    return c.select(response_record(c).alias("r")).where(F.col("r").isNotNull()).select("r.*")


def calls_to_log_records(spark: SparkSession, folder: str) -> DataFrame:
    """Both log records of every usable call, from one scan (not written)."""
    records, _ = calls_to_log(read_table(spark, folder, "api_calls"))
    return records


def correlation_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each call's correlation key, ``ID_<prefix>_<seq>``."""
    calls = read_table(spark, folder, "api_calls")
    return calls.select("call_id", correlation_key().alias("key"))


def request_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Each call's request path (no query or fragment); null when unusable."""
    calls = read_table(spark, folder, "api_calls")
    return calls.select("call_id", "url", request_path("url").alias("path"))


def response_json(spark: SparkSession, folder: str) -> DataFrame:
    """The response body each call logs when it succeeds: ``{"key":"<key>"}``."""
    calls = read_table(spark, folder, "api_calls")
    return calls.select("call_id", response_body(correlation_key()).alias("body"))
