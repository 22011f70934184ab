"""Log audit jobs: positions, arrival order, keys and per-path or per-process counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replaywatch.functions import from_millis, process_prefix, utc_hour
from replaywatch.operators import positions as PO
from replaywatch.operators import records as R
from replaywatch.operators import replay as RP
from replaywatch.operators import sessions as S
from replaywatch.schema import LOG_COLUMNS, REQUEST, RESPONSE
from replaywatch.sources.tables import read_log


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per log partition: rows, distinct, repeated and missing offsets, and
    the number of runs of missing offsets."""
    return PO.offset_audit(read_log(spark, folder))


def out_of_order_records(spark: SparkSession, folder: str, threshold_ms: int = 1000) -> DataFrame:
    """Records written more than 1 s after a later-stamped record of their
    partition, with how late they are."""
    recs = R.records(read_log(spark, folder), ["key", "ts"], keep_null_keys=True)
    late = PO.with_lateness(recs)
    return (late.where(F.col("lateness_ms") > threshold_ms)
                .select("topic", "partition", "offset", "key", "ts", "lateness_ms"))


def watermark_sizing(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Lateness that 99% and 99.9% of late records stay within, to size a
    stream's watermark delay; with the count and the maximum."""
    recs = R.records(read_log(spark, folder), ["key", "ts"], keep_null_keys=True)
    late = PO.with_lateness(recs).where(F.col("lateness_ms") > 0)
    q = F.percentile_approx("lateness_ms", [0.99, 0.999], accuracy)
    return late.agg(F.count(F.lit(1)).alias("late_records"), F.max("lateness_ms").alias("max_ms"),
                    q.alias("_q")).select("late_records", "max_ms", F.col("_q")[0].alias("p99"),
                                          F.col("_q")[1].alias("p999"))


def key_partition_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Keys written to more than one log partition."""
    recs = R.records(read_log(spark, folder), ["key"], with_time=False)
    g = recs.groupBy("key").agg(
        F.count_distinct("topic", "partition").alias("partitions"),
        F.count(F.lit(1)).alias("records"))
    return g.where(F.col("partitions") >= 2)


def hot_keys(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten keys with the most records and their share of all keyed records.

    The top-k is taken per task and merged; the total is a scalar subquery.
    """
    counts = R.records(read_log(spark, folder), ["key"], with_time=False).groupBy("key").agg(
        F.count(F.lit(1)).alias("records"))
    total = counts.agg(F.sum("records")).scalar()
    top = counts.orderBy(F.col("records").desc(), F.col("key").asc()).limit(k)
    w = Window.orderBy(F.col("records").desc(), F.col("key").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "key", "records",
                      (F.col("records") / total).alias("share"))


def log_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The latest written record of each key (greatest partition, offset).

    ``max_by`` is combined map-side, so a key with many records sends one
    candidate per task through the shuffle.
    """
    log = read_log(spark, folder).where(F.col("key").isNotNull())
    latest = log.groupBy("key").agg(
        F.max_by(F.struct(*[c for c in LOG_COLUMNS if c != "key"]),
                 F.struct("partition", "offset")).alias("r"))
    return latest.select("key", *[F.col(f"r.{c}").alias(c) for c in LOG_COLUMNS if c != "key"])


def key_reuse(spark: SparkSession, folder: str, idle_ms: int = 60_000) -> DataFrame:
    """Keys used by separate bursts of records more than a minute apart."""
    bursts = S.session_counts(R.records(read_log(spark, folder), ["key"]), idle_ms)
    g = bursts.groupBy("key").agg(F.sum("n").alias("records"), F.count(F.lit(1)).alias("bursts"),
                                  F.min("session_start").alias("first_ts"),
                                  F.max("session_end").alias("last_ts"))
    return g.where(F.col("bursts") >= 2)


def distinct_keys_per_hour(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct keys per UTC hour (HyperLogLog++, ~1% error)."""
    log = read_log(spark, folder).where(F.col("key").isNotNull())
    return (log.groupBy(utc_hour("ts").alias("hour"))
               .agg(F.approx_count_distinct("key", rsd).cast("double").alias("keys")))


def response_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Responses per path and status (null status its own group)."""
    recs = R.records(read_log(spark, folder), ["key", "url", "status", "action"],
                     keep_null_keys=True, action=RESPONSE, with_time=False)
    return recs.groupBy("url", "status").agg(F.count(F.lit(1)).alias("responses"))


def process_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per serving process and hour: requests, responses and replay rows."""
    log = read_log(spark, folder)
    recs = R.records(log, ["key", "action"]).withColumn("prefix", process_prefix("key"))
    hour = utc_hour(from_millis("t")).alias("hour")
    counts = (recs.where(F.col("prefix").isNotNull()).groupBy("prefix", hour)
                  .agg(F.count(F.when(F.col("action") == REQUEST, 1)).alias("requests"),
                       F.count(F.when(F.col("action") == RESPONSE, 1)).alias("responses")))
    pairs = RP.request_marker_pairs(log, request_columns=["key"]).withColumn(
        "prefix", process_prefix("key"))
    replays = (pairs.where(F.col("prefix").isNotNull()).groupBy("prefix", hour)
                    .agg(F.count(F.lit(1)).alias("replay_rows")))
    return (counts.join(replays, ["prefix", "hour"], "left")
                  .select("prefix", "hour", "requests", "responses",
                          F.coalesce("replay_rows", F.lit(0)).alias("replay_rows")))


def replay_by_path_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Replay rows per request path and hour, with distinct requests and keys."""
    pairs = RP.request_marker_pairs(read_log(spark, folder), request_columns=["key", "url"])
    per_req = pairs.groupBy("url", "key", *R.POSITION, "t").agg(F.count(F.lit(1)).alias("n"))
    return (per_req.groupBy("url", utc_hour(from_millis("t")).alias("hour"))
                   .agg(F.sum("n").alias("replay_rows"), F.count(F.lit(1)).alias("requests"),
                        F.count_distinct("key").alias("keys")))


def late_rows(log: DataFrame, delay_ms: int) -> DataFrame:
    """Keyed records a replay stream with watermark delay ``delay_ms`` drops.

    A stream reads each log partition in offset order; a record is behind the
    watermark when a record earlier in its partition is more than the delay
    newer. The watermark of a stream over several partitions follows the
    newest record of any of them, so this is the least a stream drops.
    """
    recs = R.records(log, ["key", "ts", "action"])
    return PO.with_lateness(recs).where(F.col("lateness_ms") > delay_ms)


def late_row_report(spark: SparkSession, folder: str, delay_ms: int = 30_000) -> DataFrame:
    """Which log rows a replay stream with a ``delay_ms`` watermark drops as
    late, and what each drop does to replay detection for its key.

    Replay pairs are computed with and without the dropped rows. A pair only
    present without them is a false replay (typically a dropped response
    leaves its request alone); a pair only present with them is a missed
    replay. Each dropped row reports those counts for its key and an
    ``effect``: false_replay, missed_replay, both or none.
    """
    log = read_log(spark, folder)
    dropped = late_rows(log, delay_ms)
    kept = log.join(dropped.select(*R.POSITION), R.POSITION, "left_anti")
    full = RP.request_marker_pairs(log, request_columns=["key"]).groupBy("key", *R.POSITION).agg(
        F.count(F.lit(1)).alias("a"))
    part = RP.request_marker_pairs(kept, request_columns=["key"]).groupBy("key", *R.POSITION).agg(
        F.count(F.lit(1)).alias("b"))
    diff = (full.join(part, ["key", *R.POSITION], "full_outer")
                .select("key", (F.coalesce("b", F.lit(0)) - F.coalesce("a", F.lit(0))).alias("d"))
                .groupBy("key").agg(F.sum(F.greatest("d", F.lit(0))).alias("false_replays"),
                                    F.sum(F.greatest(-F.col("d"), F.lit(0))).alias("missed_replays")))
    out = dropped.join(diff, "key", "left").select(
        "topic", "partition", "offset", "key", "action", "ts", "lateness_ms",
        F.coalesce("false_replays", F.lit(0)).cast("long").alias("false_replays"),
        F.coalesce("missed_replays", F.lit(0)).cast("long").alias("missed_replays"))
    effect = (F.when((F.col("false_replays") > 0) & (F.col("missed_replays") > 0), "both")
               .when(F.col("false_replays") > 0, "false_replay")
               .when(F.col("missed_replays") > 0, "missed_replay").otherwise("none"))
    return out.withColumn("effect", effect)
