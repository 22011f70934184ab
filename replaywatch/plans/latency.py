"""Latency and SLA jobs: pairing requests with responses and reporting on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replaywatch.functions import utc_date, utc_hour
from replaywatch.operators import pairing as PR
from replaywatch.operators._plan import spread
from replaywatch.operators.bandjoin import band_join
from replaywatch.operators import records as R
from replaywatch.operators import replay as RP
from replaywatch.sources.tables import read_log

SLA_MS = 250
HORIZON_MS = 60_000


def call_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Each request with the first response of its key at or after it (within
    60 s): response time, latency and status."""
    return PR.call_latency(read_log(spark, folder), HORIZON_MS).drop("t")


def _replayed_positions(log: DataFrame) -> DataFrame:
    """Positions of requests that replay detection lists (each once)."""
    reqs = R.requests_by_bucket(log, ["key"], 2 * RP.DEFAULT_WINDOW_MS)
    return band_join(reqs, RP.markers(log), -RP.DEFAULT_WINDOW_MS, RP.DEFAULT_WINDOW_MS,
                     how="left_semi", right_t="mt").select(*R.POSITION)


def call_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Each request classified as answered within the SLA, slow or unanswered,
    and whether replay detection flagged it."""
    log = read_log(spark, folder)
    lat = PR.call_latency(log, HORIZON_MS)
    flagged = _replayed_positions(log).withColumn("replayed", F.lit(True))
    return (spread(lat, R.POSITION).join(flagged, R.POSITION, "left")
               .select("key", "topic", "partition", "offset",
                       PR.outcome(F.col("latency_ms"), SLA_MS).alias("outcome"),
                       F.coalesce("replayed", F.lit(False)).alias("replayed")))


def unanswered_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests with no response of the same key within 250 ms after them."""
    return PR.unanswered_requests(read_log(spark, folder), SLA_MS)


def sla_breach_by_path_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per request path and hour: requests, those answered within 250 ms,
    breaches and the breach rate."""
    r = PR.with_next_response(read_log(spark, folder), ["key", "url", "ts"])
    answered = F.col("resp").isNotNull() & (F.col("resp.t") - F.col("t") <= SLA_MS)
    g = (r.groupBy("url", utc_hour(F.timestamp_millis("t")).alias("hour"))
          .agg(F.count(F.lit(1)).alias("requests"),
               F.count(F.when(answered, 1)).alias("answered")))
    return (g.withColumn("breaches", F.col("requests") - F.col("answered"))
             .withColumn("breach_rate", F.col("breaches") / F.col("requests")))


def orphan_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Responses with no request of their key within 60 s either side."""
    return PR.orphan_responses(read_log(spark, folder), HORIZON_MS)


def clock_skew_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Responses stamped up to 1 s before their call's request."""
    return PR.clock_skew_pairs(read_log(spark, folder), 1000, HORIZON_MS)


def retried_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests repeated under the same key within 2 s, with the time since
    the previous attempt."""
    return PR.retried_requests(read_log(spark, folder), 2000)


def latency_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per path: answered calls and approximate p50, p95 and p99 latency.

    ``percentile_approx`` keeps a mergeable sketch per task, so a busy path
    costs one small buffer per task, not one task holding the path.
    """
    lat = PR.call_latency(read_log(spark, folder), HORIZON_MS).where(F.col("latency_ms").isNotNull())
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return (lat.groupBy("url").agg(F.count(F.lit(1)).alias("calls"), q.alias("_q"))
               .select("url", "calls", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                       F.col("_q")[2].alias("p99")))


def top_per_group(df: DataFrame, group: str, order: list, k: int,
                  salts: int | None = None) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with ``rank`` from 1.

    Exact two-phase top-k: rows are first ranked within (group, salt) and cut
    to k, so a group holding most rows is spread over ``salts`` tasks (by
    default as many as the session's shuffle partitions); the final ranking
    sees at most ``k * salts`` rows per group.
    """
    if salts is None:
        salts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    salt = F.pmod(F.xxhash64(*[c for c in df.columns]), F.lit(salts))
    pre = df.withColumn("_salt", salt)
    w1 = Window.partitionBy(group, "_salt").orderBy(*order)
    pre = pre.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(group).orderBy(*order)
    return (pre.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k)
               .drop("_salt", "_r"))


def slowest_calls(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten slowest answered requests per path (ties by position)."""
    lat = (PR.call_latency(read_log(spark, folder), HORIZON_MS)
             .where(F.col("latency_ms").isNotNull())
             .select("url", "key", "ts", "latency_ms", "topic", "partition", "offset"))
    top = top_per_group(lat, "url", [F.col("latency_ms").desc(), "topic", "partition", "offset"], k)
    return top.select("url", F.col("rank").cast("int").alias("rank"), "key", "ts", "latency_ms",
                      "topic", "partition", "offset")


def daily_sla_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of request time: requests by outcome, replay rows and
    replayed requests, missed (unanswered, not replayed) and needless
    (answered, replayed) replays."""
    log = read_log(spark, folder)
    lat = PR.call_latency(log, HORIZON_MS)
    pairs = RP.request_marker_pairs(log, request_columns=["key"])
    per_req = pairs.groupBy(*R.POSITION).agg(F.count(F.lit(1)).alias("_pairs"))
    o = lat.join(per_req, R.POSITION, "left").withColumn("_o", PR.outcome(F.col("latency_ms"), SLA_MS))
    replayed = F.col("_pairs").isNotNull()
    return (o.groupBy(utc_date(F.timestamp_millis("t")).alias("day"))
             .agg(F.count(F.lit(1)).alias("requests"),
                  F.count(F.when(F.col("_o") == "answered", 1)).alias("answered"),
                  F.count(F.when(F.col("_o") == "slow", 1)).alias("slow"),
                  F.count(F.when(F.col("_o") == "unanswered", 1)).alias("unanswered"),
                  F.coalesce(F.sum("_pairs"), F.lit(0)).cast("long").alias("replay_rows"),
                  F.count(F.when(replayed, 1)).alias("replayed_requests"),
                  F.count(F.when((F.col("_o") == "unanswered") & ~replayed, 1)).alias("missed"),
                  F.count(F.when((F.col("_o") == "answered") & replayed, 1)).alias("needless")))


def needless_replays_by_path_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per request path and hour: replay rows and replayed requests, and how
    many of them concern requests answered within the SLA, i.e. replays the
    session rule triggers although the call succeeded in time."""
    log = read_log(spark, folder)
    pairs = RP.request_marker_pairs(log, request_columns=["key", "url"])
    per_req = pairs.groupBy("url", *R.POSITION, "t").agg(F.count(F.lit(1)).alias("rows"))
    lat = PR.call_latency(log, HORIZON_MS).select(*R.POSITION, "latency_ms")
    j = per_req.join(lat, R.POSITION, "left")
    answered = F.col("latency_ms").isNotNull() & (F.col("latency_ms") <= SLA_MS)
    g = (j.groupBy("url", utc_hour(F.timestamp_millis("t")).alias("hour"))
          .agg(F.sum("rows").alias("replay_rows"), F.count(F.lit(1)).alias("replayed_requests"),
               F.coalesce(F.sum(F.when(answered, F.col("rows"))), F.lit(0)).alias("needless_rows"),
               F.count(F.when(answered, 1)).alias("needless_requests")))
    return g.withColumn("needless_share", F.col("needless_rows") / F.col("replay_rows"))
