"""Jobs that help choose parameters: gap sweeps, SLA search and distributions.

They all reuse one pass over each record's neighbours: a record's gaps to its
neighbours decide, for every candidate gap at once, whether it opens a session
or is alone in one, so sweeping many gaps costs one shuffle, not one per gap.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replaywatch.functions import utc_hour_of_day
from replaywatch.operators import pairing as PR
from replaywatch.operators import records as R
from replaywatch.operators import sessions as S
from replaywatch.operators._plan import spread
from replaywatch.operators.bandjoin import band_join
from replaywatch.operators.neighbours import with_near_neighbours, with_neighbours
from replaywatch.session import job_folder
from replaywatch.sources.tables import read_log

NEVER = 1 << 62


def _gaps_to_rows(one_row: DataFrame, metrics: list[str], gaps: list[int]) -> DataFrame:
    """Turn a one-row frame with a column ``<metric>_<g>`` per metric and gap
    into rows (gap_ms, metric, value)."""
    return one_row.select(F.explode(F.array(*[
        F.struct(F.lit(g).cast("long").alias("gap_ms"), F.lit(m).alias("metric"),
                 F.col(f"{m}_{g}").cast("long").alias("value"))
        for m in metrics for g in gaps])).alias("r")).select("r.*")


def gap_sweep(spark: SparkSession, folder: str, gaps: list[int] | None = None,
              window_ms: int = 2000) -> DataFrame:
    """For each gap (50, 100, ..., 1000 ms): sessions, markers, replay rows and
    replayed requests, exactly as replay detection computes them."""
    gaps = gaps or list(range(50, 1001, 50))
    log = read_log(spark, folder)
    nb = with_near_neighbours(R.records(log, ["key"], dedupe=False), max(gaps), dedupe=True)
    before = F.coalesce(F.col("t") - F.col("prev_t"), F.lit(NEVER))
    after = F.coalesce(F.col("next_t") - F.col("t"), F.lit(NEVER))
    nb = nb.withColumn("_open", before).withColumn("_iso", F.least(before, after))
    counts = nb.agg(*[F.count(F.when(F.col("_open") > g, 1)).alias(f"sessions_{g}") for g in gaps],
                    *[F.count(F.when(F.col("_iso") > g, 1)).alias(f"markers_{g}") for g in gaps])
    cands = nb.where(F.col("_iso") > min(gaps)).select("key", F.col("t").alias("mt"),
                                                       F.col("_iso").alias("iso"))
    reqs = R.requests_by_bucket(log, ["key"], 2 * window_ms)
    pairs = band_join(reqs, cands, -window_ms, window_ms, right_t="mt")
    # Per request: its pairs at each gap, then one pass over requests for both
    # the pair totals and the requests with at least one pair.
    per_req = pairs.groupBy(*R.POSITION).agg(
        *[F.count(F.when(F.col("iso") > g, 1)).alias(f"p{g}") for g in gaps])
    totals = per_req.agg(
        *[F.sum(f"p{g}").alias(f"replay_rows_{g}") for g in gaps],
        *[F.count(F.when(F.col(f"p{g}") > 0, 1)).alias(f"replayed_requests_{g}") for g in gaps])
    long = (_gaps_to_rows(counts, ["sessions", "markers"], gaps)
            .unionByName(_gaps_to_rows(totals, ["replay_rows", "replayed_requests"], gaps)))
    metrics = ["sessions", "markers", "replay_rows", "replayed_requests"]
    return long.groupBy("gap_ms").agg(*[
        F.coalesce(F.max(F.when(F.col("metric") == m, F.col("value"))), F.lit(0)).alias(m) for m in metrics])


def sla_gap_search(spark: SparkSession, folder: str, target: float = 0.99,
                   max_gap_ms: int = 60_000) -> DataFrame:
    """The smallest whole-millisecond gap (1 to 60000) at which the target
    share of answered requests shares its session with another record.

    A request is covered at gap g exactly when a neighbour of its key lies
    within g, so coverage(g) is the share of answered requests whose nearest
    neighbour is at most g away. The search runs over a histogram of those
    distances, which has at most ``max_gap_ms + 1`` rows whatever the data size.
    """
    log = read_log(spark, folder)
    answered = PR.call_latency(log).where(F.col("latency_ms").isNotNull()).select(*R.POSITION)
    nb = with_neighbours(R.records(log, ["key"], dedupe=False), dedupe=True)
    iso = F.least(F.col("t") - F.col("prev_t"), F.col("next_t") - F.col("t"))
    dist = spread(answered, R.POSITION).join(nb.select(*R.POSITION, iso.alias("d")), R.POSITION)
    # Distances beyond the largest candidate never count; they share one null row.
    hist = (dist.groupBy(F.when(F.col("d") <= max_gap_ms, F.col("d")).alias("d"))
                .agg(F.count(F.lit(1)).alias("c")))
    everything = Window.partitionBy()
    upto = Window.orderBy(F.col("d").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    hist = (hist.withColumn("total", F.sum("c").over(everything))
                .withColumn("cum", F.sum("c").over(upto)))
    reached = F.col("d").isNotNull() & (F.col("cum") >= F.lit(target) * F.col("total"))
    hist = hist.withColumn("first", F.min(F.when(reached, F.col("d"))).over(everything))
    hist = hist.withColumn("gap", F.when(F.col("first").isNotNull(),
                                         F.greatest(F.col("first"), F.lit(1))))
    covered = F.max(F.when(F.col("d").isNotNull() & (F.col("d") <= F.col("gap")), F.col("cum")))
    return hist.agg(F.max("gap").cast("long").alias("gap_ms"),
                    (covered / F.max("total")).alias("coverage"),
                    F.coalesce(F.max("total"), F.lit(0)).cast("long").alias("answered"))


def session_duration_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Sessions of two or more records: count, longest duration and
    approximate p50, p90 and p99 durations."""
    s = S.session_counts(R.records(read_log(spark, folder), ["key"])).where(F.col("n") >= 2)
    d = (F.unix_millis("session_end") - F.unix_millis("session_start"))
    q = F.percentile_approx(d, [0.5, 0.9, 0.99], accuracy)
    return s.agg(F.count(F.lit(1)).alias("sessions"), F.max(d).alias("max_ms"), q.alias("_q")).select(
        "sessions", "max_ms", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def latency_baseline(spark: SparkSession, folder: str, factor: float = 2.0,
                     min_calls: int = 20, accuracy: int = 10_000) -> DataFrame:
    """Expected latency per path and hour of day, learned from the answered
    calls, and each call flagged when it is far slower than expected.

    The baseline per (url, hour of day) holds the call count and approximate
    median and 95th percentile. A call is flagged when its latency exceeds
    ``factor`` times the 95th percentile of its slot and the slot has at
    least ``min_calls`` calls; ``ratio`` is latency over the median.

    The baseline is stored before calls are joined with it: Spark then knows how small it
    is and sends it to the calls, instead of sorting all calls of a busy slot in one task.
    """
    lat = PR.call_latency(read_log(spark, folder)).where(F.col("latency_ms").isNotNull())
    lat = lat.withColumn("hour_of_day", utc_hour_of_day("ts"))
    q = F.percentile_approx("latency_ms", [0.5, 0.95], accuracy)
    base = (lat.groupBy("url", "hour_of_day")
               .agg(F.count(F.lit(1)).alias("slot_calls"), q.alias("_q"))
               .select("url", "hour_of_day", "slot_calls", F.col("_q")[0].alias("expected_ms"),
                       F.col("_q")[1].alias("p95_ms")))
    stored = os.path.join(job_folder(spark, "latency_baseline"), "slots")
    base.write.parquet(stored)
    base = spark.read.schema(base.schema).parquet(stored)
    j = lat.join(base, ["url", "hour_of_day"])
    flagged = ((F.col("slot_calls") >= min_calls)
               & (F.col("latency_ms") > F.lit(factor) * F.col("p95_ms")))
    return j.select("key", "ts", "url", "topic", "partition", "offset", "hour_of_day", "latency_ms",
                    "expected_ms", "p95_ms", "slot_calls",
                    (F.col("latency_ms") / F.greatest(F.col("expected_ms"), F.lit(1))).alias("ratio"),
                    flagged.alias("flagged"))
