"""Stage taps: record counts at each stage of replay detection, as job metrics.

Instead of logging every record at every stage, each stage carries an
``observe`` node; its counts are gathered while the job writes its replay
feeds, so they cost no extra scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from replaywatch.operators import records as R
from replaywatch.operators.bandjoin import band_join
from replaywatch.operators.neighbours import closes_session, opens_session, with_near_neighbours
from replaywatch.schema import LOG_COLUMNS
from replaywatch.session import job_folder
from replaywatch.sources.tables import read_log

STAGES = ["log_rows", "records", "sessions", "markers", "requests", "replay", "replay_reversed"]


def _count(df: DataFrame, name: str, obs: dict, **extra) -> DataFrame:
    o = Observation(name)
    obs[name] = o
    return df.observe(o, F.count(F.lit(1)).alias("rows"), *[v.alias(k) for k, v in extra.items()])


def replay_with_taps(log: DataFrame, obs: dict, gap_ms: int = 250, window_ms: int = 2000,
                     reversed_join: bool = False) -> DataFrame:
    """Replay rows of ``log``, with an observation registered in ``obs`` per stage."""
    narrow = _count(log.select("key", "ts", "topic", "partition", "offset"), "log_rows", obs)
    recs = _count(R.records(narrow.where(F.col("key").isNotNull()), ["key"]), "records", obs)
    nb = with_near_neighbours(recs, gap_ms)
    opens, lone = opens_session(gap_ms), opens_session(gap_ms) & closes_session(gap_ms)
    nb = _count(nb, "neighbours", obs, sessions=F.count(F.when(opens, 1)),
                markers=F.count(F.when(lone, 1)))
    markers = nb.where(lone).select("key", F.col("t").alias("mt"))
    reqs = _count(R.requests(log, LOG_COLUMNS), "requests", obs)
    if reversed_join:
        pairs = band_join(markers.withColumnRenamed("mt", "t"), reqs.withColumnRenamed("t", "rt"),
                          -window_ms, window_ms, right_t="rt", copy_side="left")
    else:
        pairs = band_join(reqs, markers, -window_ms, window_ms, right_t="mt")
    return _count(pairs.select(*LOG_COLUMNS), "replay", obs)


def stage_taps(spark: SparkSession, folder: str) -> DataFrame:
    """Run both replay joins, writing their feeds, and report the record count
    observed at each stage (one row per stage)."""
    base = job_folder(spark, "stage_taps")
    obs1, obs2 = {}, {}
    replay_with_taps(read_log(spark, folder), obs1).write.parquet(os.path.join(base, "replay"))
    replay_with_taps(read_log(spark, folder), obs2, reversed_join=True).write.parquet(
        os.path.join(base, "replay2"))
    nb = obs1["neighbours"].get
    counts = {
        "log_rows": obs1["log_rows"].get["rows"], "records": obs1["records"].get["rows"],
        "sessions": nb["sessions"], "markers": nb["markers"],
        "requests": obs1["requests"].get["rows"], "replay": obs1["replay"].get["rows"],
        "replay_reversed": obs2["replay"].get["rows"],
    }
    return spark.createDataFrame([(s, int(counts[s])) for s in STAGES], "stage string, records bigint")
