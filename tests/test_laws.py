"""Laws the jobs must keep, checked on the stored tables and on hand-built rows."""

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from replaywatch.operators import records as R
from replaywatch.operators import replay as RP
from replaywatch.operators import sessions as S
from replaywatch.operators.neighbours import with_neighbours, with_session_start
from replaywatch.plans import ingest, stores
from replaywatch.schema import LOG_COLUMNS, LOG_SCHEMA
from replaywatch.sources import decode as D
from replaywatch.sources.encode import encode
from replaywatch.sources.tables import read_log, read_table
from tests.compare import multiset, spark_rows
from tests.helpers import GOLDEN, at, log_rows


def _same(a, b):
    return multiset(spark_rows(a)) == multiset(spark_rows(b))


def test_both_join_orders_give_the_same_rows(spark, sf001):
    log = read_log(spark, sf001)
    assert _same(RP.replay_requests(log), RP.replay_requests_reversed(log))


def test_session_counts_sum_to_records(spark, sf001):
    log = read_log(spark, sf001)
    recs = R.records(log, ["key"])
    total = S.session_counts(recs).agg(F.sum("n")).first()[0]
    assert total == recs.count()


def test_input_order_does_not_matter(spark):
    rows = log_rows(GOLDEN)
    shuffled = rows[:]
    random.Random(7).shuffle(shuffled)
    a = spark.createDataFrame(rows, LOG_SCHEMA)
    b = spark.createDataFrame(shuffled, LOG_SCHEMA).repartition(3)
    assert _same(RP.replay_requests(a), RP.replay_requests(b))
    assert _same(S.session_counts(R.records(a, ["key"])), S.session_counts(R.records(b, ["key"])))


@pytest.mark.parametrize("width", [1, 7, 250, 86_400_000])
def test_bucket_width_does_not_change_sessions(spark, sf001, width):
    recs = R.records(read_log(spark, sf001), ["key"]).select("key", "t")
    ref = S.session_counts(recs)
    assert _same(S.session_counts(recs, bucket_ms=width), ref)
    assert _same(S.lone_records(recs, bucket_ms=width), S.lone_records(recs))


def test_neighbours_match_a_plain_window(spark, sf001):
    from pyspark.sql import Window
    recs = R.records(read_log(spark, sf001), ["key"]).select("key", "t", "partition", "offset")
    w = Window.partitionBy("key").orderBy("t", "partition", "offset")
    plain = recs.select("key", "t", "partition", "offset", F.lag("t").over(w).alias("prev_t"),
                        F.lead("t").over(w).alias("next_t"))
    ours = with_neighbours(recs, 333, tiebreak=["partition", "offset"])
    assert _same(ours.select(*plain.columns), plain)


def test_session_start_with_tiny_buckets(spark, sf001):
    recs = R.records(read_log(spark, sf001), ["key"]).select("key", "t")
    a = with_session_start(recs, 250, bucket_ms=3).select("key", "t", "session_start")
    b = with_session_start(recs, 250).select("key", "t", "session_start")
    assert _same(a, b)


def test_session_merge_is_a_recompute_in_any_grouping(spark, sf001):
    store = read_table(spark, sf001, "session_store")
    whole = stores.merge_session_tables(store)
    assert whole.agg(F.sum("n")).first()[0] == store.distinct().agg(F.sum("n")).first()[0]
    # merge two halves of the stores first, then merge the results
    names = sorted(r.store for r in store.select("store").distinct().collect())
    half = names[: len(names) // 2]
    a = stores.merge_session_tables(store.where(F.col("store").isin(half)))
    b = stores.merge_session_tables(store.where(~F.col("store").isin(half)))
    parts = a.select("key", F.lit("a").alias("store"), "session_start", "session_end", "n").unionByName(
        b.select("key", F.lit("b").alias("store"), "session_start", "session_end", "n"))
    again = stores.merge_session_tables(parts).drop("stores")
    assert _same(again, whole.drop("stores"))


def test_export_then_ingest_is_lossless(spark, sf001):
    log = R.distinct_positions(read_log(spark, sf001))
    raw = encode(log).select("key", "value", "topic", "partition", "offset", "timestamp",
                             F.lit(0).alias("timestampType"))
    good, bad = D.decode(raw)
    assert bad.count() == 0
    assert _same(good.select(*LOG_COLUMNS), log.select(*LOG_COLUMNS))


def test_export_keeps_awkward_text(spark):
    # made-up record text for the test: control characters, quotes, non-BMP
    text = 'tab\tnl\ncr\r quote" back\\ nul\x00 bell\x07   emoji \U0001F600 ü'
    row = ("k", dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), "/p", "REQUEST",
           {"X-A": text, "b": ""}, text, None, "commit.log", 0, 0)
    log = spark.createDataFrame([row], LOG_SCHEMA)
    good, bad = D.decode(encode(log).withColumn("timestampType", F.lit(0)))
    assert bad.count() == 0
    assert _same(good, log)


def test_ingest_and_rejects_partition_the_positions(spark, sf001):
    good = ingest.log_ingest(spark, sf001).select("topic", "partition", "offset")
    bad = ingest.log_skip_corrupt(spark, sf001).select("topic", "partition", "offset")
    allpos = read_table(spark, sf001, "raw_records").select("topic", "partition", "offset").distinct()
    assert good.intersect(bad).count() == 0
    assert _same(good.unionByName(bad), allpos)


def test_replay_once_is_distinct_replay(spark, sf001):
    log = read_log(spark, sf001)
    once = RP.replay_once(log).select("topic", "partition", "offset")
    distinct = RP.replay_requests(log).select("topic", "partition", "offset").distinct()
    assert _same(once, distinct)


def test_gap_sweep_is_monotone(spark, sf001):
    from replaywatch.plans.tuning import gap_sweep
    pdf = gap_sweep(spark, sf001).toPandas().sort_values("gap_ms")
    assert pdf["sessions"].is_monotonic_decreasing and pdf["markers"].is_monotonic_decreasing
    assert isinstance(pdf, pd.DataFrame)
