"""Laws of the writing jobs, and the spreading of a single busy key."""

import datetime as dt
import os

from pyspark.sql import functions as F

from replaywatch.operators import records as R
from replaywatch.operators import replay as RP
from replaywatch.operators.neighbours import with_near_neighbours
from replaywatch.plans import backfill
from replaywatch.schema import LOG_COLUMNS, LOG_SCHEMA
from replaywatch.sources.tables import read_log
from tests.compare import multiset, spark_rows
from tests.helpers import at


def test_backfill_by_date_equals_whole_log(spark, sf001, tmp_path):
    log = read_log(spark, sf001)
    stored = os.path.join(str(tmp_path), "log")
    backfill.write_by_date(backfill.dedup_log(log), stored, "log_date")
    table = backfill.read_by_date(spark, stored, "log_date")
    dates = sorted(r[0] for r in table.select("log_date").distinct().collect())
    target = os.path.join(str(tmp_path), "replay")
    for d in dates:
        backfill.write_by_date(backfill.replay_for_dates(table, d, d), target, "replay_date")
    # rerunning one date replaces it with identical rows
    backfill.write_by_date(backfill.replay_for_dates(table, dates[0], dates[0]), target, "replay_date")
    got = backfill.read_by_date(spark, target, "replay_date").select(*LOG_COLUMNS)
    assert multiset(spark_rows(got)) == multiset(spark_rows(RP.replay_requests(log)))


def test_backfill_empties_dates_without_replays(spark, tmp_path):
    def table(name, keys):
        # made-up requests for the test, one lone request per day
        rows = [(k, dt.datetime(2024, 3, day, 12, tzinfo=dt.timezone.utc), "/p", "REQUEST", {}, None, None, "commit.log", 0, day)
                for k, day in keys]
        folder = os.path.join(str(tmp_path), name)
        spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(os.path.join(folder, "commit_log.parquet"))
        return folder

    target = os.path.join(str(tmp_path), "replay")
    first, second = table("a", [("x", 4), ("y", 5), ("z", 6)]), table("b", [("v", 4)])
    assert backfill.replay_backfill(spark, first, target=target).count() == 3
    day = dt.date(2024, 3, 5)
    assert backfill.replay_backfill(spark, second, dt.date(2024, 3, 4), day, target=target).count() == 1
    assert {r.key for r in backfill.read_by_date(spark, target, "replay_date").collect()} == {"v", "z"}


def test_pairs_across_midnight(spark, tmp_path):
    # made-up calls around midnight: a lone request just before, its late
    # response just after, and an answered call spanning the boundary
    midnight = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)
    def row(key, ms, action, off):
        return (key, midnight + dt.timedelta(milliseconds=ms), "/p", action, {}, None,
                None if action == "REQUEST" else 200, "commit.log", 0, off)
    rows = [row("a", -100, "REQUEST", 0), row("a", 1500, "RESPONSE", 1),
            row("b", -50, "REQUEST", 2), row("b", 60, "RESPONSE", 3)]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    day1 = backfill.replay_for_dates(log, dt.date(2024, 3, 4), dt.date(2024, 3, 4))
    day2 = backfill.replay_for_dates(log, dt.date(2024, 3, 5), dt.date(2024, 3, 5))
    assert sorted(r.key for r in day1.collect()) == ["a", "a"]
    assert day2.count() == 0


def test_log_dedup_rerun_is_stable(spark, sf001):
    once = backfill.dedup_log(read_log(spark, sf001))
    twice = backfill.dedup_log(once.select(*LOG_COLUMNS))
    assert multiset(spark_rows(once)) == multiset(spark_rows(twice))
    assert once.count() == once.select("topic", "partition", "offset").distinct().count()


def test_one_busy_key_is_spread_over_tasks(spark):
    # one key with a record every 100 ms for 20 minutes
    rows = [("hot", at(i * 100), "commit.log", 0, i) for i in range(12_000)]
    df = spark.createDataFrame(rows, "key string, ts timestamp, topic string, partition int, offset long")
    recs = R.records(df.withColumn("action", F.lit("REQUEST")), ["key"], dedupe=False)
    nb = with_near_neighbours(recs, 250, dedupe=True)
    # look at the shuffle's own spread, not at partitions merged for small data
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        sizes = nb.groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.set(key, before)
    assert len(sizes) > 1
    assert max(r["count"] for r in sizes) < 0.75 * 12_000
    assert nb.where(F.col("prev_t").isNull()).count() == 1


def test_calls_without_a_path_are_rejected(spark):
    from replaywatch.plans.calls import calls_to_log
    from replaywatch.schema import CALLS_SCHEMA

    # made-up recorded calls for the test, one per kind of URL
    urls = ["/api/v1/commit?delay=1", "", "http://[bad::host/x?delay=%zz", "/API/v1/x/#frag",
            "?only=query"]
    rows = [(i, "ab", i + 1, at(i * 1000), u, None, 0, False, 5) for i, u in enumerate(urls)]
    records, rejects = calls_to_log(spark.createDataFrame(rows, CALLS_SCHEMA))
    assert sorted(r.call_id for r in rejects.collect()) == [1, 2, 4]
    got = sorted((r.key, r.action, r.url) for r in records.collect())
    assert got == [("ID_ab_1", "REQUEST", "/api/v1/commit"), ("ID_ab_1", "RESPONSE", "/api/v1/commit"),
                   ("ID_ab_4", "REQUEST", "/API/v1/x/"), ("ID_ab_4", "RESPONSE", "/API/v1/x/")]
