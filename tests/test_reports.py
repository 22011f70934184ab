"""Jobs whose result no SQL statement fixes, against hand-built cases and
brute-force checks."""

import datetime as dt
import re
from collections import Counter

from pyspark.sql import functions as F

from replaywatch.operators import replay as RP
from replaywatch.plans import alerts, audit, ingest
from replaywatch.schema import LOG_SCHEMA
from replaywatch.sources import decode as D
from replaywatch.sources.tables import read_table
from tests.compare import multiset, spark_rows

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _row(key, ms, action, offset):
    return (key, T0 + dt.timedelta(milliseconds=ms), "/p", action, {}, None,
            None if action == "REQUEST" else 200, "commit.log", 0, offset)


def test_late_response_is_reported_as_false_replay(spark):
    # made-up log for the test: call "a" is answered after 100 ms, but its
    # response arrives (by offset) after a record 90 s newer
    rows = [_row("a", 0, "REQUEST", 0), _row("x", 90_000, "REQUEST", 1),
            _row("x", 90_010, "RESPONSE", 2), _row("a", 100, "RESPONSE", 3)]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    late = audit.late_rows(log, 30_000).collect()
    assert [(r.key, r.action) for r in late] == [("a", "RESPONSE")]
    # the job itself reads a folder; run its logic on the same rows
    dropped = audit.late_rows(log, 30_000)
    kept = log.join(dropped.select("topic", "partition", "offset"),
                    ["topic", "partition", "offset"], "left_anti")
    assert RP.replay_requests(log).count() == 0
    assert [r.key for r in RP.replay_requests(kept).collect()] == ["a"]


def test_late_row_report_runs_on_tables(spark, sf001):
    rows = audit.late_row_report(spark, sf001).collect()
    assert all(r.lateness_ms > 30_000 for r in rows)
    assert {r.effect for r in rows} <= {"false_replay", "missed_replay", "both", "none"}


def test_alert_lines_cover_both_feeds(spark, sf001):
    from replaywatch.sources.tables import read_log
    n = RP.replay_requests(read_log(spark, sf001)).count()
    rows = alerts.replay_alert_job(spark, sf001).collect()
    assert Counter(r.feed for r in rows) == {1: n, 2: n}
    offsets = {}
    for r in rows:
        m = re.match(r"(?:\(v2\) )?REPLAY NEEDED : topic=(\S+), offset=(\d+), key=", r.line)
        offsets.setdefault(m.group(1), []).append(int(m.group(2)))
    assert set(offsets) == {"commit.log.replay", "commit.log.replay2"}


def test_feed_offsets_are_contiguous_per_partition(spark, sf001):
    from replaywatch.sources.tables import read_log
    feed = alerts.as_feed(RP.replay_requests(read_log(spark, sf001)), "commit.log.replay")
    per = feed.groupBy("partition").agg(F.count("*").alias("c"), F.min("offset").alias("lo"),
                                        F.max("offset").alias("hi"),
                                        F.count_distinct("offset").alias("d")).collect()
    assert all(r.lo == 0 and r.hi == r.c - 1 and r.d == r.c for r in per)


def test_replay_from_raw_is_replay_over_decoded_records(spark, sf001):
    raw = read_table(spark, sf001, "raw_records")
    good, _ = D.decode(D.raw_positions(raw))
    assert multiset(spark_rows(ingest.replay_from_raw(spark, sf001))) == \
        multiset(spark_rows(RP.replay_requests(good)))
