"""Replay feeds as topics, and the REPLAY NEEDED alert lines read from them.

Each replay feed is written like a topic: a row keeps its request's key and
partition (keyed writes land in the key's partition) and gets the next offset
of that partition on the feed topic. The alert job reads both feeds and prints
one line per feed row, the second feed's lines marked ``(v2)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaywatch.functions import render_value
from replaywatch.operators import replay as RP
from replaywatch.operators.numbering import number_rows
from replaywatch.schema import LOG_COLUMNS, LOG_SCHEMA, REPLAY2_TOPIC, REPLAY_TOPIC
from replaywatch.session import job_folder
from replaywatch.sources.tables import read_log
from replaywatch.streaming.sources import read_stream, write_stream

FEED_BUCKET = 100_000


def as_feed(rows: DataFrame, topic: str) -> DataFrame:
    """Replay rows as records of feed ``topic``: same key, value and partition,
    offsets 0, 1, ... per partition in order of the source position."""
    src = rows.select(*[F.col(c).alias(f"src_{c}") if c in ("topic", "offset") else F.col(c)
                        for c in LOG_COLUMNS])
    numbered = number_rows(src, ["partition"], ["src_offset", "src_topic", "ts"],
                           F.floor(F.col("src_offset") / F.lit(FEED_BUCKET)), out="offset")
    return numbered.select("key", "ts", "url", "action", "headers", "body", "status",
                           F.lit(topic).alias("topic"), "partition", "offset")


def alert_lines(feed: DataFrame, feed_no: int) -> DataFrame:
    """One alert line per feed record; works on batch and streaming feeds."""
    prefix = "" if feed_no == 1 else "(v2) "
    line = F.concat(F.lit(prefix + "REPLAY NEEDED : topic="), F.col("topic"),
                    F.lit(", offset="), F.col("offset").cast("string"),
                    F.lit(", key="), F.coalesce(F.col("key"), F.lit("null")),
                    F.lit(", value="), render_value())
    return feed.select(F.lit(feed_no).alias("feed"), line.alias("line"))


def replay_alert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write both replay feeds of the log, then stream alert lines from them
    into a table sink; returns the lines written."""
    log = read_log(spark, folder)
    base = job_folder(spark, "replay_alerts")
    feeds = {1: os.path.join(base, "replay"), 2: os.path.join(base, "replay2")}
    for number, rows, topic in ((1, RP.replay_requests(log), REPLAY_TOPIC),
                                (2, RP.replay_requests_reversed(log), REPLAY2_TOPIC)):
        # Numbering reads its rows twice; stored rows spare it a second replay join.
        found = os.path.join(base, f"rows-{number}")
        rows.write.parquet(found)
        as_feed(spark.read.schema(LOG_SCHEMA).parquet(found), topic).write.parquet(feeds[number])
    sink = os.path.join(base, "alerts")
    lines = alert_lines(read_stream(spark, feeds[1], LOG_SCHEMA), 1).unionByName(
        alert_lines(read_stream(spark, feeds[2], LOG_SCHEMA), 2))
    write_stream(lines, sink, os.path.join(base, "checkpoint")).awaitTermination()
    return spark.read.schema("feed int, line string").parquet(sink)
