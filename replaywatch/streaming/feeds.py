"""Write a replay stream to a feed laid out like a topic.

Each replay row keeps its request's key, value and partition and gets the next
offset of that partition on the feed, continuing across micro-batches. A
micro-batch writes its rows to ``batch=<id>`` and the next free offset of every
partition to ``_next/batch=<id>``, both with overwrite: a batch retried after a
failure recomputes the same offsets from the previous batch's table and
replaces its own output, so offsets stay contiguous and nothing repeats.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from replaywatch.operators.numbering import number_rows
from replaywatch.schema import LOG_COLUMNS, LOG_SCHEMA
from replaywatch.sources import files

NEXT = "_next"
FEED_BUCKET = 100_000


def _previous_next(spark, feed_path: str, batch_id: int) -> DataFrame | None:
    """Next free offsets per partition after the latest earlier batch."""
    folder = os.path.join(feed_path, NEXT)
    done = sorted(int(d.split("=", 1)[1]) for d in files.list_names(spark, folder)
                  if d.startswith("batch=") and int(d.split("=", 1)[1]) < batch_id
                  and files.exists(spark, os.path.join(folder, d, "_SUCCESS")))
    if not done:
        return None
    return spark.read.parquet(os.path.join(folder, f"batch={done[-1]}"))


def feed_batch(rows: DataFrame, batch_id: int, feed_path: str, topic: str) -> None:
    """Append one micro-batch of replay rows to the feed at ``feed_path``."""
    spark = rows.sparkSession
    src = rows.select(*[F.col(c).alias(f"src_{c}") if c in ("topic", "offset") else F.col(c)
                        for c in LOG_COLUMNS])
    numbered = number_rows(src, ["partition"], ["src_offset", "src_topic", "ts"],
                           F.floor(F.col("src_offset") / F.lit(FEED_BUCKET)), out="n")
    prev = _previous_next(spark, feed_path, batch_id)
    if prev is not None:
        numbered = numbered.join(prev, "partition", "left")
    else:
        numbered = numbered.withColumn("next_offset", F.lit(None).cast("long"))
    out = numbered.select("key", "ts", "url", "action", "headers", "body", "status",
                          F.lit(topic).alias("topic"), "partition",
                          (F.coalesce("next_offset", F.lit(0)) + F.col("n")).alias("offset"))
    out.write.mode("overwrite").parquet(os.path.join(feed_path, f"batch={batch_id}"))
    written = spark.read.parquet(os.path.join(feed_path, f"batch={batch_id}"))
    counts = written.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))
    nxt = counts if prev is None else (
        prev.join(counts.withColumnRenamed("next_offset", "new"), "partition", "full_outer")
            .select("partition", F.coalesce("new", "next_offset").alias("next_offset")))
    nxt.write.mode("overwrite").parquet(os.path.join(feed_path, NEXT, f"batch={batch_id}"))


def start_feed(replay_rows: DataFrame, feed_path: str, topic: str, checkpoint: str,
               available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start writing a replay stream to a feed; see :func:`feed_batch`."""
    w = (replay_rows.writeStream
         .foreachBatch(lambda df, bid: feed_batch(df, bid, feed_path, topic))
         .option("checkpointLocation", checkpoint))
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def read_feed(spark, feed_path: str) -> DataFrame:
    """The feed's records (all batches)."""
    return (spark.read.schema(LOG_SCHEMA).option("basePath", feed_path)
                 .parquet(os.path.join(feed_path, "batch=*")).select(*LOG_COLUMNS))
