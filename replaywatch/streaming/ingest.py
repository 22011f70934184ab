"""Streaming ingest of raw topic records, and the streams that read raw records."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from replaywatch.plans.ingest import audit_feed
from replaywatch.sources import decode as D
from replaywatch.sources.files import exists
from replaywatch.streaming.jobs import replay_stream

POSITION = ["topic", "partition", "offset"]


def _without_written(batch: DataFrame, batch_id: int, tables: list[str]) -> DataFrame:
    """The batch without positions that earlier batches wrote to any of the tables.

    Only files that can hold the batch's offsets are read.
    """
    spark = batch.sparkSession
    low, high = batch.agg(F.min("offset"), F.max("offset")).first()
    for path in tables:
        if low is not None and exists(spark, path):
            written = (spark.read.schema("topic string, partition int, offset long, batch long").parquet(path)
                       .where((F.col("batch") < batch_id) & F.col("offset").between(low, high)))
            batch = batch.join(written.select(*POSITION), POSITION, "left_anti")
    return batch


def start_ingest(raw: DataFrame, log_path: str, rejects_path: str, checkpoint: str,
                 available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Decode a raw record stream into the typed log and a rejects table.

    Every position is written once, to one of the tables, however late it
    arrives or how often it is delivered. Each micro-batch goes to ``batch=<id>``
    folders of both tables with overwrite, so a batch retried after a failure
    replaces its own output.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = D.raw_positions(batch).persist()
        try:
            good, bad = D.decode(_without_written(batch, batch_id, [log_path, rejects_path]).select(batch.columns))
            good.write.mode("overwrite").parquet(os.path.join(log_path, f"batch={batch_id}"))
            bad.write.mode("overwrite").parquet(os.path.join(rejects_path, f"batch={batch_id}"))
        finally:
            batch.unpersist()

    w = raw.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def replay_from_raw_stream(raw: DataFrame, delay: str, gap_ms: int = 250,
                           window_ms: int = 2000) -> tuple[DataFrame, DataFrame]:
    """(replay rows, rejects) of a raw record stream, times being arrival times.

    Undecodable records go to the rejects stream with their topic and error and
    the rest flows on; start the two frames as two queries, each with its own
    sink and checkpoint.
    """
    good, bad = D.decode(raw)
    return replay_stream(good, delay, gap_ms, window_ms), bad


def audit_stream(log: DataFrame) -> DataFrame:
    """Audit lines of a log stream, stateless: each record as it arrives.

    A redelivered record repeats its line under the same position; readers of
    the line table keep one line per (topic, partition, offset).
    """
    return audit_feed(log)

