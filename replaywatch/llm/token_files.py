"""Document lengths in flat token files that have no index.

A file is a row of token ids of one width; an end-of-document id closes each
document. Files are cut into blocks, each block is searched for that id at once,
and a prefix scan over the blocks of a file joins documents that cross their edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20


def document_lengths(files: DataFrame, end_id: int, id_bytes: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Tokens of every document in flat token files.

    ``files`` has ``path`` and ``content`` as Spark's ``binaryFile`` source reads
    them; other columns are ignored. Ids are little-endian unsigned integers of
    ``id_bytes`` bytes. One row per document: ``path``, ``document`` (its number in
    the file, from 0), ``first_token``, ``n_tokens`` (without the closing id) and
    ``closed``, false for tokens after a file's last ``end_id``. Null and empty files
    have no documents; bytes that do not fill an id at a file's end are ignored.
    Paths must be distinct, as that source gives them.
    """
    block_ids = max(block_bytes // id_bytes, 1)
    size = F.floor(F.length("content") / id_bytes)
    blocks = files.select("path", "content", size.alias("size")).filter("size > 0").select(
        "path", "size", F.explode(F.sequence(F.lit(0), F.floor((F.col("size") - 1) / block_ids))).alias("block"),
        "content").select("path", "size", "block", F.expr(
        f"substring(content, cast(block * {block_ids * id_bytes} + 1 as int), {block_ids * id_bytes})").alias("ids"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = []
            for block, ids in zip(batch.column("block").to_pylist(), batch.column("ids")):
                data = ids.as_buffer()
                found = np.frombuffer(data, dtype=f"<u{id_bytes}", count=data.size // id_bytes)
                ends.append(np.flatnonzero(found == end_id) + block * block_ids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("path"), batch.column("size"), batch.column("block"), pa.array(ends, pa.list_(pa.int64()))],
                ["path", "size", "block", "ends"])

    found = blocks.mapInArrow(search, "path string, size long, block long, ends array<long>")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last_block = F.col("block") == F.floor((F.col("size") - 1) / block_ids)
    stitched = found.select(
        "path", "size", "ends", last_block.alias("last_block"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1)).alias("last_end"))
    open_end = F.when(F.col("last_block") & (F.coalesce(F.array_max("ends"), "last_end") < F.col("size") - 1),
                      F.array("size")).otherwise(F.array().cast("array<bigint>"))
    bounded = stitched.select("path", "size", "documents", F.concat("ends", open_end).alias("ends"),
                              F.concat(F.array("last_end"), "ends").alias("before"))
    each = bounded.select("path", "size", "documents", F.posexplode(F.arrays_zip("before", "ends")).alias("i", "bounds"))
    first = F.col("bounds.before") + 1
    return each.filter("bounds.ends is not null").select(
        "path", (F.col("documents") + F.col("i")).alias("document"), first.alias("first_token"),
        (F.col("bounds.ends") - first).alias("n_tokens"), (F.col("bounds.ends") < F.col("size")).alias("closed"))
