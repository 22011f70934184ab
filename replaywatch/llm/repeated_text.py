"""Removal of text that repeats an earlier 100-byte string anywhere in the corpus.

Suffix sorting by bucket refinement, spread over a cluster. Every start of a
100-byte string is a suffix to place; suffixes that agree in their first bytes
share a bucket, and buckets are refined by identifiers at further offsets:

1. Initial buckets are 48-grams. Each 100-byte string is filed under the smallest
   of the 48-gram hashes inside it (leftmost of equals), so equal strings always
   share a bucket, and neighbouring strings share one entry: a run of starts.
2. A bucket is refined by the identifier of each entry's whole extent, from its
   first start to the end of its last string. An entry whose extent occurred
   earlier repeats as a whole. An entry alone in its bucket is unique.
3. Only entries that share a bucket but not an extent are refined to single
   100-byte identifiers, whose first occurrence stays.

Identifiers derive from content alone (prefix sums of one pass over the bytes),
so tasks agree on them without exchanging ranks, and each refinement reuses the
outcome of the one before. Entries that repeat inside one slice of a task are
decided there, so a bucket receives few rows of even the commonest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replaywatch.llm.storage import store
from replaywatch.llm.texts import SLICE_BYTES, RollingHash, flat_bytes, mix, slices

LENGTH = 100
GRAM = 48
_RUNS_AT_ONCE = 8192
_POSITION_BITS = np.uint64(24)
_POSITION = np.uint64((1 << 24) - 1)


def _parts(offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, int]]:
    """Stretches of the flat bytes: first document, offsets, and start in that document.

    Short documents come together; a long one comes in parts that overlap so that
    each 100-byte string lies in exactly one of them.
    """
    for i, j in slices(offsets, SLICE_BYTES):
        span = offsets[i:j + 1]
        if span[-1] - span[0] <= SLICE_BYTES:
            yield i, span, 0
            continue
        for begin in range(span[0], span[1] - LENGTH + 1, SLICE_BYTES):
            yield i, np.array([begin, min(begin + SLICE_BYTES + LENGTH - 1, span[1])]), begin - span[0]


def _strings_by_gram(sums: RollingHash, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of 100-byte strings with a common smallest 48-gram: gram hash, first start, count, gram position."""
    width = LENGTH - GRAM + 1
    grams = sums.every(GRAM)
    n = int(offsets[-1]) - LENGTH + 1
    keys = (grams >> _POSITION_BITS << _POSITION_BITS) | np.arange(len(grams), dtype=np.uint64)
    keys = np.concatenate([keys, np.full(-len(keys) % width, ~np.uint64(0))]).reshape(-1, width)
    before = np.minimum.accumulate(keys, axis=1).ravel()
    after = np.minimum.accumulate(keys[:, ::-1], axis=1)[:, ::-1].ravel()
    smallest = (np.minimum(after[:n], before[width - 1:width - 1 + n]) & _POSITION).astype(np.int64)
    document_end = np.repeat(offsets[1:], np.diff(offsets))[:n]
    smallest[np.arange(n) + LENGTH > document_end] = -1
    change = np.flatnonzero(np.diff(smallest)) + 1
    first, last = np.concatenate(([0], change)), np.concatenate((change, [n]))
    inside = smallest[first] >= 0
    first, last = first[inside], last[inside]
    at = smallest[first]
    return grams[at], first, last - first, at


def _repeats_here(ids: np.ndarray, documents: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which rows have an earlier row of the same identifier among these."""
    repeated = np.zeros(len(ids), dtype=bool)
    order = np.argsort(ids)
    same = ids[order][1:] == ids[order][:-1]
    grouped = np.zeros(len(ids), dtype=bool)
    grouped[1:], grouped[:-1] = same, grouped[:-1] | same
    rows = order[grouped]
    rows = rows[np.lexsort((starts[rows], documents[rows], ids[rows]))]
    if len(rows):
        new = np.concatenate(([True], ids[rows][1:] != ids[rows][:-1]))
        first = rows[np.flatnonzero(new)[np.cumsum(new) - 1]]
        repeated[rows] = (documents[rows] != documents[first]) | (starts[rows] != starts[first])
    return repeated


def _batch(columns: list[np.ndarray], names: list[str], repeated: np.ndarray) -> pa.RecordBatch:
    """Rows with the identifier (first column) cleared, and the bucket spread, where already decided."""
    ids = pa.array(columns[0].view(np.int64), mask=repeated)
    return pa.RecordBatch.from_arrays([ids, *(pa.array(c.view(np.int64)) for c in columns[1:])], names)


def _entry_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flat_bytes(batch.column("text"))
        doc_ids = batch.column("doc_id").to_numpy()
        for i, span, base in _parts(offsets):
            inner = span - span[0]
            if inner[-1] < LENGTH:
                continue
            sums = RollingHash(data[span[0]:span[-1]])
            bucket, start, count, at = _strings_by_gram(sums, inner)
            extent = mix(sums.of(start, start + count - 1 + LENGTH) + (at - start).astype(np.uint64))
            row = np.searchsorted(inner, start, side="right") - 1
            document, start = doc_ids[i + row], start - inner[row] + base
            repeated = _repeats_here(extent, document, start)
            bucket = np.where(repeated, mix(document.astype(np.uint64)), bucket)
            yield _batch([extent, bucket, document, start, count],
                         ["extent", "bucket", "doc_id", "start", "count"], repeated)


def _string_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Identifiers of the single 100-byte strings of the runs listed with each document."""
    for batch in batches:
        data, offsets = flat_bytes(batch.column("text"))
        runs = batch.column("runs")
        first = runs.flatten().field("start").to_numpy()
        count = runs.flatten().field("count").to_numpy()
        row = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy())
        document = batch.column("doc_id").to_numpy()[row]
        for i in range(0, len(first), _RUNS_AT_ONCE):
            at = slice(i, i + _RUNS_AT_ONCE)
            each, size = count[at], count[at] + LENGTH - 1
            begin = np.cumsum(size) - size
            source = np.repeat(first[at] + offsets[row[at]] - begin, size) + np.arange(size.sum())
            step = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
            copied = np.repeat(begin, each) + step
            ids = RollingHash(data[source]).of(copied, copied + LENGTH)
            docs, start = np.repeat(document[at], each), np.repeat(first[at], each) + step
            yield _batch([ids, docs, start], ["id", "doc_id", "start"], _repeats_here(ids, docs, start))


def _result_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flat_bytes(batch.column("text"))
        removed, spans, kept = [], [], []
        for i, runs in enumerate(batch.column("runs")):
            text = data[offsets[i]:offsets[i + 1]]
            edges = np.zeros(len(text) + 1, dtype=np.int32)
            if runs.is_valid and len(text):
                start = np.minimum(runs.values.field("start").to_numpy(), len(text))
                end = np.minimum(start + runs.values.field("count").to_numpy() - 1 + LENGTH, len(text))
                np.add.at(edges, start, 1)
                np.add.at(edges, end, -1)
            covered = np.cumsum(edges, dtype=np.int32)[:-1] > 0
            removed.append(int(covered.sum()))
            spans.append(int((covered[1:] & ~covered[:-1]).sum() + covered[:1].sum()))
            kept.append(text[~covered].tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()),
             pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each text without the bytes that repeat an earlier 100-byte string.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A text is its
    UTF-8 bytes, null an empty one. A byte goes if a 100-byte string that covers it
    also starts earlier: in a document of smaller doc_id, or in the same document
    at an earlier byte. Strings are judged on the input and never cross documents.

    One row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept`` (the remaining bytes, which may begin or
    end inside a character). A row without doc_id has no place in the order and
    stays whole. Rows that repeat a doc_id count as one document and must hold the
    same text.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    placed = docs.filter("doc_id is not null")
    entries = placed.mapInArrow(_entry_batches, "extent long, bucket long, doc_id long, start long, count long")
    earliest = F.first(F.struct("doc_id", "start")).over(
        Window.partitionBy("bucket", "extent").orderBy("doc_id", "start"))
    bucket = Window.partitionBy("bucket")
    here = F.struct("doc_id", "start")
    entries = store(entries
                    .withColumn("repeated", F.col("extent").isNull() | (earliest != here))
                    .withColumn("shared", F.min("extent").over(bucket) != F.max("extent").over(bucket))
                    .filter("repeated or shared")
                    .select("doc_id", "start", "count", "repeated"), "entries")

    runs = F.collect_list(F.struct("start", "count")).alias("runs")
    unsettled = entries.filter("not repeated").groupBy("doc_id").agg(runs)
    strings = (placed.join(unsettled, "doc_id").select("doc_id", "text", "runs")
               .mapInArrow(_string_batches, "id long, doc_id long, start long"))
    earliest = F.first(here).over(Window.partitionBy(F.coalesce("id", F.xxhash64("doc_id"))).orderBy("doc_id", "start"))
    strings = store(strings.withColumn("repeated", F.col("id").isNull() | (earliest != here))
                    .filter("repeated").select("doc_id", "start", F.lit(1).cast("long").alias("count")), "strings")

    covered = entries.filter("repeated").select("doc_id", "start", "count").union(strings).groupBy("doc_id").agg(runs)
    return docs.join(covered, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(
        _result_batches, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
