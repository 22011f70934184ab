"""Test items inside documents, by size-partitioned MinHash containment search.

An item is short and a document can be long, so their sets are never alike as a
whole. Items are partitioned by the size of their shingle sets. For each size class
a document is cut into overlapping windows of twice that size, so an item copied
into it lies in one window and makes up a fair share of it. A window and an item
that agree in the minimum of any hash function are a candidate pair; it counts if
the document contains enough of the item's shingles.

Documents are read once per block of items and never shuffled. A block has a bounded
number of items, so every task can hold it; a larger benchmark takes more blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaywatch.llm.texts import flat_bytes, mix, shingle_sets, shingles, slices

HASHES = 32
CONTAINED_PERCENT = 75
ITEMS_PER_BLOCK = 20_000
# Each size class reaches up to this many times the sizes of the one before.
CLASS_RATIO = 1.5

_MULTIPLIERS = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


class SizeClass(NamedTuple):
    """Items of about one size: the largest size, and per hash function the sorted minima with their items."""

    size: int
    minima: np.ndarray
    items: np.ndarray


class Items(NamedTuple):
    """A block of test items: ids, shingle sets and size classes."""

    ids: list
    sets: list[np.ndarray]
    classes: list[SizeClass]


def _upper(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32)


def prepare(ids: list, texts: list[str | None]) -> Items:
    """Sketches of the items that have words."""
    rows = [(i, s) for i, s in zip(ids, shingle_sets(pa.array(texts, pa.string()))) if len(s)]
    sets, by_class = [s for _, s in rows], {}
    for number, shingle_set in enumerate(sets):
        by_class.setdefault(math.ceil(math.log(len(shingle_set), CLASS_RATIO)), []).append(number)
    classes = []
    for numbers in by_class.values():
        minima = np.array([(_upper(sets[n])[:, None] * _MULTIPLIERS).min(axis=0) for n in numbers]).T
        order = np.argsort(minima, axis=1)
        classes.append(SizeClass(max(len(sets[n]) for n in numbers), np.take_along_axis(minima, order, 1),
                                 np.array(numbers)[order]))
    return Items([i for i, _ in rows], sets, classes)


def _candidates(hashes: np.ndarray, bounds: np.ndarray, items: Items) -> np.ndarray:
    """Distinct (text, item) numbers of which a window and the item share a minimum."""
    values, sizes, found = _upper(hashes), np.diff(bounds), []
    for size, minima, numbers in items.classes:
        blocks = -(-sizes // size)
        text = np.repeat(np.arange(len(sizes)), blocks)
        step = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        starts = bounds[text] + step * size
        paired = text[1:] == text[:-1]
        for multiplier, least, item in zip(_MULTIPLIERS, minima, numbers):
            window = np.minimum.reduceat(values * multiplier, starts)
            window[:-1] = np.where(paired, np.minimum(window[:-1], window[1:]), window[:-1])
            first, last = np.searchsorted(least, window), np.searchsorted(least, window, side="right")
            hit = np.flatnonzero(last > first)
            n = (last - first)[hit]
            at = np.repeat(first[hit], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            found.append(np.column_stack([np.repeat(text[hit], n), item[at]]))
    return np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), dtype=np.int64)


def overlaps(texts: pa.Array, items: Items) -> Iterator[tuple[int, int, int]]:
    """(text number, item number, shared shingles) of every contained item."""
    data, offsets = flat_bytes(texts)
    for i, j in slices(offsets):
        part = offsets[i:j + 1]
        hashes, bounds = shingles(data[part[0]:part[-1]], part - part[0])
        if not len(hashes):
            continue
        for text, item in _candidates(hashes, bounds, items):
            own = items.sets[item]
            shared = int(np.isin(own, hashes[bounds[text]:bounds[text + 1]]).sum())
            if 100 * shared >= CONTAINED_PERCENT * len(own):
                yield i + int(text), int(item), shared


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    n = math.ceil(benchmark.count() / ITEMS_PER_BLOCK)
    for block in range(n):
        rows = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == block).collect()
        yield prepare([row.item_id for row in rows], [row.text for row in rows])


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which documents contain which test items.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored. One row per pair: ``doc_id``, ``item_id``,
    ``n_shared`` (the item's distinct five-word shingles in the document) and
    ``n_shingles`` (all of the item's), when the former are at least 75 % of the
    latter. An item of fewer than five words is found only in a document that
    consists of the same words. Texts without words give no rows; repeated rows
    and rows without an id are searched as any other.
    """
    schema = "doc_id long, item_id long, n_shared long, n_shingles long"

    def search(items: Items):
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = list(overlaps(batch.column("text"), items))
                text, item, shared = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(text, pa.int64())),
                     pa.array([items.ids[i] for i in item], pa.int64()), pa.array(shared, pa.int64()),
                     pa.array([len(items.sets[i]) for i in item], pa.int64())],
                    ["doc_id", "item_id", "n_shared", "n_shingles"])
        return found

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = [texts.mapInArrow(search(items), schema) for items in _blocks(benchmark)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, whose text contains no test item.

    Only texts go to Python, and one boolean for each comes back.
    """
    def clean(items: Items):
        def kept(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                keep = np.ones(len(texts), dtype=bool)
                keep[[text for text, *_ in overlaps(texts, items)]] = False
                yield pa.array(keep)
        return F.arrow_udf(kept, "boolean")

    for items in _blocks(benchmark):
        docs = docs.filter(clean(items)(F.col("text").cast("string")))
    return docs
