"""Draw the documents that resemble a target text collection.

Texts are described by their word n-grams, hashed into a fixed number of buckets. A
bucket gains where the target uses it more than the corpus does; a document's weight
is the mean gain of its n-grams, and documents are drawn without replacement in
proportion to the exponential of their weight (by adding Gumbel noise and taking the
highest sums).

Corpora repeat their lines. Newlines never lie inside a word, so they cut a text into
lines that can be counted apart: within each batch of documents, the n-grams of a line
are hashed once and multiplied by the line's occurrences. N-grams that run across a
newline are added separately. Lines are compared within a batch, where it saves work;
finding them across the whole corpus would shuffle every text to save nothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaywatch.llm.storage import store
from replaywatch.llm.texts import LOWER, flat_bytes, slices, word_bounds
from replaywatch.operators.numbering import number_rows

BUCKETS = 10_000
_BYTES = np.arange(256)
# Words are runs of digits, letters and all characters beyond ASCII.
_APART = ~((_BYTES >= 0x80) | np.isin(_BYTES, list(b"0123456789abcdefghijklmnopqrstuvwxyz")))


class BatchFeatures:
    """The hashed n-grams of a batch of texts, with those of equal lines counted once.

    ``lines`` holds the buckets of all distinct lines in a row, ``crossing`` those of
    the n-grams that run across newlines, text by text.
    """

    def __init__(self, texts: pa.Array, max_words: int, buckets: int):
        self._size = buckets
        split = pc.split_pattern(texts.cast(pa.large_string()).fill_null(""), "\n")
        self._line_first = split.offsets.to_numpy() - split.offsets[0].as_py()
        coded = split.flatten().dictionary_encode()
        self._codes = coded.indices.to_numpy()
        edges: list[tuple[list[bytes], list[bytes], bool]] = []
        hashes, counts, words = [], [], []
        data, offsets = flat_bytes(coded.dictionary)
        for i, j in slices(offsets):
            part = LOWER[data[offsets[i]:offsets[j]]]
            starts, ends, first = word_bounds(part, offsets[i:j + 1] - offsets[i], _APART)
            text, bounds = part.tobytes(), list(zip(starts.tolist(), ends.tolist()))
            number = np.repeat(np.arange(j - i), np.diff(first))
            crc = np.fromiter((zlib.crc32(text[a:b]) for a, b in bounds), np.int64, len(bounds))
            found, line = [crc.copy()], [number]
            for n in range(2, max_words + 1):
                whole = np.flatnonzero(number[n - 1:] == number[:max(len(number) - n + 1, 0)])
                ends = (bounds[k + n - 1] for k in whole.tolist())
                crc[whole] = np.fromiter((zlib.crc32(b" " + text[a:b], so_far) for (a, b), so_far in
                                          zip(ends, crc[whole].tolist())), np.int64, len(whole))
                found.append(crc[whole])
                line.append(number[whole])
            line = np.concatenate(line)
            hashes.append(np.concatenate(found)[np.argsort(line, kind="stable")] % buckets)
            counts.append(np.bincount(line, minlength=j - i))
            words.append(np.diff(first))
            if max_words > 1:
                edge = max_words - 1
                for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                    head, tail = bounds[a:min(a + edge, b)], bounds[max(a, b - edge):b]
                    edges.append(([text[s:e] for s, e in head], [text[s:e] for s, e in tail], b - a > edge))
        join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
        self.lines, self._counts, self._words = join(hashes), join(counts), join(words)
        self.crossing, self._crossing_counts = self._across(edges, max_words)

    def _across(self, edges: list, max_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Buckets of the n-grams that run across newlines, and their number in each text.

        Such an n-gram ends within the first words of a line and starts within the last ones before it.
        """
        found, counts = [], np.zeros(len(self._line_first) - 1, dtype=np.int64)
        if max_words > 1:
            for doc, (a, b) in enumerate(zip(self._line_first[:-1], self._line_first[1:])):
                recent: list[tuple[int, bytes]] = []
                before = len(found)
                for line, code in enumerate(self._codes[a:b].tolist()):
                    head, tail, longer = edges[code]
                    for word in head:
                        recent = [*recent[-(max_words - 1):], (line, word)]
                        found += [zlib.crc32(b" ".join(w for _, w in recent[-n:])) % self._size
                                  for n in range(2, len(recent) + 1) if recent[-n][0] != line]
                    if longer:
                        recent = [(line, word) for word in tail]
                counts[doc] = len(found) - before
        return np.array(found, dtype=np.int64), counts

    def totals(self) -> np.ndarray:
        """How often each bucket occurs in the batch."""
        times = np.bincount(self._codes, minlength=len(self._counts))
        weights = np.repeat(times, self._counts)
        return (np.bincount(self.lines, weights, self._size) + np.bincount(self.crossing, minlength=self._size)).astype(np.int64)

    def _per_text(self, of_lines: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(of_lines[self._codes])))
        return sums[self._line_first[1:]] - sums[self._line_first[:-1]]

    @staticmethod
    def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(values)))
        ends = np.cumsum(counts)
        return sums[ends] - sums[ends - counts]

    def per_text(self, gains: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words, n-grams and summed gains of each text."""
        total = self._per_text(self._sums(gains[self.lines], self._counts))
        total += self._sums(gains[self.crossing], self._crossing_counts)
        return self._per_text(self._words), self._per_text(self._counts) + self._crossing_counts, total


def bucket_counts(texts: DataFrame, max_words: int = 2, buckets: int = BUCKETS) -> DataFrame:
    """``bucket`` and ``n``: how often the n-grams of all texts fall into each bucket.

    A task sends one row for each bucket that it met, whatever it read.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            total += BatchFeatures(batch.column(0), max_words, buckets).totals()
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["bucket", "n"])

    parts = texts.select("text").mapInArrow(counted, "bucket long, n long")
    return parts.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Each bucket's gain: 1000 times the log of its smoothed share in the target against the corpus, rounded down.

    One number per bucket reaches the driver, whatever the size of the tables.
    """
    counts = corpus.withColumnRenamed("n", "s").join(target.withColumnRenamed("n", "t"), "bucket", "full_outer")
    found = counts.select("bucket", F.coalesce("s", F.lit(0)), F.coalesce("t", F.lit(0))).collect()
    s, t = np.zeros(buckets), np.zeros(buckets)
    for bucket, in_corpus, in_target in found:
        s[bucket], t[bucket] = in_corpus, in_target
    ratio = (t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray, max_words: int = 2) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain rounded down (0 without n-grams)."""
    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n, total = BatchFeatures(batch.column("text"), max_words, len(gains)).per_text(gains)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(n, pa.int64()),
                 pa.array(total // np.maximum(n, 1), pa.int64())], ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        weighed, f"doc_id {kind}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, max_words: int = 2, min_words: int = 20,
             seed: int = 2024, buckets: int = BUCKETS) -> DataFrame:
    """Every document's weight and score against the texts of ``target``, and the rank of those drawn.

    Both tables need a ``text`` column, ``docs`` also a ``doc_id``; other columns are
    not read. Null texts have no n-grams and weight 0. Of the documents with at least
    ``min_words`` words, ``percent`` in a hundred are drawn, highest score first and ties
    by doc_id; the others have a null ``rank``. The noise depends on ``seed`` and doc_id
    alone, so a repeated run draws the same documents.
    """
    gains = bucket_gains(bucket_counts(docs, max_words, buckets), bucket_counts(target, max_words, buckets), buckets)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.coalesce(F.floor(-1000 * F.log(-F.log(share))), F.lit(0))
    scored = store(document_weights(docs, gains, max_words).select(
        "*", (F.col("weight") + noise).alias("score"), (F.col("n_words") >= min_words).alias("eligible")), "weights")
    drawn = percent * scored.where("eligible").count() // 100
    # Noise spreads the scores, so rows of one score are few even where most texts are copies.
    placed = number_rows(scored, ["eligible"], [F.col("score").desc(), "doc_id"], -F.col("score"), out="place")
    return placed.select("doc_id", "n_features", "weight", "score", F.when(
        F.col("eligible") & (F.col("place") < drawn), F.col("place") + 1).alias("rank"))
