"""Toxicity by compression distance between two zstandard dictionaries.

The ordinary dictionary is made of common words of ordinary text; the toxic one
has the same words behind the word stems that toxic text uses more often. Every window
of a text is compressed with both. Ordinary windows come out equally long; a
window with a toxic stem is shorter with the toxic dictionary. A logistic curve
over a text's largest savings, fitted on labelled rows, gives the score.

Word stems are judged by how many different words precede them, so that a copied
document does not make its own words look typical of its class.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled rows that the model learns from, per class. The bound keeps the fit on
# the driver small; the words of a class settle long before it.
TOXIC_ROWS = 600
ORDINARY_ROWS = 2400
COMMON_WORDS = 1000
WINDOW_BYTES = 64
# Chance that any stem at all counts as toxic when both classes use the same words.
CHANCE = 0.05
# How many times as frequent in toxic text its stems are at least; the labelled rows decide.
STEM_RATIOS = (20, 8, 3)
STEM_BYTES = range(3, 17)
LARGEST = 3

_PARAMETERS = {
    "strategy": zstandard.STRATEGY_LAZY2, "min_match": 4, "window_log": 16, "hash_log": 13, "chain_log": 14,
    "search_log": 8, "target_length": 64, "write_content_size": False, "write_dict_id": False,
}


@dataclass(frozen=True)
class ToxicityModel:
    """Two raw dictionaries, and the weights of a bias and of a text's features."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


def _words(texts: list[bytes]) -> Counter:
    """How many different words precede each word."""
    pairs = set()
    for text in texts:
        words = text.split()
        pairs.update(zip([b"", *words], words))
    return Counter(word for _, word in pairs)


def _prefixes(words: Counter) -> Counter:
    found = Counter()
    for word, n in words.items():
        for size in STEM_BYTES:
            if size > len(word):
                break
            found[word[:size]] += n
    return found


def toxic_stems(bad: Counter, good: Counter, share: float, least: int, ratio: float) -> list[bytes]:
    """Word beginnings ``ratio`` times as frequent in toxic text, and more than by chance; strongest last.

    ``bad`` and ``good`` count the stems of toxic and of ordinary text, ``share`` is
    the part of all words that is in toxic text. The measure is the log-likelihood
    ratio of a stem's counts, so a stem that ordinary text uses as well is found once
    there is evidence enough. Of stems that begin with one another the strongest
    stays, and of equals the longest.
    """
    strength = {}
    for stem, n in bad.items():
        m = good[stem]
        if n >= least and n * (1 - share) > ratio * share * m:
            strength[stem] = n * math.log(n / (share * (n + m))) + (
                m * math.log(m / ((1 - share) * (n + m))) if m else 0.0)
    bound = math.log(max(len(bad), 1) / CHANCE)
    stems, beginnings = [], set()
    for stem in sorted(strength, key=lambda stem: (-strength[stem], -len(stem), stem)):
        if strength[stem] <= bound:
            break
        own = {stem[:size] for size in STEM_BYTES if size <= len(stem)}
        if stem not in beginnings and own.isdisjoint(stems):
            stems.append(stem)
            beginnings |= own
    return stems[::-1]


class _Savings:
    """Features of texts under one pair of dictionaries."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        parameters = zstandard.ZstdCompressionParameters(**_PARAMETERS)
        self._compress = []
        for content in (ordinary, toxic):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=parameters)
            self._compress.append(zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=parameters).compress)

    def of(self, text: bytes) -> list[float]:
        """1, the largest savings of any windows, and the log of the number of windows."""
        with_ordinary, with_toxic = self._compress
        best, start, windows = [0] * LARGEST, 0, 0
        while start < len(text):
            end = text.find(b" ", start + WINDOW_BYTES, start + 2 * WINDOW_BYTES)
            end = end if end > 0 else start + 2 * WINDOW_BYTES
            window = text[start:end]
            saved = len(with_ordinary(window)) - len(with_toxic(window))
            if saved > best[-1]:
                best = sorted([*best[:-1], saved], reverse=True)
            start, windows = end, windows + 1
        return [1.0, *best, float(np.log1p(windows))]


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit_weights(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Logistic regression with a small ridge, by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        chance = _logistic(features @ weights)
        slope = features.T @ (labels - chance) - 0.1 * weights
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return tuple(weights)


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; rows with a null are ignored),
    ``docs`` has ``doc_id`` and ``text``. At most ``TOXIC_ROWS`` and ``ORDINARY_ROWS``
    labelled rows are used, picked by a hash of doc_id. Without toxic rows, or
    without any, every text gets a low score.
    """
    order = [F.xxhash64("doc_id"), "doc_id"]
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), "toxic").filter("doc_id is not null").distinct()
    chosen = (labels.filter("toxic = 1").orderBy(*order).limit(TOXIC_ROWS)
              .union(labels.filter("toxic = 0").orderBy(*order).limit(ORDINARY_ROWS)))
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    rows = texts.join(F.broadcast(chosen), F.col("id") == F.col("doc_id")).select("doc_id", "text", "toxic").collect()
    rows = sorted((row.doc_id, (row.text or "").encode().lower(), int(row.toxic)) for row in rows)

    return fit_rows([(text, label) for _, text, label in rows])


def fit_rows(rows: list[tuple[bytes, int]]) -> ToxicityModel:
    """The model of lower-cased texts with their labels, with the stems that tell these apart best."""
    target = np.array([label for _, label in rows], dtype=float)
    toxic, ordinary = (_words([text for text, label in rows if label == own]) for own in (1, 0))
    bad, good = _prefixes(toxic), _prefixes(ordinary)
    share = toxic.total() / max(toxic.total() + ordinary.total(), 1)
    least = max(4, int(target.sum()) // 100)
    by_count = sorted(ordinary, key=lambda word: (-ordinary[word], word))
    models, tried = [], []
    for ratio in STEM_RATIOS:
        stems = toxic_stems(bad, good, share, least, ratio)
        if stems in tried:
            continue
        tried.append(stems)
        # A stem in both dictionaries would save nothing.
        common = [word for word in by_count if not word.startswith(tuple(stems))][:COMMON_WORDS]
        base = b" " + b" ".join(reversed(common)) + b" " * 8
        marked = b"".join(b" " + stem + b"\0" for stem in stems) + base
        if not target.any():
            return ToxicityModel(base, marked, (-5.0, *[0.0] * (LARGEST + 1)))
        savings = _Savings(base, marked)
        features = np.array([savings.of(text) for text, _ in rows])
        weights = _fit_weights(features, target)
        chance = _logistic(features @ weights)
        fitness = np.log(np.where(target == 1, chance, 1 - chance)).sum()
        models.append((fitness, -len(models), ToxicityModel(base, marked, weights)))
    return max(models)[-1]


def _scorer(model: ToxicityModel) -> Callable[[pa.Array], np.ndarray]:
    savings, weights = _Savings(model.ordinary, model.toxic), np.array(model.weights)

    def scores(texts: pa.Array) -> np.ndarray:
        features = np.array([savings.of((text.as_py() or "").encode().lower()) for text in texts])
        return _logistic(features.reshape(-1, len(weights)) @ weights)

    return scores


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is likelier toxic) of every row, from its whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``A-Z`` is
    lower-cased. Null and empty texts have no windows and get the score of a text
    without toxic stems. Rows without doc_id and repeated rows are scored as any other.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _scorer(model)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores(batch.column("text")))], ["doc_id", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        scored, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores below ``threshold``.

    Only texts go to Python, and one boolean for each comes back.
    """
    def kept(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scores = _scorer(model)
        for texts in batches:
            yield pa.array(scores(texts) < threshold)

    return docs.filter(F.arrow_udf(kept, "boolean")(F.col("text").cast("string")))
