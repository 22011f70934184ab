"""Fixed phrases: word sequences that occur together far more often than by chance.

Phrases are counted one length at a time. A phrase can only be frequent where the
phrases one word shorter are, so each pass over the texts counts just those, and the
passes soon meet little. What was frequent reaches the tasks as a bitmap of fixed size
over phrase hashes: a bit too many costs counting, never a wrong result.

A task counts in a HAT-trie: a trie of word numbers leads to hash containers, each for
a range of neighbouring subtrees. A full container bursts into two, between subtrees.
When the trie has grown too large, whole subtrees leave it as sorted runs; the runs of
all tasks are merged by ranges of phrases, so that no frequent first word gathers in
one task.
"""

from __future__ import annotations

import zlib
from array import array
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replaywatch.llm.storage import store
from replaywatch.llm.texts import RollingHash, flat_bytes, mix, word_bounds

BLOCK_BYTES = 1 << 20
TRIE_PHRASES = 300_000
CONTAINER_PHRASES = 30_000
KNOWN_WORDS = 300_000
FILTER_BITS = 26
RANK_PARTS = 64

# Marks and line ends close a piece; they become newlines, A-Z small letters and tabs spaces.
_CLOSES = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(_CLOSES + b"\tABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\n" * len(_CLOSES) + b" abcdefghijklmnopqrstuvwxyz")
_APART = np.isin(np.arange(256), [10, 32])
_WORD = np.int64((1 << 32) - 1)
_COUNTS = "lang string, phrase string, n long"


class PhraseTrie:
    """Counts of phrases, each given as the number of its trie node above 32 bits and that of its last word below."""

    def __init__(self, container_phrases: int = CONTAINER_PHRASES):
        self._limit = container_phrases
        self._starts = [0]
        self._containers: list[Counter] = [Counter()]
        self.size = 0

    def add(self, phrases: np.ndarray) -> None:
        phrases = np.sort(phrases)
        ends = np.searchsorted(phrases, [*self._starts[1:], np.iinfo(np.int64).max]).tolist()
        full, start = [], 0
        for i, end in enumerate(ends):
            if start < end:
                held = self._containers[i]
                self.size -= len(held)
                held.update(phrases[start:end].tolist())
                self.size += len(held)
                if len(held) > self._limit:
                    full.append(i)
            start = end
        for i in reversed(full):
            self._burst(i)

    def _burst(self, i: int) -> None:
        """Split a container in two near its middle, unless it is a single node's."""
        held = self._containers[i]
        nodes = np.sort(np.fromiter(held, np.int64, len(held)) >> 32)
        middle = nodes[len(nodes) // 2]
        if middle == nodes[0]:
            middle = nodes[bisect_right(nodes, middle)] if nodes[-1] > middle else None
        if middle is not None:
            start = int(middle) << 32
            upper = Counter({phrase: n for phrase, n in held.items() if phrase >= start})
            for phrase in upper:
                del held[phrase]
            self._starts.insert(i + 1, start)
            self._containers.insert(i + 1, upper)

    def spill(self, keep: int = 0) -> Iterator[dict[int, int]]:
        """Take the subtrees of whole containers out, largest first, until at most ``keep`` phrases are left."""
        for i in sorted(range(len(self._containers)), key=lambda i: -len(self._containers[i])):
            if self.size <= keep:
                break
            held, self._containers[i] = self._containers[i], Counter()
            self.size -= len(held)
            yield held


class Words:
    """Numbers for the words of one language and for the trie nodes of their sequences."""

    def __init__(self) -> None:
        self.listed: list[bytes] = []
        self._numbers: dict[int, int] = {}
        self._nodes: dict[int, int] = {}
        self._paths = array("q")

    def __len__(self) -> int:
        return len(self.listed)

    def numbers(self, text: bytes, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The numbers of the words at ``starts``; each distinct one is looked up once."""
        distinct, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        found = []
        for key, a, b in zip(distinct.tolist(), starts[first].tolist(), ends[first].tolist()):
            if (number := self._numbers.get(key)) is None:
                number = self._numbers[key] = len(self.listed)
                self.listed.append(text[a:b])
            found.append(number)
        return np.array(found, dtype=np.int64)[place]

    def _node(self, path: int) -> int:
        """The number of the trie node that a word leads to from another node."""
        if (node := self._nodes.get(path)) is None:
            node = self._nodes[path] = len(self._paths)
            self._paths.append(path)
        return node

    def pack(self, columns: list[np.ndarray]) -> np.ndarray:
        """Phrases, given as one column of word numbers for each place, as single numbers."""
        node = columns[0] if len(columns) > 1 else np.int64(0)
        for words in columns[1:-1]:
            paths, place = np.unique(node << 32 | words, return_inverse=True)
            node = np.fromiter(map(self._node, paths.tolist()), np.int64, len(paths))[place]
        return node << 32 | columns[-1]

    def unpack(self, phrases: np.ndarray, n_words: int) -> pa.Array:
        """The phrases as text, from their single numbers."""
        listed, columns = pa.array(self.listed, pa.binary()), [phrases & _WORD]
        node = phrases >> 32
        for _ in range(n_words - 2):
            path = np.array(self._paths, dtype=np.int64)[node]
            columns.append(path & _WORD)
            node = path >> 32
        columns += [node] if n_words > 1 else []
        return pc.binary_join_element_wise(*(listed.take(pa.array(c)) for c in reversed(columns)), b" ").cast(pa.string())


def _word_hashes(lang: str, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix(RollingHash(data).of(starts, ends) ^ np.uint64(zlib.crc32(lang.encode())))


def _phrase_hashes(words: np.ndarray) -> np.ndarray:
    """Hashes of phrases from those of their words, one phrase to a row; a single word keeps its own."""
    out = words[:, 0]
    for column in words.T[1:]:
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + column)
    return out


def _met(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set."""
    at = hashes >> np.uint64(64 - FILTER_BITS)
    return (bitmap[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def frequent_bitmap(counts: DataFrame, n_words: int) -> np.ndarray:
    """A bitmap over the hashes of the phrases in ``counts``, all of ``n_words`` words.

    It has 2 ** FILTER_BITS bits, whatever the number of phrases.
    """
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang")
            for lang in langs.unique().to_pylist():
                data, offsets = flat_bytes(batch.column("phrase").filter(pc.equal(langs, lang)))
                starts, ends, _ = word_bounds(data, offsets - offsets[0], _APART)
                keys = _phrase_hashes(_word_hashes(lang, data, starts, ends).reshape(-1, n_words))
                at = keys >> np.uint64(64 - FILTER_BITS)
                yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(6)).astype(np.int64)),
                                                  pa.array((np.uint64(1) << (at & np.uint64(63))).view(np.int64))], ["at", "bits"])

    found = counts.mapInArrow(placed, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitmap = np.zeros(1 << FILTER_BITS - 6, dtype=np.uint64)
    bitmap[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bitmap


def _blocks(texts: pa.Array) -> Iterator[bytes]:
    """The texts in plain form with a newline between them, about BLOCK_BYTES at a time; long ones are cut at newlines."""
    held, size = [], 0
    for text in texts:
        rest = text.as_py().translate(_PLAIN)
        while len(rest) > BLOCK_BYTES and (cut := rest.find(b"\n", BLOCK_BYTES)) >= 0:
            yield rest[:cut]
            rest = rest[cut + 1:]
        held.append(rest)
        size += len(rest)
        if size > BLOCK_BYTES:
            yield b"\n".join(held)
            held, size = [], 0
    yield b"\n".join(held)


def _occurrences(words: Words, lang: str, text: bytes, n_words: int, words_met: np.ndarray | None,
                 parts_met: np.ndarray | None) -> np.ndarray:
    """The phrases of a block whose words and shorter parts are all frequent, as single numbers."""
    data = np.frombuffer(text, dtype=np.uint8)
    starts, ends, _ = word_bounds(data, np.array([0, len(data)]), _APART)
    keys = _word_hashes(lang, data, starts, ends)
    n = max(len(keys) - n_words + 1, 0)
    piece = np.cumsum(data == 10, dtype=np.int32)[starts]
    whole = piece[:n] == piece[len(keys) - n:]
    if words_met is not None:
        met = _met(words_met, keys)
        for j in range(n_words):
            whole &= met[j:j + n]
    at = np.flatnonzero(whole)
    if parts_met is not None:
        columns = np.stack([keys[at + j] for j in range(n_words)], axis=1)
        at = at[_met(parts_met, _phrase_hashes(columns[:, :-1])) & _met(parts_met, _phrase_hashes(columns[:, 1:]))]
    held = np.zeros(len(keys), dtype=bool)
    for j in range(n_words):
        held[at + j] = True
    held = np.flatnonzero(held)
    numbers = np.zeros(len(keys), dtype=np.int64)
    numbers[held] = words.numbers(text, starts[held], ends[held], keys[held])
    return words.pack([numbers[at + j] for j in range(n_words)])


def _run(lang: str, words: Words, held: dict[int, int], n_words: int) -> pa.RecordBatch:
    """Counts that leave the trie, as rows sorted by phrase."""
    phrases = words.unpack(np.fromiter(held, np.int64, len(held)), n_words)
    order = pc.sort_indices(phrases)
    counts = pa.array(np.fromiter(held.values(), np.int64, len(held)))
    return pa.RecordBatch.from_arrays([pa.repeat(lang, len(held)), phrases.take(order), counts.take(order)],
                                      ["lang", "phrase", "n"])


def count_phrases(docs: DataFrame, n_words: int, words_met: np.ndarray | None = None,
                  parts_met: np.ndarray | None = None) -> DataFrame:
    """Sorted runs of partial counts (``lang``, ``phrase``, ``n``) of the phrases of ``n_words`` words.

    The bitmaps name the words and the phrases one word shorter that are frequent.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, tuple[Words, PhraseTrie]] = {}
        for batch in batches:
            langs, texts = batch.column("lang"), batch.column("text").fill_null("").cast(pa.large_binary())
            for lang in langs.unique().to_pylist():
                for block in _blocks(texts.filter(pc.equal(langs, lang))):
                    if lang not in tries:
                        tries[lang] = Words(), PhraseTrie()
                    words, trie = tries[lang]
                    trie.add(_occurrences(words, lang, block, n_words, words_met, parts_met))
                    full = len(words) > KNOWN_WORDS
                    if full or trie.size > TRIE_PHRASES:
                        for part in trie.spill(0 if full else TRIE_PHRASES // 2):
                            yield _run(lang, words, part, n_words)
                    if full:
                        del tries[lang]
        for lang, (words, trie) in tries.items():
            for part in trie.spill():
                yield _run(lang, words, part, n_words)

    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")
    return docs.select(lang, "text").mapInArrow(counted, _COUNTS)


def frequent_phrases(docs: DataFrame, max_words: int = 5, min_count: int = 100) -> tuple[DataFrame, DataFrame]:
    """Counts of all phrases of 1 to ``max_words`` words that occur ``min_count`` times in a language, and its words.

    Returns (``lang``, ``phrase``, ``n``, ``n_words``) and (``lang``, ``total``).
    """
    found, totals, words_met, parts_met = [], None, None, None
    for n_words in range(1, max_words + 1):
        runs = store(count_phrases(docs, n_words, words_met, parts_met), f"phrase-runs-{n_words}")
        merged = runs.repartitionByRange("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        found.append(store(merged.where(F.col("n") >= min_count).withColumn("n_words", F.lit(n_words)), "phrases"))
        if n_words == 1:
            totals = store(runs.groupBy("lang").agg(F.sum("n").alias("total")), "words")
        if found[-1].isEmpty():
            break
        if n_words < max_words:
            parts_met = frequent_bitmap(found[-1], n_words)
            words_met = parts_met if n_words == 1 else words_met
            parts_met = None if n_words == 1 else parts_met
    every = found[0]
    for part in found[1:]:
        every = every.unionByName(part)
    return every, totals


def collocations(docs: DataFrame, max_words: int = 5, min_count: int = 100, covered: int = 100,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words attract each other most.

    ``docs`` needs ``lang`` (null: ``und``) and ``text`` (null: empty); repeated rows
    count again and other columns are not read. A phrase of 2 to ``max_words`` words with
    ``min_count`` occurrences scores 1000 * a * n / (l * r), rounded down: its count times
    the language's words, over the counts of its two parts, at the weakest cut. Phrases
    of which ``covered`` in a hundred occurrences lie inside one longer phrase give way
    to it. Ties go to the more frequent phrase, then to the first in byte order.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    """
    return rank_phrases(*frequent_phrases(docs, max_words, min_count), covered, top)


def rank_phrases(counts: DataFrame, totals: DataFrame, covered: int, top: int) -> DataFrame:
    """The best phrases of each language from the tables that :func:`frequent_phrases` returns."""
    words = F.split("phrase", " ")
    phrases = counts.where("n_words > 1").select("lang", "phrase", F.col("n").alias("a"), "n_words", words.alias("words"))

    def joined(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"),
                       joined(F.col("k") + 1, F.col("n_words") - F.col("k")).alias("right"))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    cuts = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang")
    # Products can pass 64 bits; whole decimals stay exact.
    score = F.expr("(1000BD * a * total) div (cast(l as decimal(19, 0)) * r)")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "l", "r", "a", F.col("total").alias("n"))).alias("cut"))
    inner = phrases.where("n_words > 2").select("lang", "a", F.explode(F.array(
        joined(F.lit(1), F.col("n_words") - 1), joined(F.lit(2), F.col("n_words") - 1))).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    left_over = weakest.join(inner, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < covered * F.col("cut.a"), F.lit(True)))
    best = [F.col("cut.score").desc(), F.col("cut.a").desc(), F.col("phrase")]
    # A language's best are among the best of each of its parts.
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    near = left_over.withColumn("place", F.row_number().over(
        Window.partitionBy("lang", part).orderBy(*best))).where(F.col("place") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")
    return near.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")
