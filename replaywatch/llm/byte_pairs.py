"""Byte-level BPE: whole texts to token ids, and ids back to bytes.

A text is split into pre-tokens (words with their leading space, numbers, runs of
marks, white space). Most are tokens themselves: a minimal perfect hash over the
vocabulary finds their ids for a whole batch at once, without a probe sequence and
with one slot per token. The others are merged pair by pair, lowest rank first,
with a heap over the linked parts of the word. The ids equal those of the tiktoken
library for the same rank file and split pattern.
"""

from __future__ import annotations

import base64
import functools
import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaywatch.llm.texts import flat_bytes, mix, slices

# The split pattern: '(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")

SLICE_BYTES = 1 << 20
CACHED_WORDS = 500_000
CACHED_LENGTH = 64
OTHER, LETTER, NUMBER, SPACE, END = range(5)
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)
_CUT = re.compile(rb"(?<=[!-~\x80-\xff])[ \n]")


@functools.cache
def _character_classes() -> np.ndarray:
    """The class of every code point, as the pattern engine of tiktoken sees it.

    Unicode versions differ in which characters are letters. An encoding whose
    tokens are single bytes drops all text that its pattern doesn't match, so it
    tells the characters of a class.
    """
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    classes = np.zeros(0x110000, dtype=np.uint8)
    for number, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        engine = tiktoken.Encoding("characters", pat_str=pattern, special_tokens={},
                                   mergeable_ranks={bytes([i]): i for i in range(256)})
        found = bytes(engine.encode_ordinary(every)).decode()
        classes[np.frombuffer(found.encode("utf-32-le"), dtype="<u4")] = number
    return classes


def _code_points(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The code points of the UTF-8 characters that start at ``at``."""
    lead = data[at]
    points = lead.astype(np.uint32)
    for size, low, high in ((2, 0xC0, 0xE0), (3, 0xE0, 0xF0), (4, 0xF0, 0xF8)):
        wide = np.flatnonzero((lead >= low) & (lead < high))
        value = points[wide] - low
        for k in range(1, size):
            value = value << 6 | data[at[wide] + k] & 0x3F
        points[wide] = value
    return points


def pre_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all pre-tokens, and each document's first pre-token number.

    ``offsets`` are the n + 1 document offsets in ``data``, from 0. The pattern's
    alternatives become rules on runs of one character class: a run is a pre-token
    and takes one space before it; white space gives up its last character to what
    follows; an apostrophe that starts a match takes a known ending with it.
    """
    at = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.searchsorted(at, offsets)
    n = len(at)
    # Every document is closed by one END character.
    place = np.arange(n) + np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    chars = np.zeros(n + len(offsets) + 8, dtype=np.uint32)
    kind = np.full(len(chars), END, dtype=np.uint8)
    chars[place] = _code_points(data, at)
    kind[place] = _character_classes()[chars[place]]
    begins = np.ones(len(chars), dtype=bool)
    begins[1:] = kind[1:] != kind[:-1]
    space = kind == SPACE
    follows = np.zeros(len(chars), dtype=bool)
    follows[:-1] = kind[1:] < SPACE
    last_space = space & follows
    begins |= last_space
    joined = np.flatnonzero(last_space & (chars == ord(" "))) + 1
    begins[joined] = False
    quotes = np.flatnonzero((chars == ord("'")) & begins & (kind == OTHER))
    for ending in ENDINGS:
        own = quotes[np.logical_and.reduce([chars[quotes + 1 + k] == ord(c) for k, c in enumerate(ending)])]
        begins[own + 1] = False
        begins[own + 1 + len(ending)] = True
    starts = np.flatnonzero(begins[place])
    bounds = np.append(at[starts], len(data))
    return bounds[:-1], bounds[1:], np.searchsorted(starts, first)


class Vocabulary:
    """The tokens of a rank file, with both tiers of the lookup."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self._merged: dict[bytes, bytes] = {}
        listed = list(ranks)
        self._ids = np.array([ranks[token] for token in listed], dtype=np.int32)
        lengths = np.array(list(map(len, listed)), dtype=np.int64)
        ends = np.cumsum(lengths)
        data = np.frombuffer(b"".join(listed) + bytes(8), dtype=np.uint8)
        self._longest = int(lengths.max())
        # The bytes of each token as 64-bit words, to confirm what the hash finds.
        self._words = np.zeros((len(listed), -(-self._longest // 8)), dtype=np.uint64)
        keys = self._keys(data, ends - lengths, lengths, self._words)
        self._build(keys, lengths)

    @staticmethod
    def _keys(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, words: np.ndarray | None = None) -> np.ndarray:
        """Hashes of the strings at ``starts``, eight bytes at a time; ``data`` has 8 bytes to spare."""
        eights = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
        keys = lengths.astype(np.uint64)
        rows, column = np.arange(len(starts)), 0
        while len(rows):
            left = lengths[rows] - 8 * column
            value = eights[starts[rows] + 8 * column] & _LOW_BYTES[np.minimum(left, 8)]
            keys[rows] = mix(keys[rows] * np.uint64(0x9E3779B97F4A7C15) ^ value)
            if words is not None:
                words[rows, column] = value
            rows, column = rows[left > 8], column + 1
        return keys

    def _build(self, keys: np.ndarray, lengths: np.ndarray) -> None:
        """Give every token a slot of its own: hash, displace, in order of bucket size.

        A bucket of several tokens gets the first displacement that moves all of them
        to free slots; single ones then take the slots that are left.
        """
        n = len(keys)
        buckets = n // 4 + 1
        bucket = (keys % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        sizes = np.bincount(bucket, minlength=buckets)
        firsts = np.cumsum(sizes) - sizes
        self._moves = np.zeros(buckets, dtype=np.int64)
        self._slots = np.full(n, -1, dtype=np.int64)
        tries = np.arange(256)
        for b in np.argsort(-sizes, kind="stable"):
            own = order[firsts[b]:firsts[b] + sizes[b]]
            if len(own) < 2:
                break
            base = 1
            while True:
                slots = self._slot(keys[own][None, :], (base + tries)[:, None], n)
                apart = np.sort(slots, axis=1)
                good = (self._slots[slots] < 0).all(axis=1) & (apart[:, 1:] != apart[:, :-1]).all(axis=1)
                if good.any():
                    k = int(good.argmax())
                    self._moves[b], self._slots[slots[k]] = base + k, own
                    break
                base += len(tries)
        single = np.flatnonzero(sizes == 1)
        free = np.flatnonzero(self._slots < 0)
        self._slots[free] = order[firsts[single]]
        self._moves[single] = -free - 1
        self._lengths = lengths

    @staticmethod
    def _slot(keys: np.ndarray, moves: np.ndarray, n: int) -> np.ndarray:
        return (mix(keys + moves.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)) % np.uint64(n)).astype(np.int64)

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The id of each string that is a token, else -1; ``data`` has 8 bytes to spare."""
        lengths = ends - starts
        ids = np.full(len(starts), -1, dtype=np.int32)
        short = np.flatnonzero(lengths <= self._longest)
        starts, lengths = starts[short], lengths[short]
        keys = self._keys(data, starts, lengths)
        moves = self._moves[(keys % np.uint64(len(self._moves))).astype(np.int64)]
        entry = self._slots[np.where(moves < 0, -moves - 1, self._slot(keys, moves, len(self._slots)))]
        same = self._lengths[entry] == lengths
        eights = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
        rows, column = np.flatnonzero(same), 0
        while len(rows):
            left = lengths[rows] - 8 * column
            value = eights[starts[rows] + 8 * column] & _LOW_BYTES[np.minimum(left, 8)]
            same[rows] &= self._words[entry[rows], column] == value
            rows, column = rows[left > 8], column + 1
        ids[short[same]] = self._ids[entry[same]]
        return ids

    def merge(self, word: bytes) -> list[int]:
        """The ids of a string that is no token: join the pair of lowest rank, leftmost first, until none is left."""
        n, ranks = len(word), self.ranks
        after = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        alive = [True] * n
        heap = [(ranks[word[i:i + 2]], i, i + 2) for i in range(n - 1) if word[i:i + 2] in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, end = heapq.heappop(heap)
            middle = after[i]
            if not alive[i] or middle >= n or after[middle] != end:
                continue
            alive[middle], after[i] = False, end
            if end < n:
                before[end] = i
                if (rank := ranks.get(word[i:after[end]])) is not None:
                    heapq.heappush(heap, (rank, i, after[end]))
            if i > 0 and (rank := ranks.get(word[before[i]:end])) is not None:
                heapq.heappush(heap, (rank, before[i], end))
        return [ranks[word[i:after[i]]] for i in range(n) if alive[i]]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all documents in a row, and each document's first id number."""
        starts, ends, first = pre_tokens(data, offsets)
        padded = np.append(data, np.zeros(8, dtype=np.uint8))
        ids = self.find(padded, starts, ends)
        missed = np.flatnonzero(ids < 0)
        counts = np.ones(len(ids) + 1, dtype=np.int64)
        text, merged = data.tobytes(), self._merged
        if len(merged) > CACHED_WORDS:
            merged.clear()
        parts = []
        for start, end in zip(starts[missed].tolist(), ends[missed].tolist()):
            word = text[start:end]
            if (own := merged.get(word)) is None:
                own = np.array(self.merge(word), dtype=np.int32).tobytes()
                if len(word) <= CACHED_LENGTH:
                    merged[word] = own
            parts.append(own)
        counts[missed] = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        places = np.cumsum(counts) - counts
        out = np.empty(places[-1], dtype=np.int32)
        known = np.flatnonzero(ids >= 0)
        out[places[known]] = ids[known]
        if parts:
            sizes = counts[missed]
            inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            out[np.repeat(places[missed], sizes) + inner] = np.frombuffer(b"".join(parts), dtype=np.int32)
        return out, places[first]


@functools.cache
def vocabulary(path: str) -> Vocabulary:
    """One vocabulary, and one cache of merged words, per worker and file."""
    return Vocabulary(path)


def _cuts(text: np.ndarray, limit: int) -> list[int]:
    """Offsets that cut a long text into pieces of about ``limit`` bytes, each before white space after other text."""
    cuts, view = [0], text.tobytes() if len(text) > 2 * limit else b""
    while len(view) - cuts[-1] > 2 * limit and (found := _CUT.search(view, cuts[-1] + limit)):
        cuts.append(found.start())
    return [*cuts, len(text)]


def encode_texts(docs: DataFrame, path: str, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``doc_id`` and ``ids``, the tokens of the whole ``text`` under the rank file at ``path``.

    Null and empty texts have no ids. Rows are independent: repeated doc_ids give a
    row each, and other columns are not read. Special tokens are ordinary text. Long
    texts are encoded in pieces, cut where a pre-token ends whatever surrounds it.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(path)
        for batch in batches:
            data, offsets = flat_bytes(batch.column("text"))
            for i, j in slices(offsets, slice_bytes):
                part = data[offsets[i]:offsets[j]]
                if j == i + 1:
                    cuts = _cuts(part, slice_bytes)
                    ids = np.concatenate([words.encode(part[a:b], np.array([0, b - a]))[0]
                                          for a, b in zip(cuts[:-1], cuts[1:])])
                    first = np.array([0, len(ids)])
                else:
                    ids, first = words.encode(part, offsets[i:j + 1] - offsets[i])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(i, j - i), pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids))],
                    ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(encoded, f"doc_id {kind}, ids array<int>")


def decode_ids(tokens: DataFrame, path: str) -> DataFrame:
    """The columns ``doc_id`` and ``ids``, and ``decoded``, the bytes that the ids stand for.

    Null ids give null; no ids give no bytes. An id outside the vocabulary fails.
    """
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = vocabulary(path).tokens.__getitem__
        for batch in batches:
            texts = [None if ids is None else b"".join(map(token, ids.to_numpy().tolist()))
                     for ids in (row.values for row in batch.column("ids"))]
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "ids").mapInArrow(decoded, f"doc_id {kind}, ids array<int>, decoded binary")
