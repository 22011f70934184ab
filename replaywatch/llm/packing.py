"""Packing of tokenized documents into training sequences with minimum bin slack.

A document longer than a sequence fills whole sequences with its first pieces;
its last piece, and every shorter document, waits in a pool. Each sequence starts
with the longest waiting piece, and a subset-sum over the remaining lengths picks
those that fill it best. The reachable sums are the bits of one integer, a length
is added by a shift, and the steps taken are traced back from the best sum.

Each task packs its own partition, so nothing is shuffled and the only padding is
at the end of a task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from replaywatch.llm.tokens import word_tokenizer

SEQUENCE_TOKENS = 4096
END_ID = 2
# Waiting pieces of a task at which it packs what fills whole sequences.
POOL_PIECES = 8192
_WIDTH = 4
_ROWS_AT_ONCE = 1024

SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // _WIDTH

    def cut(self, length: int) -> tuple[Piece, Piece]:
        at = length * _WIDTH
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + length, ids=self.ids[at:])


def best_fill(counts: dict[int, int], capacity: int) -> list[int]:
    """Lengths from the multiset ``counts`` whose sum comes closest to ``capacity`` without exceeding it."""
    full, window, sums, steps = 1 << capacity, (2 << capacity) - 1, 1, []
    for length in sorted((n for n in counts if n <= capacity), reverse=True):
        for _ in range(min(counts[length], capacity // length)):
            grown = (sums | sums << length) & window
            if grown == sums:
                break
            steps.append((length, sums))
            sums = grown
            if sums & full:
                break
        if sums & full:
            break
    left, chosen = sums.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> left & 1:
            chosen.append(length)
            left -= length
    return chosen


class Pool:
    """Pieces shorter than a sequence, by length."""

    def __init__(self, capacity: int):
        self.capacity, self.size = capacity, 0
        self._pieces: dict[int, list[Piece]] = defaultdict(list)
        self._counts: dict[int, int] = defaultdict(int)

    def add(self, piece: Piece) -> None:
        self._pieces[piece.length].append(piece)
        self._counts[piece.length] += 1
        self.size += 1

    def _take(self, length: int) -> Piece:
        piece = self._pieces[length].pop()
        self._counts[length] -= 1
        if not self._pieces[length]:
            del self._pieces[length], self._counts[length]
        self.size -= 1
        return piece

    def full_sequences(self) -> Iterator[list[Piece]]:
        """Sequences filled to the last token, as long as the pool yields them."""
        while self.size:
            chosen = [self._take(max(self._pieces))]
            chosen += map(self._take, best_fill(self._counts, self.capacity - chosen[0].length))
            if sum(piece.length for piece in chosen) < self.capacity:
                for piece in chosen:
                    self.add(piece)
                return
            yield chosen

    def rest(self) -> Iterator[list[Piece]]:
        """What no exact fill was found for: cut at sequence ends, so that only the last is short."""
        sequence, free = [], self.capacity
        while self.size:
            piece = self._take(max(self._pieces))
            if piece.length >= free:
                head, piece = piece.cut(free)
                yield [*sequence, head]
                sequence, free = [], self.capacity
            if piece.ids:
                sequence.append(piece)
                free -= piece.length
        if sequence:
            yield sequence


def _sequences(batches: Iterator[pa.RecordBatch], tokenizer_path: str) -> Iterator[list[Piece]]:
    tokenizer, pool = word_tokenizer(tokenizer_path), Pool(SEQUENCE_TOKENS)
    end = END_ID.to_bytes(_WIDTH, "little")
    for batch in batches:
        texts = (text.as_py() for text in batch.column("text"))
        for doc_id, ids in zip(batch.column("doc_id"), tokenizer.encode(texts)):
            ids += end
            rest = Piece(doc_id.as_py(), 0, ids, len(ids) // _WIDTH)
            while rest.length >= SEQUENCE_TOKENS:
                piece, rest = rest.cut(SEQUENCE_TOKENS)
                yield [piece]
            if rest.ids:
                pool.add(rest)
            if pool.size >= POOL_PIECES:
                yield from pool.full_sequences()
                if pool.size >= POOL_PIECES // 2:
                    yield from pool.rest()
    yield from pool.full_sequences()
    yield from pool.rest()


def _rows(sequences: Iterator[list[Piece]]) -> Iterator[tuple]:
    first = TaskContext.get().partitionId() << 40
    for number, sequence in enumerate(sequences):
        offset = 0
        for piece in sequence:
            yield (piece.doc_id, piece.start, piece.length, piece.ids, piece.doc_tokens, first + number, offset)
            offset += piece.length


def pack(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """The documents as pieces of sequences of at most ``SEQUENCE_TOKENS`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer_path`` is a file of the tokenizers library that every worker can
    read; its tokenizer must drop white space. Each document's ids end with
    ``END_ID``; null and blank texts consist of it alone. Every row is packed,
    repeated rows and rows without doc_id too.

    One row per piece: ``doc_id``; ``start``, its document's ids before it;
    ``length``; ``ids``, little-endian unsigned 32-bit; ``doc_tokens``, its
    document's ids in all; ``sequence_id``; ``offset``, its place there. A
    sequence's pieces follow each other without gaps from 0.
    """
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    types = [pa.binary() if name == "ids" else pa.int64() for name in names]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for row in _rows(_sequences(batches, tokenizer_path)):
            rows.append(row)
            if len(rows) == _ROWS_AT_ONCE:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(packed, SCHEMA)
