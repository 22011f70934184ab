"""Personal data and credentials in text: fixed patterns, and a tagger for what they miss.

Emails, IP addresses, card numbers and international phone numbers follow exact
patterns. A linear-chain conditional random field over the shapes of words adds
credentials and local phone numbers. It learns from the labelled sentences beside
this module, and Viterbi decoding runs over many stretches of words at once.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from replaywatch.llm.texts import flat_bytes, slices, word_bounds

EXAMPLES = Path(__file__).with_name("private_data_examples.txt")
KINDS = ("email", "ip", "card", "phone", "secret")
_TAGGED = ("phone", "secret")
# Outside, then a first and a further word of each tagged kind.
_STATES = 1 + 2 * len(_TAGGED)

# The part of an email from its @; the rest is the run of characters before it.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """Characters [start, end) of a text."""

    kind: str
    start: int
    end: int


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind and then by start.

    Matches of a kind are leftmost and do not overlap; one that fails its check
    (parts of an address over 255, a wrong number of digits or check digit) is
    dropped without another try inside it.
    """
    spans, last = [], 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in _LOCAL_CHARACTERS:
            start -= 1
        if start < match.start():
            last = match.end()
            spans.append(Span("email", start, last))
    spans += [Span("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.groups())]
    for match in _CARD.finditer(text):
        digits = match.group().replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append(Span("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in match.group()) <= 15:
            spans.append(Span("phone", *match.span()))
    return spans


# Kinds of bytes in a word, one bit each; bytes above 127 count as lower-case letters.
_BITS = np.zeros(256, dtype=np.uint16)
for _bit, _members in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789",
                                 "=", "\"'", "()", "-.", "+@/:&?$%", "#*|<>!,;_")):
    _BITS[[ord(c) for c in _members]] = 1 << _bit
_BITS[128:] = 1
_IS_DIGIT = _BITS == 4
_IS_LETTER = (_BITS & 3) > 0
# Word features, each a number below its size: kinds of bytes, length and changes
# between letters and digits, first and last byte, digits and length.
_SIZES = (512, 6 * 6, 10 * 10, 6 * 6)


def _bucket(values: np.ndarray) -> np.ndarray:
    """0, 1, 2-3, 4-7, 8-15, more."""
    return np.minimum(np.ceil(np.log2(values + 1)).astype(np.int64), 5)


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row of feature numbers per word, for a word itself and then for its neighbours."""
    bits = _BITS[data]
    digit, letter = _IS_DIGIT[data], _IS_LETTER[data]
    change = np.zeros(len(data), dtype=np.int32)
    change[1:] = (digit[1:] & letter[:-1]) | (letter[1:] & digit[:-1])
    changes = np.add.reduceat(change, starts)
    digits = np.add.reduceat(digit.astype(np.int32), starts)
    rank = np.ceil(np.log2(_BITS.astype(float) + 1)).astype(np.int64)
    size = _bucket(np.maximum(ends - starts - 3, 0) // 2)
    return np.column_stack([
        np.bitwise_or.reduceat(bits, starts).astype(np.int64), size * 6 + _bucket(changes),
        rank[data[starts]] * 10 + rank[data[ends - 1]], _bucket(digits) * 6 + size])


class Tagger(NamedTuple):
    """A trained field: scores by feature and state, for a word and its two neighbours, and transitions."""

    emissions: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """State scores of each word; ``first`` has the bounds of the texts."""
        own, before, after = (_lookup(table, features) for table in self.emissions)
        total = own
        total[1:] += before[:-1]
        total[:-1] += after[1:]
        inner = first[(first > 0) & (first < len(features))]
        total[inner] -= before[inner - 1]
        total[inner - 1] -= after[inner]
        return total


def _lookup(table: np.ndarray, features: np.ndarray) -> np.ndarray:
    base, total = 0, np.zeros((len(features), _STATES))
    for column, size in enumerate(_SIZES):
        total += table[base + features[:, column]]
        base += size
    return total


# A further word only follows a word of its kind.
_ALLOWED = np.array([[b % 2 == 1 or b == 0 or a in (b - 1, b) for b in range(_STATES)] for a in range(_STATES)])


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Best states of many stretches (stretch, word, state) of one length, with the outside on both ends."""
    n, length, _ = scores.shape
    best = transitions[0] + scores[:, 0]
    back = np.zeros((length, n, _STATES), dtype=np.int8)
    for t in range(1, length):
        through = best[:, :, None] + transitions
        back[t] = through.argmax(axis=1)
        best = through.max(axis=1) + scores[:, t]
    states = np.empty((n, length), dtype=np.int8)
    states[:, -1] = (best + transitions[:, 0]).argmax(axis=1)
    for t in range(length - 1, 0, -1):
        states[:, t - 1] = back[t, np.arange(n), states[:, t]]
    return states


def decode(scores: np.ndarray, transitions: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Best states of all words of several texts.

    A word whose outside score leads by more than any transitions can make up is
    outside on the best path, so the texts fall apart there: only the stretches
    between such words are decoded, all of one length together.
    """
    states = np.zeros(len(scores), dtype=np.int8)
    usable = transitions[_ALLOWED]
    lead = scores[:, 0] - scores[:, 1:].max(axis=1)
    open_ = np.concatenate(([False], lead <= 2 * (usable.max() - usable.min()), [False]))
    bound = np.zeros(len(scores) + 1, dtype=bool)
    bound[first] = True
    begin = np.flatnonzero(open_[1:-1] & (~open_[:-2] | bound[:-1]))
    end = np.flatnonzero(open_[1:-1] & (~open_[2:] | bound[1:])) + 1
    for length in np.unique(end - begin):
        at = begin[end - begin == length][:, None] + np.arange(length)
        states[at] = viterbi(scores[at], transitions)
    return states


def _examples() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and states of the labelled words, and the bounds of their sentences."""
    sentences, states = [], []
    for line in EXAMPLES.read_text(encoding="utf-8").splitlines():
        if line.startswith("#") or not line:
            continue
        words = []
        for part in re.finditer(r"\[(\w+) ([^\]]+)\]|(\S+)", line):
            kind, inside, outside = part.groups()
            for i, word in enumerate((inside or outside).split()):
                words.append(word)
                states.append(1 + 2 * _TAGGED.index(kind) + (i > 0) if kind else 0)
        sentences.append(" ".join(words))
    data, offsets = flat_bytes(pa.array(sentences))
    starts, ends, first = word_bounds(data, offsets)
    return word_features(data, starts, ends), np.array(states), first


@functools.cache
def tagger(steps: int = 300, rate: float = 0.1, ridge: float = 0.002) -> Tagger:
    """Maximum-likelihood weights from the labelled sentences, by gradient steps (Adam)."""
    features, states, first = _examples()
    shape = (3, sum(_SIZES), _STATES)
    blocked = np.where(_ALLOWED, 0.0, -1e4)
    weights = [np.zeros(shape), np.zeros((_STATES, _STATES))]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    rows = np.arange(len(states))
    columns = features + np.concatenate(([0], np.cumsum(_SIZES)[:-1]))
    inner = np.ones(len(states), dtype=bool)
    inner[first[:-1]] = False
    for step in range(1, steps + 1):
        transitions = weights[1] + blocked
        scores = Tagger(weights[0], transitions).scores(features, first)
        error = np.zeros_like(scores)
        error[rows, states] = 1
        moved = np.zeros_like(transitions)
        for a, b in zip(first[:-1], first[1:]):
            path = np.concatenate(([0], states[a:b], [0]))
            np.add.at(moved, (path[:-1], path[1:]), 1)
            marginal, pairs = _expected(scores[a:b], transitions)
            error[a:b] -= marginal
            moved -= pairs
        slopes = [np.zeros(shape), moved - ridge * weights[1]]
        for column in columns.T:
            np.add.at(slopes[0][0], column, error)
            np.add.at(slopes[0][1], column[:-1][inner[1:]], error[1:][inner[1:]])
            np.add.at(slopes[0][2], column[1:][inner[1:]], error[:-1][inner[1:]])
        slopes[0] -= ridge * weights[0]
        for w, slope, (mean, square) in zip(weights, slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope ** 2 - square)
            w += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return Tagger(weights[0], weights[1] + blocked)


def _expected(scores: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """State probabilities of one sentence's words, and expected transitions, by forward and backward sums."""
    n = len(scores)
    forward, backward = np.empty((n, _STATES)), np.empty((n, _STATES))
    forward[0] = transitions[0] + scores[0]
    for t in range(1, n):
        forward[t] = np.logaddexp.reduce(forward[t - 1][:, None] + transitions, axis=0) + scores[t]
    backward[-1] = transitions[:, 0]
    for t in range(n - 2, -1, -1):
        backward[t] = np.logaddexp.reduce(transitions + scores[t + 1] + backward[t + 1], axis=1)
    total = np.logaddexp.reduce(forward[-1] + backward[-1])
    pairs = np.exp(forward[:-1, :, None] + transitions + (scores[1:] + backward[1:])[:, None, :] - total).sum(axis=0)
    pairs[0] += np.exp(forward[0] + backward[0] - total)
    pairs[:, 0] += np.exp(forward[-1] + backward[-1] - total)
    return np.exp(forward + backward - total), pairs


def tagged_spans(data: np.ndarray, offsets: np.ndarray, model: Tagger) -> Iterator[tuple[int, Span]]:
    """Spans that the tagger finds, as (text number, span in bytes), without the marks around them."""
    starts, ends, first = word_bounds(data, offsets)
    if not len(starts):
        return
    states = decode(model.scores(word_features(data, starts, ends), first), model.transitions, first)
    begins = np.flatnonzero(states % 2 == 1)
    for word in begins:
        last = word
        while last + 1 < len(states) and states[last + 1] == states[word] + 1:
            last += 1
        text = int(np.searchsorted(first, word, side="right")) - 1
        start, end = int(starts[word]), int(ends[last])
        raw = data[start:end].tobytes()
        start += len(raw) - len(raw.lstrip(b"\"'.,;:"))
        end -= len(raw) - len(raw.rstrip(b"\"'.,;:"))
        if start < end:
            yield text, Span(_TAGGED[(states[word] - 1) // 2], start - int(offsets[text]), end - int(offsets[text]))


def find_private_data(docs: DataFrame) -> DataFrame:
    """All spans of personal data and credentials in every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. One row per
    input row: ``doc_id``; ``fixed``, the spans of the fixed patterns; ``spans``,
    these and what the tagger adds where it does not overlap them. Spans are
    structs of ``kind``, ``start`` and ``end`` in characters, end exclusive, ordered
    as in ``KINDS`` and then by start. Null and empty texts have none.
    """
    model = tagger()
    fields = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    order = {kind: i for i, kind in enumerate(KINDS)}

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_bytes(batch.column("text"))
            fixed, spans = [], []
            for i, j in slices(offsets):
                added: dict[int, list[Span]] = {}
                part = offsets[i:j + 1]
                for k, span in tagged_spans(data[part[0]:part[-1]], part - part[0], model):
                    added.setdefault(k, []).append(span)
                for k in range(j - i):
                    raw = data[part[k]:part[k + 1]].tobytes()
                    text = raw.decode()
                    own = pattern_spans(text)
                    fixed.append(own)
                    more = [Span(s.kind, len(raw[:s.start].decode()), len(raw[:s.end].decode()))
                            for s in added.get(k, ())]
                    more = [s for s in more if not any(s.start < o.end and o.start < s.end for o in own)]
                    spans.append(sorted(own + more, key=lambda s: (order[s.kind], s.start)) if more else own)
            kind = pa.list_(pa.struct(fields))
            rows = [pa.array([[s._asdict() for s in row] for row in column], kind) for column in (fixed, spans)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *rows], ["doc_id", "fixed", "spans"])

    span = "array<struct<kind: string, start: long, end: long>>"
    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        found, f"doc_id long, fixed {span}, spans {span}")
