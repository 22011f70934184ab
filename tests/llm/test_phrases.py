import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from replaywatch.llm import phrases
from replaywatch.llm.phrases import PhraseTrie, Words, collocations, rank_phrases


def _plain(docs, most, least, covered, top):
    counts, total = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, tuple(words[i:i + n])) for n in range(1, most + 1) for i in range(len(words) - n + 1))
    wanted = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    best = {}
    for (lang, words), a in wanted.items():
        inside = any(other == lang and 100 * b >= covered * a and len(longer) > len(words)
                     and any(longer[i:i + len(words)] == words for i in range(len(longer)))
                     for (other, longer), b in wanted.items())
        if not inside:
            cuts = [(1000 * a * total[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k)
                    for k in range(1, len(words))]
            score, k = min(cuts)
            best.setdefault(lang, []).append(
                (-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    return {(lang, rank, phrase.decode(), -a, l, r, total[lang], -score)
            for lang, found in best.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1)}


def _made_up(seed):
    """Texts of few words, in which some phrases recur; one language holds most of them."""
    rng = random.Random(seed)
    fixed = ["New York City", "out of the blue", "ça va bien", "to be or not to be", "a a a a a a"]
    docs = [("en" if rng.random() < 0.7 else rng.choice(["fr", None, "und"]),
             "".join(rng.choice([*fixed, *"abcdefg", "\t", "Żó"]) + rng.choice([" ", " ", "  ", ", ", ".\n", "\x0b"])
                     for _ in range(rng.randrange(60)))) for _ in range(200)]
    return docs + [("en", None), ("fr", ""), ("de", "single"), (None, "?!")]


@pytest.mark.parametrize("covered", [100, 60])
def test_equals_a_plain_version(spark, covered):
    docs = _made_up(covered)
    table = spark.createDataFrame([(*row, 1) for row in docs], "lang string, text string, n int").repartition(5)
    found = collocations(table, 5, 12, covered, top=40).collect()
    assert len(found) > 50
    assert {tuple(row) for row in found} == _plain(docs, 5, 12, covered, 40)


def test_tries_burst_and_spill_without_losing_counts():
    rng = np.random.default_rng(1)
    words, trie, counts, spilled = Words(), PhraseTrie(container_phrases=5), Counter(), Counter()
    listed = [b"a", b"b", b"c d", b"e", b"f", b"g"]
    starts, ends = np.array([0, 1, 2, 5, 6, 7]), np.array([1, 2, 5, 6, 7, 8])
    numbers = words.numbers(b"".join(listed), starts, ends, np.arange(6, dtype=np.uint64))

    def take(keep):
        for held in trie.spill(keep):
            spilled.update(dict(zip(words.unpack(np.array(list(held)), 4).to_pylist(), held.values())))

    for _ in range(60):
        block = rng.integers(0, 6, (4, 40))
        counts.update(b" ".join(listed[i] for i in phrase).decode() for phrase in block.T)
        trie.add(words.pack(list(numbers[block])))
        if trie.size > 200:
            take(100)
            assert trie.size <= 100
    take(0)
    assert spilled == counts and trie.size == 0 and len(trie._containers) > 10


def test_long_texts_are_cut_where_pieces_end(monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 10)
    blocks = list(phrases._blocks(pa.array([b"one two three, four five. six", b"a", b"x" * 30], pa.large_binary())))
    assert len(blocks) > 3
    assert b"\n".join(blocks).replace(b"\n", b" ").split() == b"one two three  four five  six a".split() + [b"x" * 30]


def test_scores_beyond_64_bits_are_exact(spark):
    # made-up counts of a very large corpus
    a, l, r, n = 3 * 10**13 + 7, 5 * 10**13 + 1, 4 * 10**13 + 3, 9 * 10**14 + 11
    counts = spark.createDataFrame([("en", "x y", a, 2), ("en", "x", l, 1), ("en", "y", r, 1)],
                                   "lang string, phrase string, n long, n_words int")
    row = rank_phrases(counts, spark.createDataFrame([("en", n)], "lang string, total long"), 100, 10).first()
    assert row.score == 1000 * a * n // (l * r)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
