import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from replaywatch.llm import packing, tokens


@pytest.fixture(scope="module")
def tokenizer_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_best_fill_equals_brute_force():
    rng = random.Random(3)
    for _ in range(60):
        lengths = [rng.randint(1, 30) for _ in range(rng.randint(0, 9))]
        capacity = rng.randint(1, 90)
        best = max(s for r in range(len(lengths) + 1) for c in itertools.combinations(lengths, r)
                   if (s := sum(c)) <= capacity)
        chosen = packing.best_fill({n: lengths.count(n) for n in lengths}, capacity)
        assert sum(chosen) == best and all(chosen.count(n) <= lengths.count(n) for n in chosen)


def test_words_without_the_tokenizers_preparation(tokenizer_path, monkeypatch):
    rng = random.Random(5)
    letters = "abcXYZ  éÉßÿñİ'.,-<|>019²÷×\u0301中\xa0\x1c"
    texts = ["".join(rng.choices(letters, k=60)) for _ in range(2000)] + ["it's x<|endoftext|>y", "12,345.67 don't."]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    for size in (50, 1_000_000):
        monkeypatch.setattr(tokens, "CACHED_WORDS", size)
        words = tokens.WordTokenizer(tokenizer_path)
        assert list(words.encode(texts)) == expected and len(words._ids) <= size
    # Words of letters, digits and marks go to the model directly.
    plain = "Élan, naïve%%% x9 (twice)"
    words._ids._tokenizer = None
    assert [*words.encode([plain])] == [np.array(tokenizer.encode(plain, add_special_tokens=False).ids, "<u4").tobytes()]


def test_round_trip_and_padding(spark, tokenizer_path):
    rng = random.Random(4)
    texts = [None, "", " \n", "Ünïcode É I'm 3 naïve space <|endoftext|> x́ ́y \x1c z"]
    texts += [" ".join(rng.choice(["The", "thtion", "of,", "x9", "wörld."]) for _ in range(rng.choice([3, 90, 700, 6000])))
              for _ in range(120)]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, "no id", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(2)
    pieces = packing.pack(docs, tokenizer_path).collect()

    tokenizer, by_doc, by_sequence = Tokenizer.from_file(tokenizer_path), defaultdict(dict), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, dtype="<u4").tolist()
        assert len(ids) == p.length > 0
        by_doc[p.doc_id][p.start] = (ids, p.doc_tokens)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for doc_id, text, _ in rows:
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        got = [i for start in sorted(by_doc[doc_id]) for i in by_doc[doc_id][start][0]]
        assert got == expected and {n for _, n in by_doc[doc_id].values()} == {len(expected)}
    for places in by_sequence.values():
        ends = list(itertools.accumulate(length for _, length in sorted(places)))
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= packing.SEQUENCE_TOKENS
    short = [s for s, places in by_sequence.items() if sum(n for _, n in places) < packing.SEQUENCE_TOKENS]
    assert len(short) <= 2
    assert packing.pack(docs.limit(0), tokenizer_path).count() == 0
