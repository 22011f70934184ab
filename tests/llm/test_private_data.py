import itertools
import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from replaywatch.llm import private_data as p


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += int(d) if i % 2 == 0 else sum(map(int, str(int(d) * 2)))
    return total % 10 == 0


def plain_spans(text):
    """The patterns as plain regular expressions, with their checks."""
    def digits(m):
        return re.sub("[^0-9]", "", m.group())

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.group().split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, good) in kinds.items() for m in re.finditer(pattern, text) if good(m)]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["a", "b.c", "@", ".", "-", "1", "25", "256", "0", "4111111111111111", " ", "+", "(", ")",
                                 "é", "x@y.z", "1.2.3.4", "+1 555 010 1234", "%", "_"]), max_size=14).map("".join))
def test_patterns_equal_plain_expressions(text):
    assert list(map(tuple, p.pattern_spans(text))) == plain_spans(text)


def test_long_runs_take_linear_time():
    for run in ("1", "a", "1.", "1 ", "a@", "+1"):
        p.pattern_spans(run * 200_000)


def test_viterbi_equals_all_paths():
    rng = np.random.default_rng(0)
    transitions = np.where(p._ALLOWED, rng.normal(size=p._ALLOWED.shape), -1e4)
    scores = rng.normal(size=(7, 4, 5)) * 2
    for own, states in zip(scores, p.viterbi(scores, transitions)):
        def value(path):
            steps = zip((0, *path), (*path, 0))
            return sum(own[t, s] for t, s in enumerate(path)) + sum(transitions[a, b] for a, b in steps)
        assert np.isclose(value(tuple(states)), max(map(value, itertools.product(range(5), repeat=4))))
    first = np.array([0, 9, 9, 28])
    flat = scores.reshape(-1, 5) + np.where(rng.random((28, 1)) < 0.5, [[20, 0, 0, 0, 0]], 0)
    whole = np.concatenate([p.viterbi(flat[None, a:b], transitions)[0] for a, b in ((0, 9), (9, 28))])
    assert (p.decode(flat, transitions, first) == whole).all()


def test_tagger_on_unseen_sentences(spark):
    # Every value is made up for the test.
    rng = random.Random(3)
    vocabulary = ["house", "the", "Über", "of,", "was.", "1990", "3.5", "été", "(and)", "MAIN", "|"]
    secrets = ["password=" + "".join(rng.choices("0123456789abcdef", k=18)) for _ in range(20)]
    secrets += ["AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16)) for _ in range(20)]
    rows = []
    for i, secret in enumerate(secrets):
        words = rng.choices(vocabulary, k=60)
        rows.append((i, " ".join(words[:30] + [secret] + words[30:]), secret))
        rows.append((100 + i, " ".join(words), ""))
    got = {r.doc_id: r.spans for r in p.find_private_data(
        spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()}
    hits = sum(any(secret == text[s.start:s.end] for s in got[i]) for i, text, secret in rows if secret)
    assert hits >= 38 and sum(len(got[i]) for i, _, secret in rows if not secret) <= 1


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "é a.b@c.de"), (3, " \n ")], "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in p.find_private_data(docs).collect()}
    assert got == {1: [], 2: [], 3: [], None: [("email", 2, 10)]}
    assert p.find_private_data(docs.limit(0)).count() == 0
