import random
import re

from replaywatch.llm import quality_rules as q


def measure(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    windows = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(repeated))


def texts():
    rng = random.Random(5)
    vocabulary = ["a", "bé", "c#", "dd", "|", "e e", " "]
    out = [None, "", " \t\n", "one", "x " * 30, "a b c d e f g h " * 3, "same line\nsame line\n\nother", "# * $"]
    for n in (7, 8, 9, 40, 300):
        out.append("".join(rng.choice(vocabulary[:3]) + rng.choice([" ", "\n", "\r\n", "\x0b", "  "]) for _ in range(n)))
        out.append(" ".join(rng.choices(vocabulary, k=n)))
    return out


def test_measurements_equal_brute_force(spark):
    rows = list(enumerate(texts()))
    got = q.quality_ledger(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in got} == {i: measure(t) for i, t in rows}


def test_policies_and_ablations(spark):
    good = " ".join(f"word{i}" for i in range(50))
    rows = [(1, good), (2, "short"), (3, good + " |" * 30), (4, " ".join(["same"] * 40)), (4, good), (None, None)]
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, failed int, words string")
    ledger = q.quality_ledger(docs)
    kept = sorted((r[0] or 0, r[1]) for r in ledger.select("doc_id", q.kept_by(ledger, "standard-1")).collect())
    assert kept == [(0, False), (1, True), (2, False), (3, False), (4, False), (4, True)]
    report = {r.rule: (r.n_failed, r.n_only) for r in q.ablations(ledger, "standard-1").collect()}
    for rule, bit in ((rule, 1 << i) for i, rule in enumerate(q.RULES)):
        failed = [r.failed for r in ledger.collect()]
        assert report[rule] == (sum(bool(f & bit) for f in failed), sum(f == bit for f in failed))
    assert q.ablations(ledger.limit(0), "base-1").count() == 0
