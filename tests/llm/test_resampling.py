import hashlib
import math
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from replaywatch.llm.resampling import resample

# Made-up texts for the test: repeated lines, several newlines, case, accents and marks.
DOCS = ["The cat sat.\nThe cat sat.\nOn the mat, again and again", "\n\n", None, "", "déjà vu déjà vu 42", "the\ncat\n\nsat on",
        "A b c d e f g h\nthe cat sat\ni j k l m"] + [f"word{i} the cat\nsat on the mat {i}\nthe cat sat" for i in range(30)]
TARGET = ["the cat sat on the mat", None, "dogs\nbark at cats"]


def _features(text, most):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i:i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)], len(words)


def _plain(docs, target, percent, most, least, buckets):
    def counts(texts):
        return Counter(zlib.crc32(f.encode()) % buckets for text in texts for f in _features(text, most)[0])

    s, t = counts(text for _, text in docs), counts(target)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
            for b in range(buckets)]
    rows, ranked = {}, []
    for doc_id, text in docs:
        found, words = _features(text, most)
        weight = sum(gain[zlib.crc32(f.encode()) % buckets] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [len(found), weight, score, None]
        ranked += [(-score, doc_id)] if words >= least else []
    for place, (_, doc_id) in enumerate(sorted(ranked)[:percent * len(ranked) // 100]):
        rows[doc_id][3] = place + 1
    return rows


def test_equals_a_plain_version(spark):
    docs = list(enumerate(DOCS))
    table = spark.createDataFrame([(i, text, 1) for i, text in docs], "doc_id long, text string, weight int")
    target = spark.createDataFrame([(text,) for text in TARGET], "text string")
    for most in (1, 2, 3, 4):
        for buckets in (10_000, 7):
            found = resample(table, target, percent=40, max_words=most, min_words=5, buckets=buckets).collect()
            assert {row.doc_id: list(row)[1:] for row in found} == _plain(docs, TARGET, 40, most, 5, buckets)


def test_copies_are_drawn_apart(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("same words " * 20).alias("text"))
    found = resample(docs, docs.limit(1), percent=10)
    ranks = sorted(row.rank for row in found.where("rank is not null").collect())
    assert ranks == list(range(1, 201))


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample(none, none).collect() == []
