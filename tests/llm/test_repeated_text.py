import random

from hypothesis import given, settings
from hypothesis import strategies as st

from replaywatch.llm import repeated_text


def brute_force(docs):
    """Kept bytes per doc_id, from a dictionary of every 100-byte string."""
    first, kept = {}, {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for i in range(len(data) - 99):
            if first.setdefault(data[i:i + 100], (doc_id, i)) != (doc_id, i):
                covered[i:i + 100] = b"\1" * 100
        kept[doc_id] = bytes(b for b, c in zip(data, covered) if not c)
    return kept


def check(spark, docs):
    rows = repeated_text.remove_repeats(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3)).collect()
    expected = brute_force(docs)
    assert {r.doc_id: bytes(r.kept) for r in rows} == expected
    assert all(r.n_bytes - r.n_removed == len(r.kept) for r in rows)


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 9))) for _ in range(n))


def test_copies_passages_and_odd_texts(spark):
    passage = words(1, 40)
    docs = [
        (7, words(2, 60)), (3, words(2, 60)), (9, words(3, 50) + passage + words(4, 10)),
        (5, passage + " " + words(5, 30)), (8, passage[:99]), (10, passage[:100]), (11, passage[3:140] + passage[:120]),
        (12, None), (13, ""), (14, "ab" * 400), (15, "ba" * 60), (16, "x" * 99), (17, "x" * 101), (18, "x" * 100),
    ]
    check(spark, docs)


def test_texts_longer_than_a_slice(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "SLICE_BYTES", 300)
    docs = [(i, words(i % 3, 150 + i)) for i in range(6)]
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"doc_id": [d for d, _ in docs], "text": [t for _, t in docs]})
    entries = list(repeated_text._entry_batches([batch]))
    strings = sum(sum(b.column("count").to_pylist()) for b in entries)
    assert strings == sum(len(t.encode()) - 99 for _, t in docs)


@settings(max_examples=8, deadline=None)
@given(st.data())
def test_random_mixtures(spark, data):
    blocks = [words(i, 25) for i in range(4)]
    docs = [(i, "".join(b[c:] for b, c in data.draw(
        st.lists(st.tuples(st.sampled_from(blocks), st.integers(0, 40)), max_size=4)))) for i in range(6)]
    check(spark, docs)


def test_missing_ids_repeated_rows_and_extra_columns(spark):
    text = words(8, 60)
    docs = spark.createDataFrame(
        [(None, text, 1, 2), (4, text, 1, 2), (4, text, 1, 2), (6, text, 1, 2)],
        "doc_id long, text string, start long, runs long")
    rows = repeated_text.remove_repeats(docs).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_removed) for r in rows) == [
        (False, 4, 0), (False, 4, 0), (False, 6, len(text.encode())), (True, 0, 0)]
    assert repeated_text.remove_repeats(docs.limit(0)).count() == 0
