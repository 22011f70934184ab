import random

from replaywatch.llm import benchmark_overlap as b


def sets(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def test_items_in_long_documents_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(b, "ITEMS_PER_BLOCK", 9)
    rng = random.Random(1)

    def words(n):
        return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]

    items = [words(rng.choice([6, 12, 25, 50, 90])) for _ in range(25)] + [words(3)]
    rows = [(i, " ".join(item), "x") for i, item in enumerate(items)] + [(90, None, "x"), (91, " ", "x"), (None, "a b", "x")]
    docs = []
    for i, item in enumerate(items):
        item = list(item)
        if i % 4 == 1:
            item[0] = "changed"
        if i % 4 == 2:
            item = item[: len(item) // 2]
        at = rng.randint(0, 3000)
        text = words(at) + item + words(3000 - at)
        docs.append((i, " ".join(text).title(), i))
    docs += [(100, " ".join(items[-1]), 0), (101, None, 0), (102, "", 0), (None, " ".join(items[0]), 0), (103, " ".join(words(400)), 0)]
    benchmark = spark.createDataFrame(rows, "item_id long, text string, doc_id string")
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id int")
    expected = {(d, i, len(sets(t) & sets(x)), len(sets(x))) for d, t, _ in docs for i, x, _ in rows
                if sets(x) and 100 * len(sets(t) & sets(x)) >= 75 * len(sets(x))}
    assert len(expected) > 12
    assert set(map(tuple, b.find_items(table, benchmark).collect())) == expected
    clean = b.drop_contaminated(table, benchmark)
    assert clean.columns == table.columns
    hit = {d for d, *_ in expected}
    assert {r.doc_id for r in clean.collect()} == {d for d, *_ in docs} - hit
    assert b.find_items(table, benchmark.limit(0)).count() == 0 == b.find_items(table.limit(0), benchmark).count()
