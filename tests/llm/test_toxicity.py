import random

from replaywatch.llm import toxicity

# Made up for the test: stand-ins for insults, with varying endings.
STEMS = ["grumf", "blarg", "snok"]


def corpus(seed, n, mild=0.0):
    """A third of the rows is toxic; of the others, the share ``mild`` has one of the same words."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices(["an", "er", "to", "li", "mes", "ou", "re"], k=rng.randint(1, 4))) for _ in range(400)]
    rows = []
    for i in range(n):
        words, toxic = rng.choices(vocabulary, k=rng.choice([15, 80, 600])), i % 3 == 0
        for _ in range(3 if toxic else int(mild > 0 and rng.random() < mild)):
            words[rng.randrange(len(words))] = rng.choice(STEMS) + rng.choice(["", "an", "s.", "ette"])
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_accuracy(spark):
    rows = corpus(1, 600)
    docs = spark.createDataFrame(rows, "doc_id long, text string, score long")
    labels = docs.selectExpr("doc_id", "score toxic").filter("doc_id % 2 = 0")
    scores = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    held_out = [(scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows if i % 2]
    assert sum(held_out) / len(held_out) > 0.97


def test_insults_that_ordinary_text_uses_too(spark):
    rows = corpus(3, 900, mild=0.15)
    docs = spark.createDataFrame(rows, "doc_id long, text string, score long")
    labels = docs.selectExpr("doc_id", "score toxic").filter("doc_id % 2 = 0")
    scores = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    found = {label: [scores[i] >= 0.5 for i, _, toxic in rows if i % 2 and toxic == label] for label in (0, 1)}
    assert sum(found[1]) / len(found[1]) > 0.85
    assert sum(found[0]) / len(found[0]) < 0.05


def test_odd_rows_and_no_labels(spark):
    rows = corpus(2, 200)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    odd = spark.createDataFrame([(1, None), (1, None), (2, ""), (None, "x" * 100_000)], docs.schema)
    assert all(0 <= r.score < 0.5 for r in toxicity.score(odd, model).collect())
    assert toxicity.score(docs.limit(0), model).count() == 0
    empty = toxicity.fit(docs, labels.limit(0))
    assert all(r.score < 0.5 for r in toxicity.score(docs, empty).collect())


def test_dropping_keeps_the_other_rows_whole(spark):
    rows = corpus(4, 300)
    docs = spark.createDataFrame(rows, "doc_id long, text string, score long")
    model = toxicity.fit(docs, docs.selectExpr("doc_id", "score toxic"))
    # repeated rows, null and empty texts, and a column named like the score
    table = docs.union(docs.limit(3)).union(spark.createDataFrame([(None, None, 7), (900, "", 8)], docs.schema))
    scores = {r.doc_id: r.score for r in toxicity.score(table, model).collect()}
    kept = toxicity.drop_toxic(table, model)
    assert kept.columns == table.columns
    assert sorted(map(str, kept.collect())) == sorted(str(row) for row in table.collect() if scores[row.doc_id] < 0.5)
    assert 150 < kept.count() < 250
    assert toxicity.drop_toxic(table.limit(0), model).count() == 0
