import random

import numpy as np
import pyarrow as pa

from replaywatch.llm import near_duplicates as nd


def sets(text):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))


def brute_force(rows):
    """Size of each set and smallest reachable doc_id."""
    own = {i: sets(t) for i, t in rows}
    reach = {i: i for i in own}
    links = [(a, b) for a in own for b in own if a < b and own[a] and own[b]
             and 100 * len(own[a] & own[b]) >= 75 * len(own[a] | own[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(reach[a], reach[b])
            changed |= reach[a] != low or reach[b] != low
            reach[a] = reach[b] = low
    return {i: (len(own[i]), reach[i]) for i in own}


def corpus():
    rng = random.Random(9)

    def words(n):
        return ["".join(rng.choices("abcdefgh", k=4)) for _ in range(n)]

    rows = [None, "", " \n", "one two", "One TWO", "one two three"]
    for size in (12, 60, 250):
        for _ in range(4):
            base = words(size)
            for changes in (0, 0, 1, 1, 2, 3, 5, 9):
                copy = list(base)
                for _ in range(changes):
                    copy[rng.randrange(size)] = words(1)[0]
                rows.append(" ".join(copy))
    chain = words(200)
    rows += [" ".join(chain[i:i + 120]) for i in range(0, 80, 8)]
    numbers = list(range(len(rows)))
    rng.shuffle(numbers)
    return list(zip(numbers, rows))


def test_groups_equal_brute_force(spark):
    rows = corpus()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, digest string, id int").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in nd.near_duplicates(docs).collect()}
    assert got == {i: (n, low, i == low) for i, (n, low) in brute_force(rows).items()}
    left = nd.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, (_, _, kept) in got.items() if kept}


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(nd, "SMALL_BUCKET", 2)
    monkeypatch.setattr(nd, "BLOCK_MEMBERS", 7)
    monkeypatch.setattr(nd, "MAX_ROUNDS", 0)
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in nd.near_duplicates(docs).collect()}
    assert got == brute_force(rows)


def test_odd_rows(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(None, text), (5, text), (5, text), (9, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in nd.near_duplicates(docs).collect())
    assert got == [(0, 0, True), (5, 5, True), (5, 5, True), (9, 5, False)]
    assert nd.near_duplicates(docs.limit(0)).count() == 0


def test_texts_outside_pairs_are_dropped_before_the_shuffle(spark, monkeypatch):
    docs = spark.createDataFrame([(i, str(i)) for i in [*range(-500, 500), 7, None]], "doc_id long, text string")
    ids = spark.createDataFrame([(-3,), (7,), (900,)], "id long")
    for slots in (1, nd.SLOTS):
        monkeypatch.setattr(nd, "SLOTS", slots)
        found = nd._texts(docs, ids)
        assert sorted(map(tuple, found.collect())) == [(-3, "-3"), (7, "7")]
    assert "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()


def test_estimate_is_close_for_all_sizes():
    rng = np.random.default_rng(1)
    for size in (8, 500, 50_000):
        pool = rng.integers(0, 2**64, 2 * size, dtype=np.uint64)
        for shared in (0.0, 0.5, 0.9):
            b = np.concatenate([pool[:int(size * shared)], pool[size:2 * size - int(size * shared)]])
            true = int(size * shared) / (2 * size - int(size * shared))
            rows = nd.registers(pool[:size])[None], nd.registers(b)[None]
            assert abs(nd.estimate(*rows, np.array([size]), np.array([len(b)]))[0] - true) < 0.15


def test_block_links_equal_pairwise_comparison(monkeypatch):
    monkeypatch.setattr(nd, "PRODUCT_SHINGLES", 7)
    rng = random.Random(8)
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join(w if rng.random() > rng.choice([0.01, 0.05]) else f"x{rng.random()}" for w in base) for _ in range(40)]
    own_sets = [sets(t) for t in texts]
    for own in ([0] * 40, [i % 2 for i in range(40)]):
        component = [i // 3 for i in range(40)]
        table = pa.table({"id": range(40), "component": component, "own": own, "text": texts})
        got = nd._block_links(table)
        want = {frozenset((a, b)) for a in range(40) for b in range(a) if component[a] != component[b]
                and (own[a] != own[b] or max(own) == 0) and 100 * len(own_sets[a] & own_sets[b]) >= 75 * len(own_sets[a] | own_sets[b])}
        assert {frozenset(p) for p in zip(got["a"].to_pylist(), got["b"].to_pylist())} == want and want
