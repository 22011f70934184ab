import random

import numpy as np

from replaywatch.llm.token_files import document_lengths


def brute_force(path, ids, end_id):
    out, first = [], 0
    for i, token in enumerate(ids):
        if token == end_id:
            out.append((path, len(out), first, i - first, True))
            first = i + 1
    return out + [(path, len(out), first, len(ids) - first, False)] * (first < len(ids))


def test_lengths_equal_brute_force_for_any_block_size(spark):
    rng = random.Random(6)
    files = {f"f{i}": [rng.choice([2, 2, 5, 512, 0, 700]) if i < 4 else 9 for _ in range(n)]
             for i, n in enumerate([1, 7, 64, 203, 40])}
    files |= {"closed": [4, 4, 2], "only end": [2]}
    rows = [(path, np.array(ids, "<u2").tobytes(), 1) for path, ids in files.items()]
    rows += [("empty", b"", 1), ("null", None, 1), ("half an id", b"\x05", 1)]
    table = spark.createDataFrame(rows, "path string, content binary, ends int")
    expected = sorted(row for path, ids in files.items() for row in brute_force(path, ids, 2))
    for block_bytes in (2, 6, 64, 1 << 20):
        assert sorted(map(tuple, document_lengths(table, 2, 2, block_bytes).collect())) == expected
    assert document_lengths(table.limit(0), 2).count() == 0
