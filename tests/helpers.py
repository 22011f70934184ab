"""Small hand-built logs for tests."""

from __future__ import annotations

import datetime as dt

from replaywatch.schema import LOG_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(ms: int) -> dt.datetime:
    return T0 + dt.timedelta(milliseconds=ms)


def log_rows(spec):
    """Rows from (key, [(action letter, ms), ...]) pairs; each record gets its
    own offset in partition 0."""
    rows, off = [], 0
    for key, recs in spec:
        for letter, ms in recs:
            action = "REQUEST" if letter == "Q" else "RESPONSE"
            body = None if letter == "Q" else f'{{"key":"{key}"}}'
            status = None if letter == "Q" else 200
            rows.append((key, at(ms), "/api/v1/commit", action, {}, body, status, "commit.log", 0, off))
            off += 1
    return rows


def make_log(spark, spec):
    return spark.createDataFrame(log_rows(spec), LOG_SCHEMA)


# The boundary cases: Q is a request and R a response, at ms after T0.
GOLDEN = [
    ("happy", [("Q", 0), ("R", 1)]),
    ("failed", [("Q", 0)]),
    ("slow", [("Q", 0), ("R", 260)]),
    ("d0", [("Q", 0), ("R", 0)]),
    ("d249", [("Q", 0), ("R", 249)]),
    ("d250", [("Q", 0), ("R", 250)]),
    ("d251", [("Q", 0), ("R", 251)]),
    ("d2000", [("Q", 0), ("R", 2000)]),
    ("d2001", [("Q", 0), ("R", 2001)]),
    ("orphan", [("R", 0)]),
    ("dupreq", [("Q", 0), ("Q", 100)]),
    ("retry", [("Q", 0), ("Q", 1000), ("R", 1010)]),
    ("chain", [("Q", 0), ("Q", 200), ("R", 400)]),
    ("inverted", [("R", 0), ("Q", 10)]),
    (None, [("Q", 0)]),
]

# Expected results per key: session counts, request times replayed (pairs),
# replayed once, and unanswered within 250 ms.
EXPECTED = {
    "happy": ([2], [], [], []),
    "failed": ([1], [0], [0], [0]),
    "slow": ([1, 1], [0, 0], [0], [0]),
    "d0": ([2], [], [], []),
    "d249": ([2], [], [], []),
    "d250": ([2], [], [], []),
    "d251": ([1, 1], [0, 0], [0], [0]),
    "d2000": ([1, 1], [0, 0], [0], [0]),
    "d2001": ([1, 1], [0], [0], [0]),
    "orphan": ([1], [], [], []),
    "dupreq": ([2], [], [], [0, 100]),
    "retry": ([1, 2], [0, 1000], [0, 1000], [0]),
    "chain": ([3], [], [], [0]),
    "inverted": ([2], [], [], [10]),
}
