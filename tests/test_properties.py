"""Random small logs: bucketed sessions and markers against brute force."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from replaywatch.operators import sessions as S
from replaywatch.operators.neighbours import with_neighbours

GAP = 250

records = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(min_value=0, max_value=4000)),
    min_size=1, max_size=40)
widths = st.sampled_from([1, 100, 251, 1000, 3000, 100_000])


def brute_sessions(rows):
    by_key = {}
    for k, t in rows:
        by_key.setdefault(k, []).append(t)
    out = Counter()
    for k, ts in by_key.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last <= GAP:
                last, n = t, n + 1
            else:
                out[(k, start, last, n)] += 1
                start, last, n = t, t, 1
        out[(k, start, last, n)] += 1
    return out


def frame(spark, rows):
    data = [(k, t, "commit.log", 0, i) for i, (k, t) in enumerate(rows)]
    return spark.createDataFrame(data, "key string, t long, topic string, partition int, offset long")


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=records, width=widths)
def test_sessions_match_brute_force(spark, rows, width):
    s = S.session_counts(frame(spark, rows), GAP, bucket_ms=width).select(
        "key", F.unix_millis("session_start"), F.unix_millis("session_end"), "n")
    assert Counter(tuple(r) for r in s.collect()) == brute_sessions(rows)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=records, width=widths)
def test_lone_records_match_brute_force(spark, rows, width):
    lone = sorted((r.key, r.t) for r in S.lone_records(frame(spark, rows), GAP, width).collect())
    want = sorted((k, t) for (k, t) in rows
                  if sum(1 for (k2, t2) in rows if k2 == k and abs(t2 - t) <= GAP) == 1)
    assert lone == want


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=records, width=widths)
def test_neighbours_match_brute_force(spark, rows, width):
    got = sorted((r.key, r.t, r.prev_t, r.next_t) for r in
                 with_neighbours(frame(spark, rows), width, tiebreak=["offset"]).collect())
    want = []
    for k in {k for k, _ in rows}:
        seq = sorted((t, i) for i, (k2, t) in enumerate(rows) if k2 == k)
        for j, (t, _) in enumerate(seq):
            want.append((k, t, seq[j - 1][0] if j else None,
                         seq[j + 1][0] if j + 1 < len(seq) else None))
    assert Counter(got) == Counter(want)
