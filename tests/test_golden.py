"""Boundary cases of sessions and replay detection, built by hand."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from replaywatch.operators import pairing as PR
from replaywatch.operators import records as R
from replaywatch.operators import replay as RP
from replaywatch.operators import sessions as S
from tests.helpers import EXPECTED, GOLDEN, T0, make_log


@pytest.fixture(scope="module")
def golden(spark):
    return make_log(spark, GOLDEN)


def _ms(ts):
    return int(round((ts.replace(tzinfo=T0.tzinfo) - T0).total_seconds() * 1000))


def _by_key(rows, value):
    out = defaultdict(list)
    for r in rows:
        out[r.key].append(value(r))
    return {k: sorted(v) for k, v in out.items()}


def test_session_counts(golden):
    got = _by_key(S.session_counts(R.records(golden, ["key"])).collect(), lambda r: r.n)
    assert None not in got
    assert got == {k: sorted(v[0]) for k, v in EXPECTED.items()}


def test_replay_pairs(golden):
    got = _by_key(RP.replay_requests(golden).collect(), lambda r: _ms(r.ts))
    assert got == {k: v[1] for k, v in EXPECTED.items() if v[1]}


def test_replay_reversed_equals(golden):
    got = _by_key(RP.replay_requests_reversed(golden).collect(), lambda r: _ms(r.ts))
    assert got == {k: v[1] for k, v in EXPECTED.items() if v[1]}


def test_replay_once(golden):
    got = _by_key(RP.replay_once(golden).collect(), lambda r: _ms(r.ts))
    assert got == {k: v[2] for k, v in EXPECTED.items() if v[2]}


def test_unanswered(golden):
    got = _by_key(PR.unanswered_requests(golden).collect(), lambda r: _ms(r.ts))
    assert got == {k: v[3] for k, v in EXPECTED.items() if v[3]}


def test_markers_carry_n_one(golden):
    m = S.missing_responses(R.records(golden, ["key"]))
    assert m.where(F.col("n") != 1).count() == 0
    assert m.where(F.col("key") == "slow").count() == 2
