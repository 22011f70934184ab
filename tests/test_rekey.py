"""Call keys, against a plain walk over each key's records."""

import random

import pytest

from replaywatch.operators import brackets
from replaywatch.plans import rekey
from replaywatch.plans.resend import replay_schedule
from tests.helpers import at, make_log


def plain_partners(recs, reach, backwards=False):
    """recs: (t, is_response, offset) of one key; the offset of each response's request."""
    free, found = [], {}
    for t, is_response, offset in sorted(recs, reverse=backwards):
        if not is_response:
            free.append((t, offset))
        elif free and abs(t - free[-1][0]) <= reach:
            found[offset] = free.pop()[1]
    return found


@pytest.mark.parametrize("bucket_ms", [1, 120_000])
def test_call_keys_equal_a_plain_walk(spark, monkeypatch, bucket_ms):
    monkeypatch.setattr(brackets, "BUCKET_MS", bucket_ms)
    rng = random.Random(5)
    spec = [(f"k{k}", [(rng.choice("QR"), rng.choice([rng.randrange(3000), rng.randrange(900_000)]))
                       for _ in range(rng.choice([1, 8, 150]))]) for k in range(25)]
    log = make_log(spark, [*spec, (None, [("Q", 0)])])
    rows = log.collect()
    got = rekey.call_keys(log.union(log.limit(20)).repartition(5)).collect()
    want = {}
    for key, _ in spec:
        recs = [(round((r.ts - rows[0].ts).total_seconds() * 1000), r.action == "RESPONSE", r.offset) for r in rows if r.key == key]
        partner = plain_partners(recs, 60_000)
        taken = {*partner, *partner.values()}
        partner |= plain_partners([r for r in recs if r[2] not in taken], 1000, backwards=True)
        want |= {offset: f"{key}@commit.log-0-{partner.get(offset, offset)}" for _, _, offset in recs}
    assert len(got) == len(want) and {r.offset: r.call_key for r in got} == want


def test_schedule_equals_a_plain_queue(spark):
    rng = random.Random(6)
    times = [rng.choice([rng.randrange(5000), rng.randrange(200_000)]) for _ in range(300)]
    log = make_log(spark, [(f"k{i}", [("Q", t)]) for i, t in enumerate(times)] + [("ok", [("Q", 7), ("R", 200)])])
    free, want = 0, []
    for t, offset in sorted((t, i) for i, t in enumerate(times)):
        send = max(free, t + 250)
        want.append((offset, at(t + 250).timestamp(), at(send).timestamp(), send - t - 250))
        free = send + 250
    got = replay_schedule(log.repartition(4)).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 301))
    assert [(r.offset, r.due_at.timestamp(), r.send_at.timestamp(), r.wait_ms) for r in got] == want
