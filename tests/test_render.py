"""Audit and alert lines against a plain Python rendering of the same records."""

import json

from replaywatch.operators import records as R
from replaywatch.plans.alerts import alert_lines
from replaywatch.plans.ingest import audit_feed
from replaywatch.sources.tables import read_log


def _value(r):
    def s(x):
        return "null" if x is None else json.dumps(x, ensure_ascii=False)
    headers = "{" + ", ".join(f"{s(k)}: {s(v)}" for k, v in sorted((r.headers or {}).items())) + "}"
    status = "null" if r.status is None else str(r.status)
    return (f'{{"url": {s(r.url)}, "action": {s(r.action)}, "headers": {headers}, '
            f'"body": {s(r.body)}, "status": {status}}}')


def test_audit_lines_match_python_rendering(spark, sf001):
    log = R.distinct_positions(read_log(spark, sf001))
    got = {(r.topic, r.partition, r.offset): r.line for r in audit_feed(log).collect()}
    want = {}
    for r in log.collect():
        key = "null" if r.key is None else r.key
        want[(r.topic, r.partition, r.offset)] = (
            f"topic={r.topic}, offset={r.offset}, key={key}, value={_value(r)}")
    assert got == want


def test_alert_line_prefix(spark, sf001):
    log = R.distinct_positions(read_log(spark, sf001)).limit(5)
    one = [r.line for r in alert_lines(log, 1).collect()]
    two = [r.line for r in alert_lines(log, 2).collect()]
    assert all(x.startswith("REPLAY NEEDED : topic=") for x in one)
    assert all(x.startswith("(v2) REPLAY NEEDED : topic=") for x in two)
