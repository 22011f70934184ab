"""Classification of undecodable raw records; each lies between valid ones."""

import datetime as dt

from replaywatch.schema import RAW_SCHEMA
from replaywatch.sources import decode as D

TS = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
GOOD = b'{"url":"/a","action":"REQUEST","headers":{},"body":"x"}'

# Made-up payloads for the test, one per kind of defect, with their class.
CASES = [
    (GOOD, "valid"),
    (None, "null_value"),
    (b'{"url":"/a","action":"REQ', "not_json"),
    (b"\x00\x00\x00\x00\x01\x02\x03", "not_json"),
    (b"\xff\xfe", "not_json"),
    (b"[1, 2]", "not_json"),
    (b'{"url":"/a","action":"REQUEST","headers":{}} trailing', "not_json"),
    (b'{"url":"/a","action":"REQUEST","headers":{}}] trailing', "not_json"),
    (b'{"url":"/a","action":"REQUEST","headers":{}}],[1', "not_json"),
    (b'{"url":"/a","action":"REQUEST","headers":{}}, null', "not_json"),
    (b"{}", "missing_field"),
    (b'{"action":"REQUEST","headers":{}}', "missing_field"),
    (b'{"url":"/a","action":"REQUEST"}', "missing_field"),
    (b'{"url":null,"action":"REQUEST","headers":{}}', "missing_field"),
    (b'{"url":"/a","action":"request","headers":{}}', "bad_action"),
    (b'{"url":"/a","action":7,"headers":{}}', "bad_action"),
    (b'{"url":"/a","action":"REQUEST","headers":{},"status":"200"}', "bad_type"),
    (b'{"url":"/a","action":"REQUEST","headers":{},"status":200.5}', "bad_type"),
    (b'{"url":"/a","action":"REQUEST","headers":{"h":1}}', "bad_type"),
    (b'{"url":"/a","action":"REQUEST","headers":[]}', "bad_type"),
    (b'{"url":5,"action":"REQUEST","headers":{}}', "bad_type"),
    (b'{"url":"/a","action":"REQUEST","headers":{},"body":{"x":1}}', "bad_type"),
    (b'{"url":"/a","action":"RESPONSE","headers":{},"body":null,"status":null,"extra":1}', "valid"),
    (GOOD, "valid"),
]


def test_defect_classes(spark):
    rows = [(b"k", v, "commit.log", 0, i, TS, 0) for i, (v, _) in enumerate(CASES)]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    got = {r.offset: r.defect for r in D.with_defect(raw).select("offset", "defect").collect()}
    assert got == {i: c for i, (_, c) in enumerate(CASES)}


def test_valid_neighbours_survive(spark):
    rows = [(b"k", v, "commit.log", 0, i, TS, 0) for i, (v, _) in enumerate(CASES)]
    good, bad = D.decode(spark.createDataFrame(rows, RAW_SCHEMA))
    assert sorted(r.offset for r in good.collect()) == [i for i, (_, c) in enumerate(CASES) if c == "valid"]
    assert all(r.error for r in bad.collect())
    first = good.where("offset = 0").first()
    assert (first.key, first.url, first.action, first.headers, first.body, first.status) == \
        ("k", "/a", "REQUEST", {}, "x", None)


def test_rejected_positions_match_sql(spark, sf001):
    from replaywatch import plans
    from replaywatch.plans import ingest
    from tests.compare import assert_same

    bad = ingest.log_skip_corrupt(spark, sf001).select("topic", "partition", "offset")
    assert_same(bad, sf001, plans.sql_statement("corrupt_positions"))
