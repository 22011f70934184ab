"""What requests contain, against plain counts over the same rows."""

import datetime as dt
import itertools
import json
import re
from collections import Counter

import pytest

from replaywatch.functions.json_text import profile, string_fields
from replaywatch.plans.contents import body_fields, failure_drivers
from replaywatch.schema import LOG_SCHEMA

T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def as_dict(text):
    return {p["path"]: (p["kinds"], p["n"]) for p in profile(text)}


def test_profile_of_json_texts():
    assert as_dict(' {"a": [1, 2.0, {"b": null}], "a.b": "x", "c": 1, "c": true}\n') == {
        "$": (32, 1), "$.a": (1, 1), "$.a[]": (4 | 8 | 32, 3), "$.a[].b": (16, 1), "$.a.b": (64, 1), "$.c": (2, 1)}
    assert as_dict("9" * 5000) == {"$": (8, 1)} and as_dict("-1E5") == {"$": (4, 1)}
    assert as_dict('{"\\ud800": 1}') == {"$": (32, 1), "$.?": (8, 1)}
    for text in ("", "{", "NaN", "[1,]", "1 2", "'a'", '"\t"', "[" * 200_000, "01", " 1"):
        assert as_dict(text) == {"": (0, 0)}, text[:10]
    assert string_fields('{"a": "1", "b": 2, "c": "x", "c": "é"}') == ["a=1", "c=é"]
    assert string_fields('["a"]') == string_fields("{") == []


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # made-up requests for the test: half the calls with client "slow" get no answer
    rows = []
    for i in range(400):
        client = "slow" if i % 4 == 0 else "fast"
        body = [json.dumps({"client": client, "id": f"n{i}", "n": i}), None, "{oops", "[1.5]"][0 if i % 5 else i % 4]
        headers = {"X-Kind": "a" if i % 2 else "b", "x-none": None}
        key, at = f"ID_{'ab' if i % 3 else 'cd'}_{i}" if i % 50 else "other", T0 + dt.timedelta(minutes=i)
        rows.append((key, at, f"/p{i % 2}", "REQUEST", headers, body, None, "commit.log", 0, 2 * i))
        if i % 8:
            rows.append((key, at + dt.timedelta(milliseconds=250), "/p", "RESPONSE", {}, "{}", 200, "commit.log", 0, 2 * i + 1))
    path = str(tmp_path_factory.mktemp("contents"))
    spark.createDataFrame([*rows, *rows[:9], (None, *rows[1][1:-1], 9999)], LOG_SCHEMA).write.parquet(f"{path}/commit_log.parquet")
    return path, rows


def test_failure_drivers_equal_plain_counts(spark, folder):
    path, rows = folder
    answered = {(r[0], r[1]) for r in rows if r[3] == "RESPONSE"}
    all_of, missed_of, requests = Counter(), Counter(), [r for r in rows if r[3] == "REQUEST"]
    n_missed = 0
    for key, at, url, _, headers, body, *_ in requests:
        traits = {f"url={url}", f"header.x-kind={headers['X-Kind']}"}
        if m := re.fullmatch("ID_(..)_[0-9]+", key):
            traits.add(f"process={m[1]}")
        if body and body.startswith('{"'):
            traits |= {f"body.{k}={v}" for k, v in json.loads(body).items() if isinstance(v, str)}
        missed = (key, at + dt.timedelta(milliseconds=250)) not in answered
        n_missed += missed
        for size in (1, 2):
            for found in itertools.combinations(sorted(traits), size):
                all_of[found] += 1
                missed_of[found] += missed
    want = {t: (n, missed_of[t], pytest.approx(missed_of[t] / n * len(requests) / n_missed)) for t, n in all_of.items() if n >= 100}
    got = failure_drivers(spark, path).collect()
    assert len(got) == len(want) > 10
    assert {tuple(r.traits): (r.requests, r.unanswered, r.lift) for r in got} == want


def test_failure_drivers_form_pairs_without_regrouping_requests(spark, folder):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # more than the common traits take, less than the requests
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    try:
        plan = failure_drivers(spark, folder[0])._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan and "collect_list" not in plan


def test_failure_drivers_without_traits_or_requests(spark, tmp_path):
    # made-up requests without path, headers or body, and a log without any
    bare = [(f"k{i}", T0, None, "REQUEST", None, None, None, "commit.log", 0, i) for i in range(120)]
    for name, rows in ("bare", bare), ("none", []):
        spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(f"{tmp_path}/{name}/commit_log.parquet")
        assert failure_drivers(spark, f"{tmp_path}/{name}").collect() == []


def test_body_fields_count_every_request_once(spark, folder):
    path, rows = folder
    got = {(r.url, r.path): (r.kinds, r.requests, r["values"]) for r in body_fields(spark, path).collect()}
    for url in ("/p0", "/p1"):
        # the request without a key counts here too
        bodies = [r[5] for r in [*rows, rows[1]] if r[3] == "REQUEST" and r[2] == url and r[5] is not None]
        objects = sum(b.startswith('{"') for b in bodies)
        assert got[url, "$.n"] == (["integer"], objects, objects)
        assert got[url, "$"][1] + got.get((url, ""), (0, 0))[1] == len(bodies)
    assert got["/p0", ""] == ([], 20, 0) and got["/p1", "$[]"] == (["decimal"], 20, 20)
