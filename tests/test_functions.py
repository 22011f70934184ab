"""Column functions on hand-picked edge cases."""

import datetime as dt

from pyspark.sql import functions as F

from replaywatch.functions import (
    correlation_key, process_prefix, request_path, response_body, utc_date, utc_hour,
    utc_hour_of_day,
)


def test_process_prefix(spark):
    keys = ["ID_ab_1", "ID_a_b_12", "ID__5", "id_ab_1", "ID_ab_x", "ID_ab_", None, "ID_hc_0"]
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    got = [r[0] for r in df.select(process_prefix("key")).collect()]
    assert got == ["ab", "a_b", "", None, None, None, None, "hc"]


def test_request_path(spark):
    urls = ["/api/v1/commit?delay=1&forceFailure=false", "/API/v1/commit/", "/a#frag",
            "http://host:8080/x/y?z=1", "", "?q=1", "http://[bad::host/x?delay=%zz"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = [r[0] for r in df.select(request_path("url")).collect()]
    assert got == ["/api/v1/commit", "/API/v1/commit/", "/a", "/x/y", None, None, None]


def test_key_and_response_body(spark):
    df = spark.createDataFrame([("ab", 7)], "prefix string, seq long")
    row = df.select(correlation_key().alias("k"), response_body(correlation_key()).alias("b")).first()
    assert (row.k, row.b) == ("ID_ab_7", '{"key":"ID_ab_7"}')


def test_utc_calendar_helpers(spark):
    ts = dt.datetime(2024, 3, 4, 23, 59, 59, 999000, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    row = df.select(utc_hour("ts").alias("h"), utc_date("ts").alias("d"),
                    utc_hour_of_day("ts").alias("hod"),
                    F.unix_seconds(utc_hour("ts")).alias("hs")).first()
    assert row.d == dt.date(2024, 3, 4) and row.hod == 23
    assert row.hs == int(dt.datetime(2024, 3, 4, 23, tzinfo=dt.timezone.utc).timestamp())
