"""Framed Avro payloads; needs Spark's Avro support on the classpath."""

import pytest
from pyspark.sql import functions as F

from replaywatch.operators import records as R
from replaywatch.schema import LOG_COLUMNS
from replaywatch.sources import avro
from replaywatch.sources.tables import read_log
from tests.compare import multiset, spark_rows


def test_frame_header_is_parsed(spark):
    # made-up frames for the test: valid header, wrong magic byte, too short
    rows = [(bytes([0, 0, 0, 1, 2]) + b"x",), (bytes([1, 0, 0, 0, 7]) + b"x",), (b"\x00\x00",)]
    df = spark.createDataFrame(rows, "value binary")
    got = [r[0] for r in df.select(avro.framed_schema_id()).collect()]
    assert got == [258, None, None]


def test_round_trip(spark, sf001):
    if not avro_ok(spark):
        pytest.skip("Spark's Avro support is not on the classpath")
    log = R.distinct_positions(read_log(spark, sf001))
    raw = avro.encode_framed(log, 7).withColumn("timestampType", F.lit(0))
    good, bad = avro.decode_framed(raw, 7)
    assert bad.count() == 0
    assert multiset(spark_rows(good.select(*LOG_COLUMNS))) == multiset(spark_rows(log.select(*LOG_COLUMNS)))


def avro_ok(spark):
    return avro.avro_available(spark)
