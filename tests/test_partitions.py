"""Sorted rows stay spread over all shuffle partitions, or over more where the log is large."""

import os

import pytest

from replaywatch.operators import _plan
from replaywatch.plans import latency, replay
from replaywatch.sources.files import total_size
from tests.helpers import make_log


@pytest.mark.parametrize("job", [
    latency.orphan_responses,
    latency.clock_skew_pairs,
    latency.call_latency,
    replay.replay_with_markers,
])
def test_partitions_are_not_merged(spark, tmp_path, job):
    log = make_log(spark, [(f"k{i}", [("Q", i * 1000), ("R", i * 1000 + 300)]) for i in range(50)])
    log.write.parquet(os.path.join(tmp_path, "commit_log.parquet"))
    assert job(spark, str(tmp_path)).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize("job", [latency.clock_skew_pairs, latency.call_latency, latency.call_outcomes])
def test_partitions_grow_with_the_log(spark, tmp_path, monkeypatch, job):
    log = make_log(spark, [(f"k{i}", [("Q", i * 1000), ("R", i * 1000 + 300)]) for i in range(50)])
    path = tmp_path / "a b%20" / "commit_log.parquet"
    log.repartition(3).write.parquet(str(path))
    size = sum(os.path.getsize(f) for f in path.glob("*.parquet"))
    uris = spark.read.parquet(str(path)).inputFiles()
    assert total_size(spark, uris) == size and total_size(spark, uris, 1) > 0 and total_size(spark, []) == 0
    wanted = int(spark.conf.get("spark.sql.shuffle.partitions")) + 3
    monkeypatch.setattr(_plan, "PARTITION_BYTES", -(-size // wanted))
    assert job(spark, str(path.parent)).rdd.getNumPartitions() == -(-size // _plan.PARTITION_BYTES)
