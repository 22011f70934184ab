"""Approximate and searching jobs against exact brute-force answers in pandas."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from replaywatch.operators import pairing as PR
from replaywatch.operators import positions as PO
from replaywatch.operators import records as R
from replaywatch.operators import sessions as S
from replaywatch.plans import audit, ingest, latency, tuning
from replaywatch.sources.tables import read_log
from tests.helpers import make_log


def _rank_ok(values, v, q, tol):
    values = np.asarray(values)
    assert v in set(values.tolist())
    n = len(values)
    assert (values < v).sum() / n <= q + tol
    assert (values <= v).sum() / n >= q - tol


def test_latency_quantiles(spark, sf01):
    lat = PR.call_latency(read_log(spark, sf01)).where(F.col("latency_ms").isNotNull()) \
        .select("url", "latency_ms").toPandas()
    got = latency.latency_quantiles(spark, sf01).toPandas().set_index("url")
    assert set(got.index) == set(lat["url"])
    for url, grp in lat.groupby("url"):
        row = got.loc[url]
        assert row["calls"] == len(grp)
        for q, col in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            _rank_ok(grp["latency_ms"], row[col], q, 0.01)


def test_session_duration_quantiles(spark, sf01):
    s = S.session_counts(R.records(read_log(spark, sf01), ["key"])).where("n >= 2")
    d = s.select((F.unix_millis("session_end") - F.unix_millis("session_start")).alias("d")).toPandas()["d"]
    row = tuning.session_duration_quantiles(spark, sf01).first()
    assert row.sessions == len(d) and row.max_ms == d.max()
    for q, v in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
        _rank_ok(d, v, q, 0.01)


def test_watermark_sizing(spark, sf01):
    recs = R.records(read_log(spark, sf01), ["key", "ts"], keep_null_keys=True)
    late = PO.with_lateness(recs).where("lateness_ms > 0").toPandas()["lateness_ms"]
    row = audit.watermark_sizing(spark, sf01).first()
    assert row.late_records == len(late) and row.max_ms == late.max()
    _rank_ok(late, row.p99, 0.99, 0.0005)
    _rank_ok(late, row.p999, 0.999, 0.0005)


def test_distinct_keys_per_hour(spark, sf01):
    exact = (read_log(spark, sf01).where("key IS NOT NULL")
             .groupBy(F.date_trunc("hour", "ts").alias("hour")).agg(F.count_distinct("key").alias("k")))
    got = audit.distinct_keys_per_hour(spark, sf01).join(exact, "hour").toPandas()
    assert len(got) == exact.count()
    assert (abs(got["keys"] - got["k"]) <= 0.05 * got["k"]).all()


def test_sla_gap_search_brute_force(spark, sf001):
    log = read_log(spark, sf001)
    answered = PR.call_latency(log).where(F.col("latency_ms").isNotNull()).toPandas()
    recs = R.records(log, ["key"]).select("key", "t", "topic", "partition", "offset").toPandas()
    times = recs.groupby("key")["t"].apply(sorted).to_dict()

    def nearest(key, t):
        ts = times[key]
        i = ts.index(t)
        cands = [t - ts[i - 1]] if i > 0 else []
        cands += [ts[i + 1] - t] if i + 1 < len(ts) else []
        return min(cands) if cands else None

    d = [nearest(k, t) for k, t in zip(answered["key"], answered["t"])]
    n = len(d)
    want = None
    for g in range(1, 60001):
        if sum(1 for x in d if x is not None and x <= g) >= 0.99 * n:
            want = g
            break
    row = tuning.sla_gap_search(spark, sf001).first()
    assert row.answered == n
    assert row.gap_ms == want
    if want is not None:
        assert row.coverage == pytest.approx(sum(1 for x in d if x is not None and x <= want) / n)


def test_reject_summary_shares(spark, sf001):
    rows = ingest.reject_summary(spark, sf001).collect()
    assert abs(sum(r.share for r in rows) - 1.0) < 1e-9
    assert {r.defect for r in rows} <= {"valid", "null_value", "not_json", "missing_field",
                                        "bad_action", "bad_type"}


def test_latency_baseline_flags_only_slow_calls(spark, sf001):
    rows = tuning.latency_baseline(spark, sf001).where("flagged").collect()
    assert all(r.latency_ms > 2 * r.p95_ms and r.slot_calls >= 20 for r in rows)


def test_latency_baseline_sends_slots_to_calls(spark, tmp_path):
    log = make_log(spark, [(f"k{i}", [("Q", i * 1000), ("R", i * 1000 + 300)]) for i in range(50)])
    log.write.parquet(str(tmp_path / "commit_log.parquet"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "3k")
    try:
        plan = tuning.latency_baseline(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin [url" in plan
