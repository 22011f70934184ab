"""Pairing requests with responses: latency, SLA outcomes, orphans, skew, retries.

All lookups are exact as-of lookups (:mod:`replaywatch.operators.asof`) over
the distinct keyed records, so a key with very many records costs no more per
record than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaywatch.functions import from_millis
from replaywatch.operators import records as R
from replaywatch.operators.asof import Lookup, nearest_events
from replaywatch.operators.neighbours import with_near_neighbours
from replaywatch.schema import LOG_COLUMNS, REQUEST, RESPONSE

DEFAULT_SLA_MS = 250
DEFAULT_HORIZON_MS = 60_000


def _is(action: str):
    return F.col("action") == action


def _response_struct():
    return F.when(_is(RESPONSE), F.struct(
        F.col("t").alias("t"), F.col("partition").alias("p"), F.col("offset").alias("o"),
        F.col("status").alias("status")))


def with_next_response(log: DataFrame, request_columns: list[str],
                       wide: bool = False) -> DataFrame:
    """Distinct keyed requests with ``resp``: the earliest response of the key
    at or after the request (ties broken by lowest partition, then offset).

    Requests keep ``request_columns``; responses travel in a narrow form (key,
    time, status, position) and are dropped after the lookup. Redelivered
    responses cannot change the earliest one, so they are not removed. With
    ``wide`` (payload columns kept) request copies stay in: the caller removes them
    once it has picked its rows, so that few wide rows are shuffled by position.
    """
    cols = list(dict.fromkeys(["key", "action", "status", *request_columns]))
    reqs = R.records(log, cols, action=REQUEST, dedupe=False)
    resp = R.records(log, ["key", "action", "status"], action=RESPONSE, dedupe=False)
    resp = resp.select(*[F.col(c) if c in resp.columns
                         else F.lit(None).cast(reqs.schema[c].dataType).alias(c)
                         for c in reqs.columns])
    out = nearest_events(reqs.unionByName(resp), [Lookup("resp", _response_struct(), "next")],
                         dedupe=not wide)
    out = out.where(_is(REQUEST))
    return out.drop(*[c for c in ("action", "status") if c not in request_columns])


def call_latency(log: DataFrame, horizon_ms: int = DEFAULT_HORIZON_MS) -> DataFrame:
    """Each distinct request with the first response of its key at or after it
    within the horizon: response_ts, latency_ms and response_status (null when
    no response qualifies)."""
    r = with_next_response(log, ["key", "ts", "url"])
    ok = F.col("resp").isNotNull() & (F.col("resp.t") - F.col("t") <= F.lit(horizon_ms))
    return r.select(
        "key", "ts", "url", "topic", "partition", "offset",
        F.when(ok, from_millis("resp.t")).alias("response_ts"),
        F.when(ok, F.col("resp.t") - F.col("t")).alias("latency_ms"),
        F.when(ok, F.col("resp.status")).alias("response_status"),
        "t")


def unanswered_requests(log: DataFrame, sla_ms: int = DEFAULT_SLA_MS,
                        columns: list[str] | None = None) -> DataFrame:
    """Requests with no response of the key in [request time, + sla_ms]."""
    cols = columns or LOG_COLUMNS
    r = with_next_response(log, cols, wide=True)
    answered = F.col("resp").isNotNull() & (F.col("resp.t") - F.col("t") <= F.lit(sla_ms))
    return r.where(~answered).dropDuplicates(R.POSITION).select(*cols)


def _with_request_neighbours(log: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct keyed responses with ``req_before`` / ``req_after``: the latest
    request time at or before and the earliest at or after."""
    cols = list(dict.fromkeys(["key", "action", *columns]))
    recs = R.records(log, cols, dedupe=False)
    req_t = F.when(_is(REQUEST), F.col("t"))
    out = nearest_events(recs, [Lookup("req_before", req_t, "prev"),
                                Lookup("req_after", req_t, "next")], dedupe=True)
    return out.where(_is(RESPONSE))


def orphan_responses(log: DataFrame, horizon_ms: int = DEFAULT_HORIZON_MS) -> DataFrame:
    """Responses with no request of the key within the horizon either side."""
    r = _with_request_neighbours(log, ["ts", "url", "status"])
    near_before = F.col("req_before").isNotNull() & (F.col("t") - F.col("req_before") <= horizon_ms)
    near_after = F.col("req_after").isNotNull() & (F.col("req_after") - F.col("t") <= horizon_ms)
    return (r.where(~near_before & ~near_after)
             .select("key", "ts", "url", "status", "topic", "partition", "offset"))


def clock_skew_pairs(log: DataFrame, skew_ms: int = 1000,
                     horizon_ms: int = DEFAULT_HORIZON_MS) -> DataFrame:
    """Responses with no request in [t - horizon, t] but one in (t, t + skew]."""
    r = _with_request_neighbours(log, [])
    none_before = F.col("req_before").isNull() | (F.col("t") - F.col("req_before") > horizon_ms)
    soon_after = (F.col("req_after").isNotNull() & (F.col("req_after") > F.col("t"))
                  & (F.col("req_after") - F.col("t") <= skew_ms))
    return (r.where(none_before & soon_after)
             .select("key", from_millis("t").alias("response_ts"),
                     from_millis("req_after").alias("request_ts"),
                     (F.col("req_after") - F.col("t")).alias("skew_ms"),
                     "topic", "partition", "offset"))


def retried_requests(log: DataFrame, window_ms: int = 2000) -> DataFrame:
    """Requests with another request of the key in [t - window, t]: the latest
    such time (a request at the same time counts, with gap 0)."""
    reqs = R.records(log, ["key", "ts"], action=REQUEST)
    n = with_near_neighbours(reqs, window_ms)
    tie = (F.col("prev_t") == F.col("t")) | (F.col("next_t") == F.col("t"))
    prev = F.when(tie, F.col("t")).otherwise(F.col("prev_t"))
    n = n.withColumn("_prev", prev)
    return (n.where(F.col("_prev").isNotNull() & (F.col("t") - F.col("_prev") <= window_ms))
             .select("key", "ts", "topic", "partition", "offset",
                     from_millis("_prev").alias("previous_ts"),
                     (F.col("t") - F.col("_prev")).alias("gap_ms")))


def outcome(latency: F.Column, sla_ms: int = DEFAULT_SLA_MS) -> F.Column:
    """answered (latency within the SLA), slow, or unanswered (no response)."""
    return (F.when(latency.isNull(), F.lit("unanswered"))
             .when(latency <= sla_ms, F.lit("answered"))
             .otherwise(F.lit("slow")))
