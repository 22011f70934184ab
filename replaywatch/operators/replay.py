"""Replay detection: requests lying near a one-record session of their key.

A call that succeeds logs a request and, shortly after, a response; both fall
into one session. A session of a single record (a marker) means one of the two
is alone. Every request within ``window_ms`` of a marker of its key is a
replay candidate: one output row per (request, marker) pair, so a slow call
(request and late response each alone) is replayed twice and a lone request
matches its own marker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaywatch.functions import from_millis
from replaywatch.operators import records as R
from replaywatch.operators.bandjoin import band_join
from replaywatch.operators.sessions import DEFAULT_GAP_MS, lone_records
from replaywatch.schema import LOG_COLUMNS, REQUEST

DEFAULT_WINDOW_MS = 2000


def markers(log: DataFrame, gap_ms: int = DEFAULT_GAP_MS, detail: bool = False) -> DataFrame:
    """Markers as join input: key and ``mt`` (marker time in ms); with
    ``detail`` also the lone record's action and position."""
    cols = ["key", "action"] if detail else ["key"]
    lone = lone_records(R.records(log, cols, dedupe=False), gap_ms, dedupe=True)
    if detail:
        return lone.select("key", F.col("t").alias("mt"), F.col("action").alias("marker_action"),
                           F.col("partition").alias("marker_partition"),
                           F.col("offset").alias("marker_offset"),
                           F.col("topic").alias("marker_topic"))
    return lone.select("key", F.col("t").alias("mt"))


def replay_pairs(requests: DataFrame, marks: DataFrame,
                 window_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    """Requests joined to markers of their key at most ``window_ms`` apart
    (both ends inclusive), requests on the left. Markers (narrow) are copied
    to the neighbouring time buckets; requests stay in place."""
    return band_join(requests, marks, -window_ms, window_ms, right_t="mt")


def _request_rows(log: DataFrame) -> DataFrame:
    """Keyed requests with all log columns and ``t``, redelivered copies kept.

    The replay joins take requests as they are and remove copies from their
    (much smaller) output instead, so the wide request rows are neither
    sorted nor shuffled just to drop copies.
    """
    return R.records(log, LOG_COLUMNS, action=REQUEST, dedupe=False)


def replay_requests(log: DataFrame, gap_ms: int = DEFAULT_GAP_MS,
                    window_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    """Replay rows carrying the request's log columns, repeats kept.

    A request matching two markers gives two rows; copies of one delivered
    request give one, since a (request position, marker time) pair is unique.
    """
    pairs = replay_pairs(_request_rows(log), markers(log, gap_ms), window_ms)
    return pairs.dropDuplicates([*R.POSITION, "mt"]).select(*LOG_COLUMNS)


def replay_requests_reversed(log: DataFrame, gap_ms: int = DEFAULT_GAP_MS,
                             window_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    """The same pairs with markers on the left and requests on the right.

    Markers are copied to the time buckets they can reach and requests are
    bucketed by their time; the multiset of rows equals
    :func:`replay_requests`.
    """
    reqs = _request_rows(log).withColumnRenamed("t", "rt")
    marks = markers(log, gap_ms).withColumnRenamed("mt", "t")
    pairs = band_join(marks, reqs, -window_ms, window_ms, right_t="rt", copy_side="left")
    return pairs.dropDuplicates([*R.POSITION, "t"]).select(*LOG_COLUMNS)


def replay_once(log: DataFrame, gap_ms: int = DEFAULT_GAP_MS,
                window_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    """Each request with at least one marker in the window, listed once.

    A left-semi band join keeps a request once however many markers it
    matches; copies of a delivered request are removed from that output.
    """
    kept = band_join(_request_rows(log), markers(log, gap_ms), -window_ms, window_ms,
                     how="left_semi", right_t="mt")
    return kept.dropDuplicates(R.POSITION).select(*LOG_COLUMNS)


def replay_with_markers(log: DataFrame, gap_ms: int = DEFAULT_GAP_MS,
                        window_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    """Each replay pair with the marker that caused it: its time, the action of
    its lone record, that record's position, and whether it is the request."""
    reqs = R.requests_by_bucket(log, ["key", "ts"], 2 * window_ms)
    marks = markers(log, gap_ms, detail=True)
    pairs = replay_pairs(reqs, marks, window_ms)
    self_match = ((F.col("marker_topic") == F.col("topic"))
                  & (F.col("marker_partition") == F.col("partition"))
                  & (F.col("marker_offset") == F.col("offset")))
    return pairs.select("key", "ts", "topic", "partition", "offset",
                        from_millis("mt").alias("marker_ts"), "marker_action",
                        "marker_partition", "marker_offset", self_match.alias("self"))


def request_marker_pairs(log: DataFrame, gap_ms: int = DEFAULT_GAP_MS,
                         window_ms: int = DEFAULT_WINDOW_MS,
                         request_columns: list[str] | None = None) -> DataFrame:
    """Replay pairs over narrow request columns (default key, url, t and
    position), for reports that only count them."""
    cols = request_columns or ["key", "url"]
    reqs = R.requests_by_bucket(log, cols, 2 * window_ms)
    return replay_pairs(reqs, markers(log, gap_ms), window_ms)
