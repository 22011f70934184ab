"""Streaming jobs over the log.

Every job takes a streaming DataFrame of log records and an event-time
watermark delay. The delay must exceed the worst arrival disorder of the log:
a record later than that is dropped (and counted as such), and a dropped
response makes a healthy call look unanswered. Results equal the batch jobs
once the watermark has passed all records.

State is kept in the query's checkpoint and dropped as soon as the watermark
passes it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replaywatch.schema import LOG_COLUMNS, REQUEST, RESPONSE
from replaywatch.streaming.sources import event_time

POSITION = ["topic", "partition", "offset"]


def keyed_events(log: DataFrame, delay: str, keep_null_keys: bool = False) -> DataFrame:
    """Log records with ``et`` (millisecond event time) under a watermark,
    redelivered positions removed. The de-duplication key includes ``et``,
    so its state is dropped once the watermark passes the record."""
    s = log if keep_null_keys else log.where(F.col("key").isNotNull())
    s = s.withColumn("et", event_time()).withWatermark("et", delay)
    return s.dropDuplicates([*POSITION, "et"])


# Divides a minute, so that a span's requests share one.
SPAN_MS = 20_000


def _spans(log: DataFrame, delay: str, before_ms: int, after_ms: int, span_ms: int) -> DataFrame:
    """Keyed records under a watermark with ``t`` and each ``span`` of time whose requests they can matter to.

    A span is a window that reaches ``before_ms`` and ``after_ms`` beyond its own time;
    ``own`` tells whether the record lies in that. A busy key's records are spread over as
    many pieces of state as it has spans.
    """
    events = log.where(F.col("key").isNotNull()).withColumn("et", event_time()).withWatermark("et", delay)
    spans = events.withColumn("span", F.window("et", f"{before_ms + span_ms + after_ms} milliseconds",
                                               f"{span_ms} milliseconds", f"{-before_ms % span_ms} milliseconds"))
    into = F.col("t") - F.unix_millis("span.start") - before_ms
    return spans.withColumn("t", F.unix_millis("et")).withColumn("own", F.floor(into / span_ms) == 0)


def _own_requests(columns: list[str]) -> Column:
    """The span's own requests, with ``at``, their time and position."""
    return F.collect_list(F.when(F.col("own") & (F.col("action") == REQUEST),
                                 F.struct(F.struct("t", *POSITION).alias("at"), *columns)))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _once(requests: Column) -> Column:
    """Requests without redelivered copies."""
    by_place = F.array_sort(requests, lambda a, b: F.when(a["at"] < b["at"], -1).when(a["at"] > b["at"], 1).otherwise(0))
    return _let(by_place, lambda r: F.filter(r, lambda one, i: ~one["at"].eqNullSafe(F.get(r, i - 1)["at"])))


def _markers(records: Column, gap_ms: int) -> Column:
    """Times of the one-record sessions among a key's records (time and position)."""
    def lone(r: Column) -> Column:
        far = lambda a, b: F.coalesce(b["t"] - a["t"] > gap_ms, F.lit(True))
        return F.transform(F.filter(r, lambda one, i: far(F.get(r, i - 1), one) & far(one, F.get(r, i + 1))),
                           lambda one: one["t"])

    distinct = _let(F.array_sort(records), lambda r: F.filter(r, lambda one, i: ~one.eqNullSafe(F.get(r, i - 1))))
    return _let(distinct, lone)


def _replayed(log: DataFrame, delay: str, gap_ms: int, window_ms: int, columns: list[str],
              found: Callable[[Column, Column, Callable[[Column, Column], Column]], Column]) -> DataFrame:
    """``found`` of each key and span: a function of its replayed requests, its markers, and whether two of them are near.

    All records that decide about a span's requests are held in one piece of state until
    the watermark has passed them, so neither sessions nor pairs need state of their own.
    """
    reach = gap_ms + window_ms
    groups = _spans(log, delay, reach, reach, SPAN_MS).groupBy("key", "span").agg(
        F.collect_list(F.struct("t", *POSITION)).alias("records"), _own_requests(columns).alias("requests"))
    near = lambda request, marker: F.abs(request["at"]["t"] - marker) <= window_ms

    def replayed(marks: Column) -> Column:
        some = F.filter("requests", lambda r: F.exists(marks, lambda m: near(r, m)))
        return _let(_once(some), lambda requests: found(requests, marks, near))

    return groups.select("key", "span", _let(_markers(F.col("records"), gap_ms), replayed).alias("found"))


PAYLOAD = [c for c in LOG_COLUMNS if c != "key"]


def replay_stream(log: DataFrame, delay: str, gap_ms: int = 250, window_ms: int = 2000,
                  reversed_join: bool = False) -> DataFrame:
    """Continuous replay detection: requests within ``window_ms`` of a
    one-record session of their key, one row per pair, with the request's
    columns. ``reversed_join`` looks for the requests of each marker instead of
    the markers of each request (second feed)."""
    def pairs(requests: Column, marks: Column, near: Callable[[Column, Column], Column]) -> Column:
        if reversed_join:
            return F.flatten(F.transform(marks, lambda m: F.filter(requests, lambda r: near(r, m))))
        return F.flatten(F.transform(requests, lambda r: F.transform(F.filter(marks, lambda m: near(r, m)), lambda _: r)))

    return _replayed(log, delay, gap_ms, window_ms, PAYLOAD, pairs).select("key", F.inline("found")).select(*LOG_COLUMNS)


def replay_once_stream(log: DataFrame, delay: str, gap_ms: int = 250,
                       window_ms: int = 2000) -> DataFrame:
    """Each request with a marker in the window, once however many it has."""
    found = _replayed(log, delay, gap_ms, window_ms, PAYLOAD, lambda requests, marks, near: requests)
    return found.select("key", F.inline("found")).select(*LOG_COLUMNS)


def session_table_stream(log: DataFrame, delay: str, gap_ms: int = 250) -> DataFrame:
    """Closed sessions per key: start and end (first and last record time)
    and record count, each written once when the watermark passes it."""
    events = keyed_events(log, delay)
    s = events.groupBy("key", F.session_window("et", f"{gap_ms} milliseconds")).agg(
        F.count(F.lit(1)).alias("n"), F.max("et").alias("session_end"))
    return s.select("key", F.col("session_window.start").alias("session_start"), "session_end", "n")


def traffic_stream(log: DataFrame, delay: str) -> DataFrame:
    """Records per one-minute window (UTC) and action, each window written
    once after it closes. Null keys count."""
    events = keyed_events(log, delay, keep_null_keys=True)
    w = events.groupBy(F.window("et", "1 minute"), "action").agg(F.count(F.lit(1)).alias("records"))
    return w.select(F.col("window.start").alias("window_start"), "action", "records")


def replay_rate_stream(log: DataFrame, delay: str, gap_ms: int = 250,
                       window_ms: int = 2000) -> DataFrame:
    """Replay rows and distinct replayed requests per minute of request time.

    Pairs are first counted per key and span, which lies within a minute, then per
    minute; each minute is written once when it closes.
    """
    def count(requests: Column, marks: Column, near: Callable[[Column, Column], Column]) -> Column:
        pairs = F.transform(requests, lambda r: F.size(F.filter(marks, lambda m: near(r, m))).cast("long"))
        return F.struct(F.aggregate(pairs, F.lit(0).cast("long"), lambda a, b: a + b).alias("rows"),
                        F.size(requests).alias("requests"))

    found = _replayed(log, delay, gap_ms, window_ms, [], count).where("found.requests > 0")
    # A span's window ends this much after its own time, and so do the minutes here.
    reach = gap_ms + window_ms
    minute = F.window(F.window_time("span"), "1 minute", "1 minute", f"{reach % 60_000} milliseconds")
    per_minute = found.groupBy(minute).agg(F.sum("found.rows").alias("replay_rows"), F.sum("found.requests").alias("requests"))
    return per_minute.select(F.timestamp_millis(F.unix_millis("window.start") - reach).alias("window_start"),
                             "replay_rows", "requests")


def unanswered_stream(log: DataFrame, delay: str, sla_ms: int = 250) -> DataFrame:
    """Requests with no response of their key in [t, t + sla], each written
    once, after the watermark has passed t + sla.

    Spans are short, as each request of a key is compared with the responses of its span.
    Few records share one, so they are grouped only where their state is: grouping them before
    the shuffle as well would sort whole requests there to little use. Responses leave their payload behind."""
    payload = {c: F.when(F.col("action") == REQUEST, F.col(c)) for c in ("url", "headers", "body", "status")}
    spans = _spans(log.withColumns(payload), delay, 0, sla_ms, max(1000, sla_ms)).where(F.col("own") | (F.col("action") == RESPONSE))
    groups = spans.repartition("key", "span").groupBy("key", "span").agg(
        F.collect_list(F.when(F.col("action") == RESPONSE, F.col("t"))).alias("answers"),
        _own_requests(PAYLOAD).alias("requests"))
    answered = lambda r: F.exists("answers", lambda t: (t >= r["at"]["t"]) & (t <= r["at"]["t"] + sla_ms))
    missed = _once(F.filter("requests", lambda r: ~answered(r)))
    return groups.select("key", F.inline(missed)).select(*LOG_COLUMNS)
