"""Jobs over serving processes: their runs, outages and load.

A correlation key names the process that served the call: ``ID_<prefix>_<counter>``,
with a prefix of two ASCII letters. One process can hold a large share of the log, so
what runs along a process's time is computed in time buckets with carried values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replaywatch.functions import from_millis
from replaywatch.operators import records as R
from replaywatch.operators.asof import Lookup, nearest_events
from replaywatch.operators.neighbours import with_near_neighbours
from replaywatch.operators.numbering import running_total
from replaywatch.operators.pairing import with_next_response
from replaywatch.schema import REQUEST
from replaywatch.sources.tables import read_log, read_table

BUCKET_MS = 60_000
HOUR_US = 3_600_000_000
_KEY = r"\AID_([A-Za-z]{2})_([0-9]+)\z"
_MAX_COUNTER = 2_147_483_647


def process_runs(spark: SparkSession, folder: str, retry_ms: int = 2000) -> DataFrame:
    """Each run of a serving process, with its calls and those whose request never reached the log.

    A process counts its calls from 1, so a run starts wherever the counter is 1 again.
    A request that follows another of its key within ``retry_ms`` is a retry and ignored.
    ``lost_calls`` are the counters missing between the lowest and the highest one seen.
    """
    requests = R.records(read_log(spark, folder), ["key"], action=REQUEST, dedupe=False)
    requests = requests.where(F.col("key").rlike(_KEY)).select("key", "t")
    firsts = with_near_neighbours(requests, retry_ms, dedupe=True).where("prev_t is null")
    counter = F.regexp_extract("key", _KEY, 2)
    calls = firsts.where(~counter.startswith("0") & (F.length(counter) <= 10)).select(
        F.regexp_extract("key", _KEY, 1).alias("prefix"), "t", counter.cast("long").alias("counter"))
    calls = calls.where(F.col("counter") <= _MAX_COUNTER)
    starts = Lookup("run", F.when(F.col("counter") == 1, F.col("t")), "prev")
    # One row per counter first, so that counting distinct ones needs no more than a count.
    seen = nearest_events(calls, [starts], key="prefix", bucket_ms=BUCKET_MS).groupBy("prefix", "run", "counter").agg(
        F.min("t").alias("first"), F.max("t").alias("last"))
    return seen.groupBy("prefix", "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.count(F.lit(1)).alias("calls"),
        (F.max("counter") - F.min("counter") + 1).alias("span")).select(
        "prefix", from_millis("first").alias("run_start"), from_millis("last").alias("run_end"),
        F.col("run").isNotNull().alias("start_seen"), "calls", (F.col("span") - F.col("calls")).alias("lost_calls"))


def outage_runs(spark: SparkSession, folder: str, sla_ms: int = 250) -> DataFrame:
    """Stretches of two or more successive requests of a process that all missed the SLA.

    ``recovered_ts`` is the time of the next request, which was answered in time; null if
    the stretch lasts to the end of the log. The position is that of the first request.
    """
    requests = with_next_response(read_log(spark, folder), ["key"]).where(F.col("key").rlike(_KEY))
    answered = F.coalesce(F.col("resp.t") - F.col("t") <= sla_ms, F.lit(False))
    requests = requests.select(F.regexp_extract("key", _KEY, 1).alias("prefix"), "t", *R.POSITION,
                               answered.cast("long").alias("answered"))
    # Requests between two answered ones share the number of answered ones before them.
    numbered = running_total(requests, ["prefix"], ["t", *R.POSITION], F.floor(F.col("t") / BUCKET_MS),
                             F.col("answered"), "n_answered")
    missed = F.col("answered") == 0
    runs = numbered.groupBy("prefix", (F.col("n_answered") - F.col("answered")).alias("stretch")).agg(
        F.min(F.when(missed, F.struct("t", *R.POSITION))).alias("first"), F.max(F.when(missed, F.col("t"))).alias("last"),
        F.count(F.when(missed, 1)).alias("requests"), F.min(F.when(~missed, F.col("t"))).alias("recovered"))
    return runs.where("requests > 1").select(
        "prefix", from_millis("first.t").alias("first_ts"), from_millis("last").alias("last_ts"), "requests",
        from_millis("recovered").alias("recovered_ts"), "first.topic", "first.partition", "first.offset")


def peak_open_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Per process and UTC hour: the calls open in it, the most at one moment, and the earliest such moment.

    A call is open from its start up to, but not including, its end. One that runs into
    the next hour is open there from the hour's first moment.
    """
    calls = read_table(spark, folder, "api_calls").where("latency_ms > 0").select(
        "prefix", F.unix_micros("ts").alias("start"), (F.unix_micros("ts") + F.col("latency_ms") * 1000).alias("end"))
    first, last = F.floor(F.col("start") / HOUR_US), F.floor((F.col("end") - 1) / HOUR_US)
    parts = calls.withColumn("hour", F.explode(F.sequence(first, last))).select(
        "prefix", "hour", F.greatest("start", F.col("hour") * HOUR_US).alias("start"), "end")
    changes = parts.select("prefix", "hour", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("opened"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("at"), F.lit(0).alias("opened"), F.lit(-1).alias("change")))))
    # All changes of one moment count together, so a call that ends as another starts doesn't overlap it.
    moments = changes.groupBy("prefix", "hour", "at").agg(F.sum("opened").alias("opened"), F.sum("change").alias("change"))
    swept = running_total(moments, ["prefix", "hour"], ["at"], F.floor(F.col("at") / (BUCKET_MS * 1000)), F.col("change"), "open")
    return swept.groupBy("prefix", "hour").agg(
        F.sum("opened").alias("calls"), F.max(F.struct("open", (-F.col("at")).alias("at"))).alias("peak")).select(
        "prefix", F.timestamp_micros(F.col("hour") * HOUR_US).alias("hour"), "calls", F.col("peak.open").alias("peak"),
        F.timestamp_micros(-F.col("peak.at")).alias("peak_at"))


def sla_by_load(spark: SparkSession, folder: str, sla_ms: int = 250, horizon_ms: int = 60_000) -> DataFrame:
    """Requests by the number of other calls their process had open: how many, how many late, and their mean latency.

    A call is open from its request up to, but not including, its answer within
    ``horizon_ms``; without an answer it is never open.
    """
    requests = with_next_response(read_log(spark, folder), ["key"]).where(F.col("key").rlike(_KEY))
    wait = F.col("resp.t") - F.col("t")
    requests = requests.select(F.regexp_extract("key", _KEY, 1).alias("prefix"), "t",
                               F.when(wait <= horizon_ms, wait).alias("latency"))
    opens = F.coalesce(F.col("latency") > 0, F.lit(False))
    changes = requests.select("prefix", F.inline(F.array_compact(F.array(
        F.struct(F.col("t").alias("at"), opens.cast("long").alias("change"), opens.alias("opens"),
                 F.lit(1).alias("requests"), "latency"),
        F.when(opens, F.struct((F.col("t") + F.col("latency")).alias("at"), F.lit(-1).cast("long").alias("change"),
                               F.lit(False).alias("opens"), F.lit(0).alias("requests"),
                               F.lit(None).cast("long").alias("latency")))))))

    def tally(own: Column, others: int) -> Column:
        """Requests of one moment that are, or aren't, open themselves; the former don't count themselves."""
        request = own & (F.col("requests") > 0)
        in_time = F.coalesce(F.col("latency") <= sla_ms, F.lit(False))
        return F.struct(F.lit(others).alias("itself"), F.count_if(request).alias("requests"),
                        F.count_if(request & ~in_time).alias("late"), F.count(F.when(request, F.col("latency"))).alias("answered"),
                        F.sum(F.when(request, F.col("latency"))).alias("latency"))

    moments = changes.groupBy("prefix", "at").agg(
        F.sum("change").alias("change"), F.array(tally(F.col("opens"), 1), tally(~F.col("opens"), 0)).alias("tallies"))
    swept = running_total(moments, ["prefix"], ["at"], F.floor(F.col("at") / BUCKET_MS), F.col("change"), "open")
    return swept.select("open", F.inline("tallies")).where("requests > 0").groupBy(
        (F.col("open") - F.col("itself")).alias("load")).agg(
        F.sum("requests").alias("requests"), F.sum("late").alias("late"),
        F.try_divide(F.sum("latency"), F.sum("answered")).alias("mean_latency_ms"))
