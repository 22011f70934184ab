"""What requests contain: the fields of their bodies, and what unanswered ones have in common."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replaywatch.functions.json_text import json_profile, json_string_fields, kind_names
from replaywatch.operators import records as R
from replaywatch.operators.pairing import with_next_response
from replaywatch.schema import REQUEST
from replaywatch.session import job_folder
from replaywatch.sources.tables import read_log

_PROCESS = r"\AID_([A-Za-z]{2})_[0-9]+\z"


def body_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Per endpoint and path in its JSON bodies: the kinds of values there, requests that have one, and their number.

    Bodies that aren't JSON count under the empty path. Bodies are profiled where they
    are read, so only their paths are shuffled.
    """
    bodies = read_log(spark, folder).where((F.col("action") == REQUEST) & F.col("body").isNotNull())
    profiles = bodies.select("url", *R.POSITION, json_profile("body").alias("profile")).dropDuplicates(R.POSITION)
    found = profiles.select("url", F.inline("profile")).groupBy("url", "path").agg(
        F.bit_or("kinds").alias("kinds"), F.count(F.lit(1)).alias("requests"), F.sum("n").alias("values"))
    return found.select("url", "path", kind_names("kinds").alias("kinds"), "requests", "values")


def request_traits() -> Column:
    """A request's traits as texts: its path, process, headers and the string fields of its body."""
    process = F.regexp_extract("key", _PROCESS, 1)
    lower = lambda name: F.translate(name, ascii_uppercase, ascii_lowercase)
    headers = F.transform(F.filter(F.map_entries("headers"), lambda h: h["value"].isNotNull()),
                          lambda h: F.concat(F.lit("header."), lower(h["key"]), F.lit("="), h["value"]))
    fields = F.transform(json_string_fields("body"), lambda f: F.concat(F.lit("body."), f))
    own = F.array_compact(F.array(F.concat(F.lit("url="), "url"),
                                  F.when(process != "", F.concat(F.lit("process="), process))))
    return F.array_distinct(F.concat(own, F.coalesce(headers, F.array().cast("array<string>")), fields))


def failure_drivers(spark: SparkSession, folder: str, sla_ms: int = 250, least: int = 100) -> DataFrame:
    """How often requests that share a trait, or two, miss the SLA, compared with all requests.

    Traits that fewer than ``least`` requests have can't be in a pair that many share. The
    others are stored, so that Spark knows how few they are when it joins with them: pairs
    are then formed and counted where requests are read, however many share a trait.
    """
    log = read_log(spark, folder).withColumn("traits", request_traits())
    requests = with_next_response(log, ["key", "traits"])
    missed = ~F.coalesce(F.col("resp.t") - F.col("t") <= sla_ms, F.lit(False))
    base = job_folder(spark, "failure_drivers")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(os.path.join(base, name))
        return spark.read.schema(rows.schema).parquet(os.path.join(base, name))

    def shared(rows: DataFrame, *traits: str) -> DataFrame:
        sets = rows.select("missed", F.array(*traits).alias("traits"))
        return sets.groupBy("traits").agg(F.count(F.lit(1)).alias("requests"), F.sum("missed").alias("unanswered")).where(
            F.col("requests") >= least)

    requests = stored(requests.select(missed.cast("long").alias("missed"), "traits"), "requests")
    n, n_missed = requests.agg(F.count(F.lit(1)), F.sum("missed")).first()
    having = requests.select("missed", "traits", F.explode("traits").alias("one"))
    single = stored(shared(having, "one"), "common")
    common = single.select(F.col("traits")[0].alias("one"))
    having = having.join(common, "one", "left_semi")
    both = having.select("missed", "one", F.explode("traits").alias("other")).where("one < other").join(
        common.withColumnRenamed("one", "other"), "other", "left_semi")
    double = shared(both, "one", "other")
    share = F.col("unanswered") / F.col("requests")
    lift = share / F.lit(n_missed / n) if n_missed else F.lit(None).cast("double")
    return single.unionByName(double).withColumn("lift", lift)
