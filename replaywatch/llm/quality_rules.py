"""Quality rules as a ledger: every rule judged once, policies applied later.

The ledger holds each document's measurements and one integer whose bits say
which rules it fails. A policy is a named, versioned set of rules, so keeping or
dropping a document under it is one bitwise test, and the effect of leaving a
rule out needs only the counts of each bit pattern. Texts are read once, however
many policies are compared.

Everything here is DataFrame expressions; nothing is shuffled to fill the ledger.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \\t-\\r"
SYMBOLS = "[#*$%&|<>]"

# Rules in bit order: name and the condition under which a document fails. New
# rules go to the end, so that stored ledgers keep their meaning.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}
POLICIES = {
    "base-1": ("few_words", "repeated_words"),
    "standard-1": ("few_words", "repeated_words", "symbols", "duplicate_lines", "word_length"),
}


def policy_mask(version: str) -> int:
    """The bits of the rules that a policy version applies."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[version])


def _bind(value: Column, body) -> Column:
    """``body`` of a value that is computed once, although used several times."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _with_windows(hashed: DataFrame) -> DataFrame:
    """Turns ``windows`` from hashes of single words into those of eight, by doubling: 1, 2, 4, 8."""
    for step in (1, 2, 4):
        hashed = hashed.withColumn("windows", F.transform("windows", lambda h, i: F.xxhash64(
            h, F.get("windows", i + step))))
    return hashed.withColumn("windows", F.slice("windows", 1, F.greatest(F.size("windows") - 7, F.lit(0))))


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur twice or more.

    A window's hash and its position share one long, so equal windows meet in a
    plain sort. The position takes only the bits that the text's length needs.
    """
    bits = F.length(F.bin(F.size(windows)))
    hash_of = functools.partial(F.call_function, "shiftright")

    def covered(bits: Column) -> Column:
        keys = F.sort_array(F.transform(windows, lambda h, i: F.call_function(
            "shiftleft", hash_of(h, bits), bits).bitwiseOR(i.cast("long"))))
        again = _bind(keys, lambda all_: F.filter(all_, lambda key, k: _bind(hash_of(key, bits), lambda h: (
            h.eqNullSafe(hash_of(F.get(all_, k - 1), bits)) | h.eqNullSafe(hash_of(F.get(all_, k + 1), bits))))))
        position = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        starts = _bind(position, lambda low: F.sort_array(F.transform(again, lambda key: key.bitwiseAND(low))))
        return F.aggregate(
            starts, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-8).cast("long").alias("last")),
            lambda state, i: F.struct((state["n"] + F.least(F.lit(8).cast("long"), i - state["last"])).alias("n"),
                                      i.alias("last")),
            lambda state: state["n"])

    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
        _bind(bits, covered))


def quality_ledger(docs: DataFrame) -> DataFrame:
    """Measurements and failed rules of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. One row per
    input row: ``doc_id``; ``n_words``; ``word_chars``, the characters in words;
    ``n_symbols``, characters of ``#*$%&|<>``; ``n_lines``, lines with a word;
    ``n_dup_lines``, those equal to an earlier line; ``n_repeat_words``, words in
    eight-word windows found twice or more; ``failed``, a bit per entry of
    ``RULES``. Null and blank texts have no words and fail ``few_words``.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.array_remove(F.split("text", f"[{SPACE}]+"), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE}]")).alias("lines"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"))
    counted = split.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("windows"))
    measured = _with_windows(counted).withColumn("n_repeat_words", _repeated_words(F.col("windows"))).drop("windows")
    failed = sum((F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES.values())),
                 F.lit(0))
    return measured.withColumn("failed", failed.cast("long"))


def kept_by(ledger: DataFrame, version: str) -> Column:
    """Whether a document passes every rule of a policy version."""
    return ledger["failed"].bitwiseAND(F.lit(policy_mask(version))) == 0


def ablations(ledger: DataFrame, version: str) -> DataFrame:
    """What each rule of a policy does: ``rule``, ``n_failed`` documents, and
    ``n_only``, those that would be kept without it.

    The ledger shrinks to one row per bit pattern first, so any number of policies
    can be compared at the cost of one count.
    """
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy_mask(version))).alias("failed")).agg(
        F.count("*").alias("n"))
    rules = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).alias("bit"))
                                for rule in POLICIES[version])))
    each = patterns.select("failed", "n", rules.alias("r")).select("failed", "n", "r.rule", "r.bit")
    fails = F.col("failed").bitwiseAND(F.col("bit")) != 0
    return each.groupBy("rule").agg(
        F.sum(F.when(fails, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only"))
