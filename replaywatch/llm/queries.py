"""Jobs over a folder of tables: each reads ``<folder>/<table>.parquet`` whole.

Where a method learns from part of the corpus, a document's part is fixed by the
checksum of its doc_id, so it never changes between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replaywatch.llm import (
    benchmark_overlap, byte_pairs, near_duplicates, packing, phrases, private_data, quality_rules, repeated_text,
    resampling, site_lines, toxicity,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer that sequences are packed with, from the folder in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _every(n: int) -> Column:
    """Whether a document is in the part that every n-th checksum holds out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % n == 0, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the standard policy's verdict for every document."""
    ledger = quality_rules.quality_ledger(table(spark, folder, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.kept_by(ledger, "base-1")).alias("base_failed"),
        quality_rules.kept_by(ledger, "standard-1").alias("kept"), "n_lines", "failed")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's near-duplicate group, and the one document that each group keeps."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page without the lines that recur across its host."""
    pages = table(spark, folder, "pages")
    host = F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    pages = pages.select("page_id", F.nullif(host, F.lit("")).alias("host"),
                         site_lines.visible_lines(F.col("html")).alias("text"))
    return site_lines.drop_boilerplate(pages, "host", "text")


def benchmark_items_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return benchmark_overlap.find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out from learning."""
    docs = table(spark, folder, "documents")
    model = toxicity.fit(docs, table(spark, folder, "labels").filter(~_every(5)))
    return toxicity.score(docs, model).select(
        "doc_id", _every(5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences, with a checksum of each piece."""
    return packing.pack(table(spark, folder, "documents"), tokenizer_file()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def private_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a checksum of the fixed patterns, and all spans."""
    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = private_data.find_private_data(table(spark, folder, "documents"))
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")), F.sha2(joined("fixed"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and a checksum of what is left."""
    return repeated_text.remove_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE tokens of every document: their number, and checksums of the ids and of what they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = byte_pairs.encode_texts(table(spark, folder, "documents"), ranks)
    return byte_pairs.decode_ids(tokens, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def fixed_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(table(spark, folder, "documents"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts by single words, and the tenth drawn by it."""
    return resampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"), max_words=1)
