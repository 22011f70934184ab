"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns those it keeps,
with the columns of the documents table; the last returns sequence pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaywatch.llm import benchmark_overlap, near_duplicates, packing, site_lines, toxicity
from replaywatch.llm.queries import table, tokenizer_file
from replaywatch.llm.storage import store


def without_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that a classifier fitted on the labelled ones finds toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, table(spark, folder, "labels")))


def without_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops lines that recur across the documents of one source."""
    return site_lines.drop_boilerplate(docs, "source", "text").withColumn("n_chars", F.length("text").cast("long"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return benchmark_overlap.drop_contaminated(docs, table(spark, folder, "benchmark"))


def as_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the tokens of all documents into training sequences."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line dedup", without_boilerplate_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_items),
    ("packing", as_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Packed sequences of the documents table in ``folder``; every stage's result is stored."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
