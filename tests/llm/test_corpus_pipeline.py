import os
import random

import pytest

import corpus_pipeline
from tests.llm.test_toxicity import corpus


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(6)
    # Made-up documents for the test; those labelled toxic hold stand-ins for insults.
    rows = [(i, text, toxic) for i, text, toxic in corpus(6, 300)]
    clean = [i for i, _, toxic in rows if not toxic]
    item = " ".join(f"item{k}" for k in range(12))
    menu = "home about contact"
    texts = {i: text for i, text, _ in rows}
    for i in clean[:100]:
        texts[i] = f"{menu}\n{texts[i]}"
    texts[clean[120]] += " " + item
    extra = {1000: texts[clean[130]] + " end", 1001: None, 1002: ""}
    texts |= extra
    docs = [(i, text, "en", f"site{i % 2}", len(text or "")) for i, text in texts.items()]
    rng.shuffle(docs)
    folder = str(tmp_path)
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(i, toxic) for i, _, toxic in rows], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    table, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, table, folder)
        assert after.columns == table.columns
        after.write.parquet(f"{folder}/after {name}")
        table = spark.read.parquet(f"{folder}/after {name}")
        kept[name] = {row.doc_id: row.text for row in table.collect()}
    toxic = {i for i, _, label in rows if label}
    assert len(toxic & kept["toxicity"].keys()) < 5 and len(set(clean) - kept["toxicity"].keys()) < 5
    assert kept["line dedup"].keys() == kept["toxicity"].keys()
    assert not any(menu in (text or "") for text in kept["line dedup"].values())
    before, after = kept["line dedup"].keys(), kept["near-duplicate removal"].keys()
    copies = {1000, clean[130]}
    assert len(copies & after) == 1 and before - after <= copies
    assert after - kept["benchmark decontamination"].keys() == {clean[120]}
    packed = corpus_pipeline.STAGES[-1][1](spark, table, folder).collect()
    assert {row.doc_id for row in packed} == kept["benchmark decontamination"].keys()
