import base64
import os

import pytest
import tiktoken
from pyspark.sql import functions as F

from replaywatch.llm.byte_pairs import decode_ids, encode_texts, vocabulary

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Made-up texts for the test: endings after apostrophes, white space of every kind,
# several scripts, marks, and words that are no tokens.
TEXTS = [
    "It's Ann's; they'll say we're done, I'd bet. 'start 'S ''s 'lls x'rex  'm", "  two  spaces\n\n\tand tabs \t\n end  ",
    "naïve Straße 東京タワー 123٤٥ ½ 🙂🙂 é  x  y", "qqqqzzzzxxxx unbelievablyextraordinarynesses aaaaaaaaaaaaaaa",
    "<|endoftext|> a\x00b\x1c c\x85d", " ", "", None, "'", "x", "\n\n\nword", "word\n\n\n", "1'2's", "--- --'ve",
    "long " * 3000 + "\n  tail", "é" * 5000,
]


@pytest.fixture(scope="module")
def ranks():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(ranks):
    with open(ranks, "rb") as file:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


@pytest.mark.parametrize("slice_bytes", [1 << 20, 50])
def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks, reference, slice_bytes):
    rows = [(i, text, "other", [1]) for i, text in enumerate(TEXTS + TEXTS[:2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string, ids array<int>")
    found = decode_ids(encode_texts(docs, ranks, slice_bytes), ranks).collect()
    assert len(found) == len(rows)
    for row in found:
        text = rows[row.doc_id][1] or ""
        assert row.ids == reference.encode_ordinary(text), text[:40]
        assert bytes(row.decoded) == text.encode()


def test_real_texts(spark, sf001, ranks, reference):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    found = encode_texts(docs, ranks).join(docs, "doc_id").where(F.col("text").isNotNull()).collect()
    assert found and all(row.ids == reference.encode_ordinary(row.text) for row in found)


def test_every_token_is_found_by_its_slot(ranks):
    words = vocabulary(ranks)
    assert sorted(words._slots.tolist()) == list(range(len(words.ranks)))


def test_no_documents(spark, ranks):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert decode_ids(encode_texts(none, ranks), ranks).collect() == []
