"""Token ids against a public library, and exact round trips; odd texts are made up."""

import os

import pytest
import tiktoken

from ledgerlane.llm.bpe import PATTERN, Codec, Tokenizer, load_ranks

TEXTS = [None, "", " ", "a", "  two  spaces \n\n x", "x\n \ny", "it's 12,5 é", "ab" * 5000, "a" * 3001, "日本語 " * 50, "\x85  x", "🙂" * 40]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_ids_equal_a_public_library(path):
    ranks = load_ranks(None, path)
    library, codec = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), Codec(ranks)
    for text in TEXTS:
        ids = codec.encode(text)
        assert ids.tolist() == library.encode_ordinary(text or "")
        assert codec.decode(ids) == (text or "").encode()


def test_columns_keep_rows_and_other_columns(spark, path):
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(TEXTS)] + [(0, None, None)], "id long, text string, ids string")
    tokenizer = Tokenizer(spark, path)
    found = tokenizer.encode(rows, "text", "ids", "bytes")
    assert found.columns == ["id", "text", "ids", "bytes"]
    again = found.select("text", "bytes", tokenizer.decode(found["ids"]).alias("again")).collect()
    assert len(again) == len(TEXTS) + 1
    assert all(bytes(r.bytes) == bytes(r.again) == (r.text or "").encode() for r in again)
    assert tokenizer.encode(rows.limit(0), "text", "ids").collect() == []
