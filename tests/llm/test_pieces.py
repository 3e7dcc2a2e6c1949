"""Piece ids and decoded texts against the public library; odd texts are made up."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from ledgerlane.llm import pieces
from ledgerlane.llm.pieces import PieceCodec, PieceTokenizer, load_model

ODD = [
    None, "", " ", "  ", "a", " a", "a ", "  two  spaces \n\n x", "x\n \n  y\t", "it's 12,5 é é", "ab" * 3000, "a" * 3001, "\x00x", "▁x▁",
    "日本語 " * 50, "日本語の文章" * 200, "\U0001f642" * 40, "<s>a</s><0x41>", "ﬁ 　z", "=" * 500 + "-" * 77,
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    return sentencepiece.SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def codec(path):
    pieces._codecs.clear()
    return pieces._codec(type("Shared", (), {"value": load_model(None, path)}), path)


def same(codec: PieceCodec, library, text: str | None) -> None:
    ids = codec.encode(text)
    assert ids.tolist() == library.encode(text or "")
    assert codec.decode(ids) == library.decode(ids.tolist())


def test_odd_texts_equal_the_library(codec, library):
    for text in ODD:
        same(codec, library, text)


def test_runs_of_spaces_equal_the_library(codec, library):
    for n in range(1, 150):
        for text in (" " * n, "a" + " " * n + "b", "a" + " " * n + "\n" + " " * n):
            same(codec, library, text)


def test_random_texts_equal_the_library(codec, library):
    draw = random.Random(5)
    word = [library.id_to_piece(i).replace("▁", " ") for i in range(259, 32000)]
    for _ in range(3000):
        same(codec, library, "".join(draw.choice(word) for _ in range(draw.randint(1, 12))))
        same(codec, library, "".join(draw.choice("aehinorst '.,-AB1é\n ") for _ in range(draw.randint(1, 60))))


def test_texts_encoded_together_equal_the_library(codec, library, monkeypatch):
    monkeypatch.setattr(pieces, "BATCH_PARTS", 500)
    draw = random.Random(7)
    word = [library.id_to_piece(i).replace("▁", " ") for i in range(259, 32000)]
    texts = [*ODD, *("".join(draw.choice(word) for _ in range(draw.randint(1, 400))) for _ in range(300))]
    assert [ids.tolist() for ids in codec.encode_all(texts)] == [library.encode(text or "") for text in texts]


def test_new_short_words_are_merged_side_by_side(codec, monkeypatch):
    monkeypatch.setattr(codec, "cut", lambda text: pytest.fail(f"{text} was cut by itself"))
    syllables = ["ber", "zu", "keit", "tion", "ou", "ß", "é"]
    codec.encode(" ".join(a + b + c + d for a in syllables for b in syllables for c in syllables for d in syllables))


def test_any_ids_decode_as_in_the_library(codec, library):
    draw = random.Random(6)
    for _ in range(2000):
        ids = [draw.choice([draw.randrange(32000), draw.randrange(259), 28705, 259]) for _ in range(draw.randint(0, 12))]
        assert codec.decode(np.array(ids, np.int32)) == library.decode(ids), ids


def test_columns_keep_rows_and_other_columns(spark, path):
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(ODD)] + [(0, None, None)], "id long, text string, ids string")
    tokenizer = PieceTokenizer(spark, path)
    found = tokenizer.encode(rows, "text", "ids", "again")
    assert found.columns == ["id", "text", "ids", "again"]
    assert sorted(r.again for r in found.collect()) == sorted((t or "").replace("▁", " ") for t in [*ODD, None])
    replaced = tokenizer.encode(rows, "text", "ids", "text")
    assert replaced.columns == ["id", "ids", "text"] and replaced.count() == len(ODD) + 1
    assert tokenizer.encode(rows.limit(0), "text", "ids").collect() == []
