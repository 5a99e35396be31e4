"""Piece encoding against the sentencepiece library."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from logsieve.llm import pieces as module
from logsieve.llm.pieces import Pieces, encode_pieces


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


TEXTS = ["Hello  world, it's 2024!\n\tNew line   wide ", " leading", "", " ", "   ", "\n", "trailing\n\n", "é日本語のテスト😀 ok", "a\r\nb",
         "Donaudampfschifffahrtsgesellschaft " * 3, "\u0000 x", "x" * 3000, "==== ---- ....", "ab" * 700 + " \t " * 40, "naïvé é"]


def test_equals_the_library(model):
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choices(["the", "ing", "on", " ", "  ", "\n", "tion", ".", "é", "Q", "ü", "1", "er"], k=60)) for _ in range(600)]
    library, pieces = SentencePieceProcessor(model_file=model), Pieces(model)
    for _ in range(2):  # new parts, then known ones
        for text, ids in zip(texts, pieces.encode([t.encode() for t in texts]), strict=True):
            assert ids.tolist() == library.encode(text), text
            assert pieces.decode(ids) == text.encode()


def test_table_of_texts(spark, model):
    rows = [(t, i, "x") for i, t in enumerate(TEXTS)] + [(None, 100, "x"), ("no id", None, None)]
    out = encode_pieces(spark.createDataFrame(rows, "text string, doc_id long, lossless string"), model).collect()
    library = SentencePieceProcessor(model_file=model)
    found = {r.doc_id: r for r in out}
    assert len(out) == len(rows) and found[100].piece_ids is None and found[100].lossless is None
    for text, i, _ in rows:
        if text is not None:
            assert np.frombuffer(found[i].piece_ids, "<u4").tolist() == library.encode(text)
            assert found[i].lossless and found[i].n_pieces == len(found[i].piece_ids) // 4


@pytest.mark.parametrize("stretch", [17, 1 << 12])
def test_long_words_are_searched_in_stretches(model, monkeypatch, stretch):
    monkeypatch.setattr(module, "STRETCH_CHARS", stretch)
    rng = random.Random(stretch)
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEF", k=n)) for n in (16, 17, 18, 5000, 20_000)] + TEXTS
    library = SentencePieceProcessor(model_file=model)
    for text, ids in zip(texts, Pieces(model).encode([t.encode() for t in texts]), strict=True):
        assert ids.tolist() == library.encode(text)


def test_forgetting_changes_nothing(model, monkeypatch):
    monkeypatch.setattr(module, "REMEMBERED_IDS", 10)
    pieces = Pieces(model)
    first = [ids.tolist() for ids in pieces.encode([t.encode() for t in TEXTS])]
    assert [pieces.encode([t.encode()])[0].tolist() for t in TEXTS] == first


def test_empty_table(spark, model):
    assert encode_pieces(spark.createDataFrame([], "text string, doc_id long"), model).count() == 0
