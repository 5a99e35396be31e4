"""Token files: exact round trips, also from checkpoints, and damage that is noticed."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logsieve.llm import token_files
from logsieve.llm.token_files import Encoder, Table, WordEncoder, read_token_files, tokenize, write_token_files


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("n", [0, 1, 1000, 1024, 700_001])
def test_coder_round_trip(n):
    ids = (np.random.default_rng(n).zipf(1.3, n) % 5000).astype(np.uint32)
    table = Table(np.bincount(ids, minlength=1))
    block = table.encode(ids)
    assert (table.decode(block, n) == ids).all()
    assert (table.decode(block, n, n // 2, n // 2 + 5000) == ids[n // 2:n // 2 + 5000]).all()


def test_words_encode_as_whole_texts_do(vocabulary):
    texts = ["It's  the\tO'Neil's, end...\n42nd x.y, ,. ÉTÉ, été., é. don't.", "<|endoftext|>. A<|EndOfText|>B <|END <|endoftext|>c ΣΑΣ, ΣΑΣ   x y.", " ", "",
             "\x1c a\x85b \x0b", "日本語。 テスト, ok", "ǅ. ʰ, á, İI."]
    texts += [f"w{i}x word{chr(97 + i % 26)}{'abc' * (i % 5)}, {i}." for i in range(500)]
    texts = [t.encode() for t in texts]
    whole, by_word = Encoder(vocabulary), WordEncoder(vocabulary)
    by_word.words = token_files.WordTable(bits=4)
    assert by_word(texts[:3]) == whole(texts[:3])
    assert by_word(texts * 2) == whole(texts * 2)


@pytest.mark.parametrize("sent", [0, 1000])
def test_files_round_trip(spark, vocabulary, tmp_path, monkeypatch, sent):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 50)
    monkeypatch.setattr(token_files, "BROADCAST_BLOCKS", sent)
    rows = [(i * 7 % 100, f"document number {i}, " * (i % 9), "x") for i in range(100)] + [(500, None, "x"), (None, "no id", "x"), (3, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    write_token_files(tokenize(docs, vocabulary, end_id=1, by_word=True, id_type="<u2"), str(tmp_path / "t"), id_type="<u2")
    back = read_token_files(spark, str(tmp_path / "t")).orderBy("start").collect()
    assert [r.doc_id for r in back] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    tokenizer, start, texts = Tokenizer.from_file(vocabulary), 0, {}
    for doc_id, text, _ in rows:
        texts.setdefault(doc_id, []).append([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
    for r in back:
        assert r.start == start and np.frombuffer(r.token_ids, "<u4").tolist() in texts[r.doc_id]
        start += r.n_tokens


def test_empty_table(spark, vocabulary, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(tokenize(docs, vocabulary), str(tmp_path / "t"))
    assert read_token_files(spark, str(tmp_path / "t")).count() == 0


def test_damage_is_noticed(spark, vocabulary, tmp_path):
    write_token_files(tokenize(spark.createDataFrame([(1, "some text")], "doc_id long, text string"), vocabulary), str(tmp_path / "t"))
    blocks = spark.read.parquet(str(tmp_path / "t/blocks"))
    blocks.withColumn("ids_crc32", F.col("ids_crc32") + 1).write.parquet(str(tmp_path / "u/blocks"))
    spark.read.parquet(str(tmp_path / "t/frequencies")).write.parquet(str(tmp_path / "u/frequencies"))
    with pytest.raises(Exception, match="damaged"):
        read_token_files(spark, str(tmp_path / "u")).collect()
