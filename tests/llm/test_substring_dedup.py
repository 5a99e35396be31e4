"""Passage removal against a direct search for earlier windows."""

import random

import pytest
from pyspark.sql import functions as F

from logsieve.llm import hashing, substring_dedup
from logsieve.llm.substring_dedup import remove_repeated_passages

SCHEMA = "text string, doc_id long, block int, n_words string"


def expected(rows, window):
    """The same rule, by looking up every window of every document in order."""
    docs = sorted(((r[1], (r[0] or "").encode().split()) for r in rows), key=lambda x: (x[0] is None, x[0] or 0))
    seen, out = set(), []
    for doc_id, words in docs:
        gone = set()
        for i in range(len(words) - window + 1):
            run = tuple(words[i:i + window])
            if run in seen:
                gone.update(range(i, i + window))
            seen.add(run)
        out.append((doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(out, key=repr)


def removed(spark, rows, window):
    out = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), window=window)
    return sorted(((r.doc.doc_id, r.n_words, r.n_removed, r.doc.text or "") for r in out.collect()), key=repr)


@pytest.mark.parametrize("blocks", [1, 7])
def test_equals_direct_search(spark, monkeypatch, blocks):
    rng = random.Random(blocks)
    passages = [" ".join(rng.choices("abcdefg", k=30)) for _ in range(4)]
    rows = [(" \t".join(rng.choices([*"hijklé", "m n", *passages], k=rng.randint(0, 25))), i * 3, 1, "x") for i in range(60)]
    rows += [(rows[5][0], 1000, 1, "x"), (rows[5][0], 1001, 2, None), (None, 5000, None, None), ("", 5001, 1, "x"),
             ("a " * 500, 4, 1, "x"), (passages[0], None, 1, "x"), (" \n ", 7, 1, "x")]
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", sum(len((r[0] or "").encode()) for r in rows) // blocks + 1)
    assert removed(spark, rows, 5) == expected(rows, 5)

    words = {r[1]: (r[0] or "").encode().split() for r in rows}
    for row in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), window=5).collect():
        gone = set()
        for start, length, source, there in row.factors:  # each is one earlier piece of its source
            own = row.doc.doc_id
            assert words[own][start:start + length] == words[source][there:there + length] and length >= 5
            assert own is None or source < own or source == own and there < start
            gone.update(range(start, start + length))
        assert len(gone) == row.n_removed


def test_long_words_and_repeated_rows(spark):
    rows = [("w" * 600_000 + " b c d e", 1, 1, "x")] * 2 + [("x y z", 2, 1, "x")]
    assert removed(spark, rows, 5) == expected(rows, 5)


def test_empty_table(spark):
    out = remove_repeated_passages(spark.createDataFrame([], SCHEMA))
    assert out.count() == 0 and out.columns == ["doc", "n_words", "n_removed", "factors"]


def test_factors_name_their_source(spark):
    text = " ".join(map(str, range(40)))
    out = remove_repeated_passages(spark.createDataFrame([(text, 1, 1, "x"), ("new " + text, 2, 1, "x")], SCHEMA))
    row = out.where(F.col("doc.doc_id") == 2).first()
    assert [tuple(f) for f in row.factors] == [(1, 40, 1, 0)] and row.doc.text == "new"


def test_factors_end_where_their_source_does(spark):
    left, right = " ".join(map(str, range(30))), " ".join(map(str, range(30, 60)))
    rows = [(f"{left} between {right}", 1, 1, "x"), (f"{right} {left}", 2, 1, "x")]
    row = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).where(F.col("doc.doc_id") == 2).first()
    assert [tuple(f) for f in row.factors] == [(0, 30, 1, 31), (30, 30, 1, 0)]


def test_word_hashes_do_not_depend_on_position():
    data = (b"ab \xc3\xa9 ab\t" * 50_000) + b"last"
    hashes, starts, ends = hashing.hash_words(data)
    assert [data[s:e] for s, e in zip(starts, ends)] == data.split()
    assert len(set(hashes.tolist())) == 3
