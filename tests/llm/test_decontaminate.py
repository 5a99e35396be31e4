"""Benchmark search against a direct comparison of word windows."""

import random
import re

from logsieve.llm import decontaminate
from logsieve.llm.decontaminate import drop_benchmark_documents, find_benchmark_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items, window):
    out = []
    for text, doc_id in docs:
        own, hit, names = words(text), set(), set()
        for item_id, item in items:
            w = words(item)
            size = min(window, len(w))
            runs = {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if w else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in runs:
                    hit.update(range(i, i + size))
                    names.add(item_id)
        out.append((doc_id, len(own), len(hit), sorted(names - {None})))
    return sorted(out, key=repr)


def test_equals_direct_comparison(spark, monkeypatch):
    rng = random.Random(3)
    text = lambda n: "".join(w + rng.choice([" ", ", ", "-\n", "%"]) for w in rng.choices(["A", "b", "É", "d1", "ü", "DZ"], k=n))
    items = [(i, text(rng.randint(0, 12))) for i in range(12)] + [(50, None), (None, "q w e r t"), (51, "...")]
    docs = [(text(rng.randint(0, 60)), i) for i in range(40)] + [("x Q W e R,t", 100), (None, 101), ("", None), ("b " * 3000, 102)]
    docs += [docs[0]]
    for pack in (1 << 20, 40):
        monkeypatch.setattr(decontaminate, "PACK_BYTES", pack)
        found = find_benchmark_text(spark.createDataFrame(docs, "text string, doc_id long"),
                                    spark.createDataFrame(items, "item_id long, text string"), window=4).collect()
        assert sorted(((r.doc.doc_id, r.n_words, r.n_hit, r["items"]) for r in found), key=repr) == expected(docs, items, 4)
        spans = next(r for r in found if r.doc.doc_id == 100)
        assert [r.doc.text[s.start:s.end] for r in [spans] for s in r.spans] == ["Q W e R,t"]


def test_short_items_drop_no_documents(spark):
    items = spark.createDataFrame([(1, "Paris"), (2, "a b c d e f g h i"), (3, "k l m n o p q r s t u")], "item_id long, text string")
    docs = spark.createDataFrame([("We saw Paris.", 1), ("a b c d e f g h i", 2), ("x L m n o p q r s t u", 3), ("l m n o p q r s t", 4)], "text string, doc_id long")
    assert sorted(r.doc_id for r in drop_benchmark_documents(docs, items).collect()) == [1, 2, 4]
    assert [r.doc.doc_id for r in find_benchmark_text(docs, items).where("n_hit > 0").orderBy("doc.doc_id").collect()] == [1, 2, 3]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "text string, doc_id long")
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_text(none, items).count() == 0
    docs = spark.createDataFrame([("a b", 1)], none.schema)
    assert [(r.n_words, r.n_hit) for r in find_benchmark_text(docs, items).collect()] == [(2, 0)]
