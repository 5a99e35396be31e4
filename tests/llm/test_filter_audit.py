"""Filter costs against running every order of the filters over the documents."""

import re
from itertools import permutations

import numpy as np

from logsieve.llm.filter_audit import audit_filters, audit_text_filters, subset_survivors

SCHEMA = "doc_id long, text string, lang string, part int, id string"


def failures(rows):
    """The letters of the filters that each row fails."""
    out = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": any((o[1] or "") == text and o[0] is not None and (doc_id is None or o[0] < doc_id) for o in rows)}
        out.append({f for f, failed in fails.items() if failed})
    return out


def expected(rows, labels):
    fails, out = failures(rows), {}
    for part in {r[2] or "" for r in rows}:
        own = [(f, labels.get(r[0], (0, 0))) for f, r in zip(fails, rows) if (r[2] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                total[name] += len(gone)
                out[part, "".join(order), step] = (
                    len(left), len(gone), sum(name in f for f, _ in own) - len(gone), sum(f == {name} for f, _ in own),
                    sum(label[0] == 1 for _, label in gone), sum(label[1] == 1 for _, label in gone))
        for (p, order, step), row in list(out.items()):
            if p == part:
                out[p, order, step] = (*row[:6], total[order[step - 1]])
    return out


def test_equals_running_every_order(spark):
    long = " ".join(f"w{i}" for i in range(210))
    texts = ["", None, "a b", "A B", "a a a a", long, long + " $", long.upper(), "x " * 250, "x\x0b" * 250 + "#", " " + long, " " + long, "\x1c".join("ab")]
    rows = [(i, texts[i * 7 % len(texts)], ["en", "de", None, ""][i % 4], 1, "x") for i in range(80)] + [
        (None, long, "en", 1, "x"), (None, None, None, None, None), (300, "only once", "fr", 1, "x"), (300, "only once", "fr", 1, "x")]
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, 80, 3)}
    found = audit_text_filters(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(
        [(i, *v, "x") for i, v in labels.items()] + [(None, 1, 1, "x")], "doc_id long, quality int, toxic int, text string")).collect()
    assert len(found) == 4 * 120 * 5
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found} == expected(rows, labels)


def test_any_filters_without_rows_and_with_nulls(spark):
    schema = "part string, `f` boolean, g boolean, n boolean"
    assert audit_filters(spark.createDataFrame([], schema), "fg", ["n"]).count() == 0
    out = audit_filters(spark.createDataFrame([(None, True, None, None), (None, True, True, True)], schema), "fg", ["n"]).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in out} == {
        (None, "fg", 1): (0, 2, 0, 1, 1, 3), (None, "fg", 2): (0, 0, 1, 0, 0, 1),
        (None, "gf", 1): (1, 1, 0, 0, 1, 1), (None, "gf", 2): (0, 1, 1, 1, 0, 3)}


def test_walk_equals_sums_over_cells():
    cells = np.random.default_rng(1).integers(0, 50, (32, 3))
    states = subset_survivors(cells, 5)
    for active in range(32):
        assert states[active].tolist() == sum(cells[m] for m in range(32) if not m & active).tolist()
