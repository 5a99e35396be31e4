"""Spelling suggestions against comparing all pairs."""

import random

from logsieve.operators.spelling import spelling_suggestions


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(2)
    allowed = [("action", v) for v in ("view", "click", "Search", "add_to_cart", "a", "")] + [("source", "web"), ("source", "app"), ("action", "view")]
    # Made-up values: typos, capitals, lookalikes, accents, blanks and very long ones.
    values = {"VIEW", "clik", "véiw", "viеw", "é", "", " ", "x" * 5000, "wbe", "seaRch ", "ap", "ADD TO CART", "\U0001f600ab"}
    values |= {"".join(rng.choices("viewclk_", k=rng.randint(0, 7))) for _ in range(200)}
    rows = [(c, v, len(v)) for v in sorted(values) for c in ("action", "source")]
    expected = sorted((c, v, n, a, edits(lower(v), lower(a))) for c, v, n in rows for d, a in set(allowed)
                      if c == d and abs(len(v) - len(a)) <= 2 and edits(lower(v), lower(a)) <= 2)
    out = spelling_suggestions(spark.createDataFrame(rows, "column_name string, value string, rows int"),
                               spark.createDataFrame(allowed, "column_name string, value string"))
    assert out.columns == ["column_name", "value", "rows", "suggestion", "edits"]
    assert sorted(map(tuple, out.collect())) == expected
