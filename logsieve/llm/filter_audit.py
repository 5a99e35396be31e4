"""What each filter of a chain costs, in every order of the filters.

A document's failures form a mask, one bit a filter, and only the number of
documents per part and mask matters. Those few cells are counted in one
grouping, and a walk over all subsets of active filters does the rest. The
walk follows a Gray code, so neighbouring subsets differ in one filter: each
cell keeps a counter of the active filters that it fails, the counter of the
cells that fail the toggled filter goes up or down by one, and cells that
arrive at or leave zero are added to or taken from the running survivors. What
a filter removes at a step of an order is the difference between two subsets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[ \t-\r]+"


def subset_survivors(cells: np.ndarray, filters: int) -> np.ndarray:
    """For every subset of active filters, the sums over the cells that fail none of them.

    cells[m] holds the counts of documents whose failures form the mask m, and
    so does row s of the result for the subset s.
    """
    masks = np.arange(1 << filters)
    failing = np.zeros(len(masks), np.int64)  # active filters that each cell fails
    running = cells.sum(axis=0)
    states = np.empty_like(cells)
    active = 0
    states[active] = running
    for step in range(1, 1 << filters):
        bit = step & -step  # the filter that this step of the Gray code toggles
        active ^= bit
        hit = masks & bit > 0
        if active & bit:
            running = running - cells[hit & (failing == 0)].sum(axis=0)
            failing[hit] += 1
        else:
            failing[hit] -= 1
            running = running + cells[hit & (failing == 0)].sum(axis=0)
        states[active] = running
    return states


def order_steps(cells: np.ndarray, names: Sequence[str]) -> pd.DataFrame:
    """Every step of every order of the filters; the first column of cells counts documents, others are tracked."""
    k = len(names)
    states = subset_survivors(cells, k)
    every = (1 << k) - 1
    masks = np.arange(1 << k)
    fails = [int(cells[masks & 1 << f > 0, 0].sum()) for f in range(k)]
    rows, shapley = [], [0] * k
    for order in permutations(range(k)):
        active = 0
        for step, f in enumerate(order, 1):
            lost = states[active] - states[active | 1 << f]
            active |= 1 << f
            shapley[f] += int(lost[0])
            unique = states[every ^ 1 << f, 0] - states[every, 0]
            rows.append(("".join(names[i] for i in order), step, f, states[active, 0], lost[0], fails[f] - lost[0], unique, *lost[1:]))
    out = pd.DataFrame(rows, columns=["filter_order", "step", "filter", "kept", "removed", "redundant", "unique_fails",
                                      *[f"lost{i}" for i in range(cells.shape[1] - 1)]])
    return out.assign(shapley=out["filter"].map(lambda f: shapley[f])).drop(columns="filter")


def audit_filters(rows: DataFrame, filters: Sequence[str], tracked: Sequence[str] = (), part: str = "part") -> DataFrame:
    """The cost of each step of each order of the filters, per part.

    `filters` and `tracked` name boolean columns of rows: whether a row fails
    a filter, and whether it belongs to a set whose losses are of interest.
    Null is false. Filters have one letter each; `filter_order` joins them.
    The number of orders limits them to about seven.

    Returns part, filter_order, step (from 1), and per step the rows `kept`
    after it, `removed` by it, `redundant` (failing its filter, but removed
    earlier), `unique_fails` (failing no other filter), a column
    `<name>_lost` for every tracked set, and `shapley` (removed by the step's
    filter, summed over all orders). A table without rows has no parts.
    """
    mask = sum((F.when(F.col(f), 1 << i).otherwise(0) for i, f in enumerate(filters)), F.lit(0))
    counts = ["n", *[f"n{i}" for i in range(len(tracked))]]
    cells = rows.groupBy(F.col(part).alias("part"), mask.alias("mask")).agg(
        F.count("*").alias("n"), *[F.count_if(F.col(c)).alias(n) for c, n in zip(tracked, counts[1:], strict=True)])
    columns = {"part": "string", "filter_order": "string", "step": "int", "kept": "long", "removed": "long", "redundant": "long",
               "unique_fails": "long", **{f"{t}_lost": "long" for t in tracked}, "shapley": "long"}

    def walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name, own in zip(frame["part"], frame["cells"], strict=True):
                grid = np.zeros((1 << len(filters), len(counts)), np.int64)
                for cell in own:
                    grid[cell["mask"]] = [cell[c] for c in counts]
                steps = order_steps(grid, filters)
                steps.insert(0, "part", name)
                yield steps.set_axis(list(columns), axis=1)

    # A part has at most one row a mask.
    return (cells.groupBy("part").agg(F.collect_list(F.struct("mask", *counts)).alias("cells"))
            .mapInPandas(walk, ", ".join(f"`{c}` {t}" for c, t in columns.items())))


def text_failures(text: Column) -> dict[str, Column]:
    """Four filters of raw text: too short (A), repetitive (B), too many capitals (C), signs of code or tables (D)."""
    words = F.array_remove(F.split(text, SPACES), "")
    n, distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": n < 200, "B": distinct * 100 < n * 50, "C": capitals.cast("long") * 100 > F.length(text).cast("long") * 3,
            "D": text.rlike("[#$%&*|]")}


def audit_text_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Audit the four text filters and the removal of repeated texts (E), per value of `part_col`.

    A text is repeated if a row of smaller id has the same one, in any part.
    Labels say which documents are good (quality 1) and toxic (toxic 1). Null
    texts and parts count as empty ones; a null id is greater than all others
    and has no label; rows that share an id do not repeat each other.

    Each text is read once. Only ids, masks and digests are shuffled, and each
    text's smallest id is found with partial minima, so that a text that fills
    a third of the table loads no task more than others.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    narrow = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"))
    judged = narrow.select("id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
                           *[c.alias(name) for name, c in text_failures(F.col("text")).items()]).checkpoint()
    firsts = judged.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    known = labels.groupBy(F.col(id_col).cast("long").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = judged.alias("j").join(firsts.alias("f"), F.expr("j.digest = f.digest and j.id <=> f.id"), "left").select(
        "j.*", F.col("first").isNull().alias("E")).join(known, "id", "left")
    return audit_filters(rows, "ABCDE", ["good", "toxic"])
