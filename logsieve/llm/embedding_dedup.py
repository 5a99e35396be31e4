"""Exact links between similar vectors by traversing pairs of cover trees.

Unit vectors whose cosine is at least c lie within sqrt(2 - 2c) of each other.
Vectors are compared within their label only. The upper levels of a label's
cover tree are built across the cluster: while a cell holds several blocks of
vectors, it is split around centres that cover a sample of it with half the
radius. A vector moves to its nearest centre's cell and is copied only to those
cells that may hold a link of it. What is left in a cell is dealt into blocks
of bounded size, and every pair of blocks is one group: both blocks get the
lower levels as cover trees of their own, and a walk over pairs of nodes drops
those pairs whose balls are too far apart to hold a link. What is left at the
leaves is checked in double precision.

Groups return sums and a spanning forest, never the pairs: a cluster of n
alike vectors gives n rows. Equal vectors are compared once.

How much is pruned depends on the data. Where all vectors of a label are
about equally far apart, as with random directions, cells are not split, since
that would copy more than it saves, and work grows with the square of the
label's distinct vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsieve.llm.components import connected_components

BLOCK_VECTORS = 2048
#: Vectors of a cell, on average, from which its centres are taken; all vectors are then placed.
SAMPLE_VECTORS = 512
CENTRES = 64
CELL = ("label", "length", "cell")
LEAVES = 24


class CoverTree:
    """Nodes have a centre, a covering radius and children; leaves have none."""

    def __init__(self, unit: np.ndarray):
        self.unit = unit
        self.centre: list[int] = []
        self.radius: list[float] = []
        self.children: list[np.ndarray] = []
        points = np.arange(len(unit))
        self._node(points, self._distances(0, points))
        at = 0
        todo = [(0, points)]
        while at < len(todo):
            node, points = todo[at]
            at += 1
            first = len(self.centre)
            for own, away in self._split(points, self.centre[node], self.radius[node] / 2):
                if len(own) > 1:
                    todo.append((len(self.centre), own))
                self._node(own, away)
            self.children[node] = np.arange(first, len(self.centre))
        self.centres, self.radii = np.array(self.centre), np.array(self.radius)
        self.inner = np.array([len(c) > 0 for c in self.children])

    def _distances(self, centre: int, points: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, 2 - 2 * (self.unit[points] @ self.unit[centre])))

    def _node(self, points: np.ndarray, distances: np.ndarray) -> None:
        self.centre.append(int(points[0]))
        self.radius.append(float(distances.max()))
        self.children.append(np.zeros(0, np.int64))

    def _split(self, points: np.ndarray, centre: int, radius: float):
        """Parts of half the radius; the first keeps the parent's centre."""
        if len(points) <= LEAVES or radius < 1e-6:
            for p in points:
                yield np.array([p]), np.zeros(1)
            return
        while len(points):
            away = self._distances(int(points[0]), points)
            near = away <= radius
            near[0] = True
            yield points[near], away[near]
            points = points[~near]


def linked(a: CoverTree, b: CoverTree, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of points at most `reach` apart; each pair may come in both orders if a is b."""
    reach += 1e-7  # candidates only: the caller decides in double precision on the cosine
    todo, found = [(0, 0)], []
    while todo:
        p, q = todo.pop()
        left = a.children[p] if len(a.children[p]) else np.array([p])
        right = b.children[q] if len(b.children[q]) else np.array([q])
        gaps = np.sqrt(np.maximum(0, 2 - 2 * (a.unit[a.centres[left]] @ b.unit[b.centres[right]].T)))
        i, j = np.nonzero(gaps <= a.radii[left][:, None] + b.radii[right] + reach)
        i, j = left[i], right[j]
        leaves = ~(a.inner[i] | b.inner[j])  # a node of radius 0 may hold many vectors of one direction
        found.append((a.centres[i[leaves]], b.centres[j[leaves]]))
        todo.extend(zip(i[~leaves].tolist(), j[~leaves].tolist(), strict=True))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest point that links reach from each point."""
    root = np.arange(count)
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            return root


def _scaled(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Vectors, scaled to keep squares in range, and their lengths."""
    vectors = table["vector"].combine_chunks()
    vectors = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(table), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def cover(unit: np.ndarray) -> np.ndarray:
    """Centres, farthest first, until they cover all vectors with half the first one's radius."""
    centres, away = [0], np.sqrt(np.maximum(0, 2 - 2 * (unit @ unit[0])))
    half = away.max() / 2
    while len(centres) < CENTRES and away.max() > max(half, 1e-6):
        centres.append(int(away.argmax()))
        away = np.minimum(away, np.sqrt(np.maximum(0, 2 - 2 * (unit @ unit[centres[-1]]))))
    return unit[centres]


def place(unit: np.ndarray, centres: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centre, and the earlier centres whose cells may hold vectors within `reach` of it.

    Those lie beyond the plane halfway between the two centres, so the vector
    must be within `reach` of that plane.
    """
    cosine = unit @ centres.T
    home = cosine.argmax(axis=1)
    gaps = np.sqrt(np.maximum(0, 2 - 2 * (centres @ centres.T)))[home]
    near = cosine[np.arange(len(unit)), home][:, None] - cosine <= (reach + 1e-6) * gaps + 1e-9
    return home, near & (np.arange(len(centres)) < home[:, None])


def _split(level: int, reach: float):
    def split(key: tuple[pa.Scalar, ...], table: pa.Table, sample: pa.Table) -> pa.Table:
        parts = table["parts"][0].as_py() if len(table) else 0
        rows = table.select([*CELL, "guest", "id", "copies", "vector"])
        if len(table) and len(sample):
            vectors, norms = _scaled(sample.sort_by("id"))
            unit = vectors / norms[:, None]
            centres = cover(unit)
            home, near = place(unit, centres, reach)
            share = (np.bincount(home, minlength=len(centres)) + near.sum(axis=0)) / len(unit)
            if 2 * (share.sum() + (share * share).sum() * parts) < parts:  # halves the vectors that are copied
                vectors, norms = _scaled(table)
                home, near = place(vectors / norms[:, None], centres, reach)
                guest, cell = np.nonzero(near)
                rows = rows.take(pa.array(np.concatenate((np.arange(len(table)), guest))))
                paths = [f"{key[2].as_py()}/{c}" for c in np.concatenate((home, cell)).tolist()]
                mark = np.repeat([0, 1 << level], [len(table), len(guest)])
                return (rows.set_column(2, "cell", pa.array(paths, pa.string()))
                        .set_column(3, "guest", pa.array(rows["guest"].to_numpy() | mark))
                        .append_column("split", pa.array(np.ones(len(rows), bool))))
        return rows.append_column("split", pa.array(np.zeros(len(rows), bool)))
    return split


def cells(distinct: DataFrame, threshold: float) -> DataFrame:
    """The vectors of each label in cells, such that each pair that may link meets once.

    `guest` has a bit for each level at which a vector was copied to a cell
    other than its own. Two vectors are to be compared in a cell only if no
    bit is set in both.
    """
    rows = distinct.select("label", "length", F.lit("").alias("cell"), F.lit(0).cast("long").alias("guest"), "id", "copies", "vector")
    names, settled = rows.columns, []
    schema = T.StructType([*rows.schema.fields, T.StructField("split", T.BooleanType())])
    for level in range(62):
        n = F.count("*")
        sizes = rows.groupBy(*CELL).agg((F.floor(n / BLOCK_VECTORS) + 1).alias("parts"), (F.floor(n / SAMPLE_VECTORS) + 1).alias("every"))
        if sizes.where("parts > 2").isEmpty():
            break
        sized = rows.join(sizes, list(CELL))
        large = sized.where("parts > 2")
        sample = large.where(F.pmod(F.xxhash64(F.lit(level), "id"), F.col("every")) == 0).withColumn(
            "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        sample = sample.toDF(*sample.columns)  # columns of its own, as both sides come from one table
        moved = (large.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts"))).groupBy(*CELL, "part")
                 .cogroup(sample.groupBy(*CELL, "part")).applyInArrow(_split(level, float(np.sqrt(2 - 2 * threshold))), schema).checkpoint())
        settled += [sized.where("parts <= 2").select(names), moved.where("not split").select(names)]
        rows = moved.where("split").select(names)
    for other in settled:
        rows = rows.union(other)
    return rows


def _compare(threshold: float):
    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        same = key[3] == key[4]
        table = table.sort_by("id")
        ids, copies, block, guest = (table[c].to_numpy() for c in ("id", "copies", "block", "guest"))
        vectors, norms = _scaled(table)
        unit = vectors / norms[:, None]
        sides = [np.flatnonzero(block == k.as_py()) for k in key[3:5]]
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        if all(map(len, sides)):
            trees = [CoverTree(unit[s]) for s in (sides[:1] if same else sides)]
            a, b = linked(trees[0], trees[-1], float(np.sqrt(2 - 2 * threshold)))
            a, b = sides[0][a], sides[1][b]
            if same:
                a, b = a[a < b], b[a < b]
            once = (guest[a] & guest[b]) == 0
            a, b = a[once], b[once]
            good = np.zeros(len(a), bool)
            for i in range(0, len(a), 1 << 16):
                x, y = a[i:i + (1 << 16)], b[i:i + (1 << 16)]
                good[i:i + (1 << 16)] = np.einsum("ij,ij->i", vectors[x], vectors[y]) / (norms[x] * norms[y]) >= threshold
            a, b = a[good], b[good]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            root = _roots(len(ids), a, b)
        used = links > 0
        return pa.table({"id": ids[used], "links": links[used], "root": ids[root[used]]})
    return compare


def similar_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label") -> DataFrame:
    """How many vectors of the same label each vector links with, and its group.

    Two vectors link if their cosine is at least `threshold`. Vectors that are
    null or zero or hold null, NaN or infinite numbers, and rows without a
    label or id link with nothing; vectors of different lengths never link.

    Returns one row per input row: vec_id, n_links, component_id (the smallest
    id reachable by links, itself included) and kept (vec_id = component_id).
    """
    given = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    given = given.withColumns({"x": F.when(usable, F.xxhash64("vector", "label")), "y": F.when(usable, F.xxhash64(F.lit(1), "vector"))})
    distinct = given.where("x is not null").groupBy("label", F.size("vector").alias("length"), "x", "y").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    parted = cells(distinct, threshold)
    sizes = parted.groupBy(*CELL).agg(F.floor(F.count("*") / BLOCK_VECTORS).alias("last"))
    dealt = (parted.join(sizes, list(CELL)).withColumn("block", F.pmod(F.xxhash64("id"), F.col("last") + 1))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("last")))))
    pairs = dealt.select(*CELL, F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                         "id", "copies", "block", "guest", "vector")
    found = pairs.groupBy(*CELL, "i", "j").applyInArrow(_compare(threshold), "id long, links long, root long").checkpoint()
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links")).join(groups, "id", "left")
    placed = distinct.select("x", "y", "id", "copies").join(links, "id", "left").select(
        "x", "y", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    return given.select("id", "x", "y").join(placed, ["x", "y"], "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(True)).alias("kept"))
