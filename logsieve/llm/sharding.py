"""Dealing documents into shards of near equal bytes with a k-d tree.

The tree splits along document metadata, so a shard holds documents that are
alike. Each node of a level is cut at its weighted median along its widest
dimension, relative to that dimension's range over all rows; all nodes of a
level are cut together by grouped sums.

Equal texts always share a shard. So what the tree deals are distinct texts,
each with the weight of all its copies and the metadata of the copy with the
smallest id. Texts whose copies weigh a hundredth of a shard or more would
leave the halves uneven; these few are spread over the shards first, heaviest
first, each to the lightest shard, and the tree fills up what room is left. A
text that weighs more than an equal share makes its shard larger than others.

Only ids, sizes and dimensions are carried from pass to pass, in a checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsieve.operators.ranking import with_global_position
from logsieve.operators.stats import literal_rows
from logsieve.plans.joins import broadcast_if_small

DIGITS = 1 << 16
#: Texts whose copies weigh this share of a shard are placed before the tree is built.
HEAVY = 0.01
#: Texts with more than this share of all rows are looked up without a shuffle.
FREQUENT = 0.0001
SLOT_ROWS = 50_000


def _ranked(rows: DataFrame, name: str) -> DataFrame:
    """Replace a text column by the rank of its value among the column's distinct values."""
    ranks = with_global_position(rows.groupBy(name).count().select(name), [F.col(name)], "rank").checkpoint()
    return rows.join(broadcast_if_small(ranks), name).withColumn(name, F.col("rank").cast("double")).drop("rank")


def _of_node(values: list) -> Column:
    return F.element_at(F.lit(values), F.col("node") + 1)


def _place_heavy(sizes: list[tuple[int, int]], total: int, shards: int) -> tuple[dict[int, int], list[float]]:
    """The shard of each heavy text, and the bytes of other texts that each shard then has room for."""
    loads, placed = [0] * shards, {}
    for text, size in sorted(sizes, key=lambda s: (-s[1], s[0])):
        placed[text] = loads.index(min(loads))
        loads[placed[text]] += size
    level, rest = 0.0, float(total - sum(loads))
    for i, load in enumerate(sorted(loads), 1):  # fill the lightest shards up to a common level
        if i == shards or rest <= i * (sorted(loads)[i] - load):
            level = load + rest / i
            break
        rest -= i * (sorted(loads)[i] - load)
    return placed, [max(level - load, 0.0) for load in loads]


def _tree(texts: DataFrame, dims: int, room: list[float]) -> DataFrame:
    """The shard of every text of (text, size, d0, d1, ...), with bytes in proportion to each shard's room."""
    rows = texts.withColumn("text_digit", F.pmod("text", F.lit(DIGITS))).withColumn(
        "last_digit", F.pmod(F.shiftright("text", 20), F.lit(DIGITS))).checkpoint()
    ranges = [c for i in range(dims) for c in (F.min(f"d{i}"), F.max(f"d{i}"))]
    node = F.lit(0)
    parts = [range(len(room))]  # the shards below each node
    whole = None
    empty = [0] * (1 + 2 * dims)
    while max(map(len, parts)) > 1:
        at = rows.withColumn("node", node)
        spans = {r[0]: r[1:] for r in at.groupBy("node").agg(F.sum("size"), *ranges).collect()}
        whole = whole or spans.get(0, empty)
        spread = lambda s, i: (s[2 + 2 * i] - s[1 + 2 * i]) / ((whole[2 + 2 * i] - whole[1 + 2 * i]) or 1.0)
        info = [spans.get(n, empty) for n in range(len(parts))]
        widest = [max(range(dims), key=lambda i: spread(s, i)) for s in info]
        lows = [float(s[1 + 2 * d]) for s, d in zip(info, widest, strict=True)]
        steps = [((s[2 + 2 * d] - s[1 + 2 * d]) or 1.0) / (DIGITS - 1) for s, d in zip(info, widest, strict=True)]
        value = F.element_at(F.array(*[F.col(f"d{i}") for i in range(dims)]), _of_node([d + 1 for d in widest]))
        at = at.withColumn("value_digit", F.floor((value - _of_node(lows)) / _of_node(steps)).cast("long"))
        halves = [(p[:len(p) // 2], p[len(p) // 2:]) for p in parts]
        left = [float(s[0]) * sum(room[i] for i in a) / (sum(room[i] for i in p) or 1.0) for s, p, (a, _) in zip(info, parts, halves, strict=True)]
        open_nodes = [len(p) > 1 and s[0] > 0 for p, s in zip(parts, info, strict=True)]
        digits = ("value_digit", "text_digit", "last_digit")
        cuts = [[-1] * len(parts) for _ in digits]
        for k, name in enumerate(digits):
            inside = F.lit(True)
            for earlier, cut in zip(digits[:k], cuts, strict=False):
                inside &= F.col(earlier) == _of_node(cut)
            sums = at.where(_of_node(open_nodes) & inside).groupBy("node", name).agg(F.sum("size").alias("w"))
            upto = F.sum("w").over(Window.partitionBy("node").orderBy(name))
            found = (sums.withColumn("upto", upto).where(F.col("upto") >= _of_node(left))
                     .groupBy("node").agg(F.min(F.struct(name, "upto", "w"))).collect())
            for n, (cut, upto_cut, w) in found:
                # Rows below the cut go left; those at the cut are divided by the next digit.
                left[n] -= upto_cut - w
                cuts[k][n] = cut + 1 if name == digits[-1] and left[n] * 2 >= w else cut
        lower = F.lit(False)
        for name, cut in reversed(list(zip(digits, cuts, strict=True))):
            lower = (F.col(name) < _of_node(cut)) | (F.col(name) == _of_node(cut)) & lower
        firsts, children = [], []
        for p, pair in zip(parts, halves, strict=True):
            firsts.append(len(children))
            children += pair if len(p) > 1 else [p]
        splits = [len(p) > 1 for p in parts]
        rows = (at.withColumn("next", (_of_node(firsts) + F.when(_of_node(splits) & ~lower, 1).otherwise(0)).cast("int"))
                .drop("node", "value_digit", "place").withColumnRenamed("next", "place").checkpoint())
        node = F.col("place")
        parts = children
    return rows.select("text", node.cast("int").alias("shard"))


def kd_tree_shards(docs: DataFrame, shards: int, dimensions: dict[str, Column], id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Assign every row to one of `shards` shards with near equal bytes; rows with equal texts share one.

    A row weighs the UTF-8 bytes of its text plus one. `dimensions` maps names
    to numeric or text expressions over the input; null counts as 0 or as an
    empty text. Texts are ordered by their bytes and count by rank. Null
    texts are equal to each other.

    Returns one row per input row: the id, `size`, `text_crc32` (null for a
    null text), `shard` (from 0) and `slot` (gapless from 0 in each shard).
    The number of shards is bounded by what one array in a plan may hold,
    about a hundred thousand.
    """
    as_text = [isinstance(f.dataType, T.StringType) for f in docs.select(*dimensions.values()).schema]
    names = [f"d{i}" for i in range(len(as_text))]
    dims = [(F.coalesce(c, F.lit("")) if text else F.coalesce(c.cast("double"), F.lit(0.0))).alias(name)
            for name, c, text in zip(names, dimensions.values(), as_text, strict=True)]
    rows = docs.select(
        F.col(id_col).alias("id"), (F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(text_col).alias("text_crc32"), F.xxhash64(text_col).alias("text"), *dims).checkpoint()
    n, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    texts = rows.groupBy("text").agg(F.sum("size").alias("size"), F.count("*").alias("n"), F.min(F.struct("id", *names)).alias("first")).select(
        "text", "size", "n", *[f"first.{name}" for name in names]).checkpoint()
    heavy = F.col("size") >= HEAVY * total / shards
    placed, room = _place_heavy([tuple(r) for r in texts.where(heavy).select("text", "size").collect()], total, shards)  # at most shards / HEAVY
    others = texts.where(~heavy)
    for name, text in zip(names, as_text, strict=True):
        others = _ranked(others, name) if text else others
    shard_of = _tree(others, len(names), room).unionByName(literal_rows(
        docs.sparkSession, [{"text": t, "shard": s} for t, s in placed.items()], (("text", "bigint"), ("shard", "int"))))

    # At most 1 / FREQUENT texts are so frequent.
    frequent = texts.where(F.col("n") > FREQUENT * n).join(shard_of, "text").select("text", F.col("shard").alias("known"))
    rows = rows.select("id", "size", "text_crc32", "text").join(F.broadcast(frequent), "text", "left")
    columns = ["id", "size", "text_crc32", "shard"]
    dealt = rows.where(F.col("known").isNotNull()).withColumnRenamed("known", "shard").select(*columns).unionByName(
        rows.where(F.col("known").isNull()).join(shard_of, "text").select(*columns))
    return _with_slots(dealt.checkpoint()).withColumnRenamed("id", id_col)


def _with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard, in groups that never hold much more than SLOT_ROWS rows."""
    groups = rows.count() // SLOT_ROWS + 1
    rows = rows.withColumn("deal", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(groups)))
    counts = rows.groupBy("shard", "deal").count()
    offsets = counts.select("shard", "deal", (F.sum("count").over(Window.partitionBy("shard").orderBy("deal")) - F.col("count")).alias("before"))
    numbered = rows.withColumn("n", F.row_number().over(Window.partitionBy("shard", "deal").orderBy("id", "text_crc32")))
    return numbered.join(offsets, ["shard", "deal"]).select(
        "id", "size", "text_crc32", "shard", (F.col("before") + F.col("n") - 1).alias("slot"))
