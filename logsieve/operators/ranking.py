"""Counting, ranking and ordering of actions.

Counts are plain grouped aggregates, so Spark combines partial counts on
the map side before any shuffle; a user with a large share of all rows
costs no more than any other. Ranking windows then run over the counts,
which have at most one row per distinct action within a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACTION_KEYS = ("user_id", "action", "source", "device_type")
GROUP_KEYS = ("user_id", "source", "device_type")
REPORT_COLUMNS = ("user_id", "source", "device_type", "top_action", "action_count")


def count_actions(df: DataFrame, keys: Sequence[str] = ACTION_KEYS,
                  counted: str = "user_id") -> DataFrame:
    """Rows per key combination (NULL equal to NULL), counting non-null ``counted``.

    Counting the user column means a group without a user has count 0.
    """
    return df.groupBy(*keys).agg(F.count(F.col(counted)).alias("action_count"))


def _rank_order(count: str, tie_break: Sequence[str]) -> list[Column]:
    return [F.col(count).desc()] + [F.col(c).asc_nulls_first() for c in tie_break]


def rank_actions(counts: DataFrame, group: Sequence[str] = GROUP_KEYS,
                 count: str = "action_count", tie_break: Sequence[str] = ("action",),
                 name: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... per group by descending count, then the tie-break."""
    w = Window.partitionBy(*group).orderBy(*_rank_order(count, tie_break))
    return counts.withColumn(name, F.row_number().over(w))


def top_k_per_group(counts: DataFrame, k: int = 3, group: Sequence[str] = GROUP_KEYS,
                    count: str = "action_count", tie_break: Sequence[str] = ("action",),
                    name: str = "rank") -> DataFrame:
    """At most k rows per group, highest counts first, ties broken by tie_break.

    The literal k lets Spark plan a partial window-group limit before the
    shuffle, so only k rows per group and map task travel.
    """
    return rank_actions(counts, group, count, tie_break, name).where(F.col(name) <= F.lit(k))


def top_k_with_ties(counts: DataFrame, k: int = 3, group: Sequence[str] = GROUP_KEYS,
                    count: str = "action_count", name: str = "rank") -> DataFrame:
    """Rows whose rank (1 + rows with a strictly higher count) is at most k."""
    w = Window.partitionBy(*group).orderBy(F.col(count).desc())
    return counts.withColumn(name, F.rank().over(w)).where(F.col(name) <= F.lit(k))


def project_report(ranked: DataFrame) -> DataFrame:
    """The report's five columns: action renamed to top_action, rank dropped."""
    return ranked.select("user_id", "source", "device_type",
                         F.col("action").alias("top_action"), "action_count")


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                         partitions: int | None = None) -> DataFrame:
    """Add 1, 2, ... following a total order, without a single-partition sort.

    Rows are range-partitioned and sorted within partitions; each row's
    position is its index inside its partition plus the number of rows in
    all earlier partitions. Only the per-partition counts (one row per
    partition) are combined in one place. The sorted rows are checkpointed:
    partition bounds come from a sample, so sorting twice could place a row
    differently each time.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = sorted_df.withColumn("__row_id", F.monotonically_increasing_id()).checkpoint()
    tagged = tagged.withColumn("__part", F.shiftright("__row_id", 33)).withColumn(
        "__index", F.col("__row_id").bitwiseAND(F.lit((1 << 33) - 1)))
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    before = F.sum("__size").over(
        Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("__part", F.coalesce(before, F.lit(0)).alias("__offset"))
    out = tagged.join(F.broadcast(offsets), "__part")
    return out.select(
        (F.col("__offset") + F.col("__index") + F.lit(1)).alias(name),
        *[c for c in df.columns],
    )


def first_rows(df: DataFrame, order: Sequence[Column], n: int, name: str = "position") -> DataFrame:
    """The first n rows of a total order, numbered from 1.

    A per-partition top-n followed by a merge of n rows per partition; the
    final numbering sees at most n rows.
    """
    head = df.orderBy(*order).limit(n)
    return head.select(F.row_number().over(Window.orderBy(*order)).alias(name), *df.columns)
