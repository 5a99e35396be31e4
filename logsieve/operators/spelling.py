"""Allowed values that an unknown value may be a misspelling of.

Comparing every unknown value with every allowed one would not scale, so the
allowed values get a deletion index: all texts that remain when up to two
characters are left out. Two texts at most two edits apart always share such a
remainder. Unknown values look up their own remainders, and only what meets
there is compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.plans.joins import broadcast_if_small

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def folded(text: Column) -> Column:
    """A-Z in lower case; every other character as it is."""
    return F.translate(text, CAPITALS, CAPITALS.lower())


def remainders(text: Column, edits: int) -> Column:
    """All distinct texts that are left of ``text`` without up to ``edits`` of its characters."""

    def shorter(t: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))), lambda i: F.concat(
            F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))

    levels = [F.array(text)]
    for _ in range(edits):
        levels.append(F.array_distinct(F.flatten(F.transform(levels[-1], shorter))))
    return F.array_distinct(F.flatten(F.array(*levels)))


def spelling_suggestions(values: DataFrame, allowed: DataFrame, edits: int = 2) -> DataFrame:
    """For each (column_name, value) of ``values``, the allowed values of its column within ``edits`` edits.

    An edit inserts, deletes or replaces one character; A-Z equal a-z.
    Returns the columns of ``values`` with suggestion and edits, one row for
    each allowed value within reach. Values that no allowed one comes close to
    in length are passed over before any remainder is formed.
    """
    listed = allowed.select("column_name", F.col("value").alias("suggestion")).distinct()
    lengths = listed.groupBy("column_name").agg(F.collect_set(F.length("suggestion")).alias("lengths"))
    near = (values.join(broadcast_if_small(lengths), "column_name")
            .where(F.exists("lengths", lambda n: F.abs(n - F.length("value")) <= edits)).drop("lengths"))
    index = listed.select("column_name", "suggestion", F.explode(remainders(folded(F.col("suggestion")), edits)).alias("rest"))
    asked = near.select("column_name", "value", F.explode(remainders(folded(F.col("value")), edits)).alias("rest"))
    met = asked.join(broadcast_if_small(index), ["column_name", "rest"]).select("column_name", "value", "suggestion").distinct()
    apart = F.levenshtein(folded(F.col("value")), folded(F.col("suggestion")))
    return near.join(met.withColumn("edits", apart).where(F.col("edits") <= edits), ["column_name", "value"]).select(
        *values.columns, "suggestion", "edits")
