"""What leads to what: the search behind a purchase, and the paths that users take most.

As in ``visits``, events are placed by user and *cell*, a span of time as long
as the pause that ends a visit, so a user with a large share of all rows is
never one task's burden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsieve.functions.times import seconds_to_timestamp
from logsieve.plans.joins import broadcast_if_small
from logsieve.plans.visits import PAUSE_SECONDS, cell_of

# A session's actions lie in one row as long as they span no more cells than this.
PART_CELLS = 48


def searches_behind_purchases(events: DataFrame, span: int = PAUSE_SECONDS) -> DataFrame:
    """Every purchase with the same user's last search at or before it, wherever and however long ago.

    Of several searches in that second, the one with the least source, then
    the least device type, counts. Repeated purchases each stay, and those
    without an earlier search have NULL in the last three columns.

    Each cell knows its last search, and a running look over a user's cells
    carries it into later ones, where it takes part as one more search.
    """
    seconds = events.where(F.col("action") == "search").groupBy("user_id", "t").agg(
        F.min(F.struct("source", "device_type")).alias("place"))
    nothing = F.lit(None)
    searches = seconds.select("user_id", cell_of(span), "t", F.struct("t", "place").alias("search"), nothing.alias("bought"))
    purchases = events.where(F.col("action") == "purchase").select(
        "user_id", cell_of(span), "t", nothing.alias("search"), F.struct("source", "device_type").alias("bought"))
    rows = searches.unionByName(purchases)

    earlier = Window.partitionBy("user_id").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy("user_id", "cell").agg(F.max("search").alias("last"), F.count("bought").alias("purchases"))
    carried = (cells.withColumn("search", F.last("last", ignorenulls=True).over(earlier))
               .where((F.col("purchases") > 0) & F.col("search").isNotNull())
               .select("user_id", "cell", F.col("search.t").alias("t"), "search", nothing.alias("bought")))

    upto = Window.partitionBy("user_id", "cell").orderBy("t", F.col("bought").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    behind = rows.unionByName(carried).withColumn("search", F.last("search", ignorenulls=True).over(upto))
    return behind.where(F.col("bought").isNotNull()).select(
        "user_id", seconds_to_timestamp("t").alias("purchased_at"), "bought.source", "bought.device_type",
        seconds_to_timestamp("search.t").alias("searched_at"), F.col("search.place.source").alias("search_source"),
        F.col("search.place.device_type").alias("search_device_type"))


def session_parts(events: DataFrame, pause: int = PAUSE_SECONDS) -> DataFrame:
    """The actions of every session in order, in parts of at most PART_CELLS cells.

    Returns user_id, session (numbered per user), part (from 0) and actions.
    An event logged twice counts once; events of one second are ordered by
    their actions. Nearly all sessions have one part; only the last part of a
    session can hold fewer than PART_CELLS actions.
    """
    moments = events.select("user_id", cell_of(pause), "t", "action", "source", "device_type").repartition("user_id", "cell").distinct()
    cells = moments.groupBy("user_id", "cell").agg(F.sort_array(F.collect_list(F.struct("t", "action"))).alias("events"))
    in_order = Window.partitionBy("user_id").orderBy("cell")
    first_t, last_t = F.element_at("events.t", 1), F.element_at("events.t", -1)
    starts = F.coalesce(first_t - F.lag(last_t).over(in_order) > pause, F.lit(True)).cast("int")
    numbered = cells.withColumn("starts", starts).withColumn("session", F.sum("starts").over(in_order))
    place = F.row_number().over(Window.partitionBy("user_id", "session").orderBy("cell")) - 1
    return numbered.withColumn("part", F.floor(place / PART_CELLS)).groupBy("user_id", "session", "part").agg(
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("cell", F.col("events.action").alias("action")))), lambda c: c["action"])).alias("actions"))


def frequent_paths(events: DataFrame, least_share: float = 0.001, least_sessions: int = 10, pause: int = PAUSE_SECONDS) -> DataFrame:
    """Every run of two or more consecutive actions that enough sessions hold.

    Returns path, sessions (each counts once) and share of all sessions.

    A path can only be frequent if its parts are. So paths grow by one action
    a turn, and a turn counts only the runs whose two shorter parts are
    frequent; turns end when none is left. Sessions stay where they are: most
    lie in one row, so only counts per path are shuffled. A longer session's
    parts also know the actions that follow them (``ahead``), as many as the
    longest path so far needs.
    """
    whole = Window.partitionBy("user_id", "session")
    parts = session_parts(events, pause).withColumn("divided", F.max("part").over(whole) > 0).withColumn(
        "ahead", F.array().cast("array<string>")).checkpoint()
    total = parts.where(F.col("part") == 0).count()
    least = max(least_sessions, least_share * total)
    undivided, divided = parts.where("not divided"), parts.where("divided")
    found, frequent, length, reach = None, None, 1, 0
    while True:
        if length - 1 > reach:
            reach += PART_CELLS
            following = F.lead(F.concat("actions", "ahead")).over(whole.orderBy("part"))
            divided = divided.withColumn("ahead", F.slice(F.coalesce(following, F.array()), 1, reach))
        row = F.concat("actions", F.slice("ahead", 1, length - 1)) if length > 1 else F.col("actions")
        starts = F.sequence(F.lit(1), F.size("row") - (length - 1))
        runs = undivided.unionByName(divided).withColumn("row", row).where(F.size("row") >= length).select(
            *[F.when(F.col("divided"), F.col(c)).alias(c) for c in ("user_id", "session")],
            F.explode(F.array_distinct(F.transform(starts, lambda i: F.slice("row", i, length)))).alias("path"))
        if frequent is not None:
            for start in (1, 2):
                runs = runs.join(frequent.withColumnRenamed("path", "shorter"), F.slice("path", start, length - 1) == F.col("shorter"), "left_semi")
        # Divided sessions keep their user and number, so that each counts once; the others count by path alone.
        held = runs.groupBy("path", "user_id", "session").agg(F.count(F.lit(1)).alias("n"))
        counts = held.groupBy("path").agg(F.sum(F.when(F.col("user_id").isNull(), F.col("n")).otherwise(1)).alias("sessions")).where(
            F.col("sessions") >= least).checkpoint()
        if counts.isEmpty():
            break
        if length > 1:
            found = counts if found is None else found.unionByName(counts)
        frequent = broadcast_if_small(counts.select("path"))
        length += 1
    found = counts if found is None else found
    return found.select("path", "sessions", (F.col("sessions") / F.lit(total)).alias("share"))
