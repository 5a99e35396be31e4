"""What users do over time: visits, next actions, funnels, activity and retention.

Every function takes cleaned events (user_id, t, action, source, device_type;
no NULLs, t in epoch seconds), as ``timed_events`` cuts them from a cleaning
run. Text is compared exactly, so '17' and ' 17' are different users.

A user may own a large share of all rows. Events are therefore first
combined per user and *cell*, a span of time as long as the pause that ends a
visit: two events of one cell are always of the same visit. Only one row per
user and cell is ordered afterwards, so what one task holds for a user is
bounded by the time that the log spans, not by the user's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsieve.functions.times import period_start_seconds, seconds_to_timestamp, utc_date
from logsieve.plans.cleaning import CleaningRun

PAUSE_SECONDS = 1800
DAY_SECONDS = 86400
# Events are ordered within stretches of so many pauses.
BLOCK_PAUSES = 12
ACTIVITY_PERIODS = ("day", "week", "month")


def timed_events(run: CleaningRun) -> DataFrame:
    """The cleaned rows whose own time could be read; imputed times say nothing about visits."""
    return run.survivors().where(F.col("t").isNotNull()).select(
        "user_id", "t", "action", "source", "device_type")


def cell_of(pause: int) -> Column:
    return F.floor(F.col("t") / F.lit(pause)).alias("cell")


def sessions(events: DataFrame, pause: int = PAUSE_SECONDS) -> DataFrame:
    """One row per visit: a user's events with at most ``pause`` seconds between neighbours.

    Returns user_id, session_start, session_end, events and purchases;
    repeated rows each count, and a visit may cross midnight.
    """
    cells = events.groupBy("user_id", cell_of(pause)).agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("action") == "purchase").alias("purchases"))
    in_order = Window.partitionBy("user_id").orderBy("cell")
    starts = F.col("first_t") - F.lag("last_t").over(in_order) > pause
    numbered = cells.withColumn("starts", F.coalesce(starts, F.lit(True)).cast("int")).withColumn(
        "session", F.sum("starts").over(in_order))
    return numbered.groupBy("user_id", "session").agg(
        seconds_to_timestamp(F.min("first_t")).alias("session_start"),
        seconds_to_timestamp(F.max("last_t")).alias("session_end"),
        F.sum("events").alias("events"), F.sum("purchases").alias("purchases")).drop("session")


def action_transitions(events: DataFrame, pause: int = PAUSE_SECONDS) -> DataFrame:
    """How often each action is followed by each other one, or by the end of the visit (NULL).

    An event logged twice counts once. Events at the same second follow each
    other in the order of their actions. Events are ordered per user and
    stretch of BLOCK_PAUSES pauses. What follows within a pause may lie in the
    next stretch, so events from the first pause of a stretch are also placed,
    only to be looked at, in the one before.
    """
    length = pause * BLOCK_PAUSES
    own = F.floor(F.col("t") / length)
    blocks = F.array_distinct(F.array(own, F.floor((F.col("t") - pause) / length)))
    order = ["t", "action"] + [c for c in events.columns if c not in ("user_id", "t", "action")]
    event = F.struct(*order)
    following = F.lead(event).over(Window.partitionBy("user_id", "block").orderBy(*order))
    followed = (events.select("*", F.explode(blocks).alias("block")).withColumn("following", following)
                .where((F.col("block") == own) & ~F.col("following").eqNullSafe(event)))
    counts = followed.select("action", F.when(F.col("following.t") - F.col("t") <= pause, F.col("following.action")).alias("next_action")).groupBy(
        "action", "next_action").agg(F.count(F.lit(1)).alias("transitions"))
    of_action = F.sum("transitions").over(Window.partitionBy("action"))
    return counts.withColumn("share", F.col("transitions") / of_action)


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Per source and device type, users who view, then add to the cart, then purchase.

    Each step is the earliest at or after the one before it. Returns viewed,
    added, purchased and the median seconds from first view to purchase (an
    observed value). A user's rows are first combined per second.
    """
    group = ("user_id", "source", "device_type")
    t = F.col("t")
    seconds = events.groupBy(*group, "t").agg(*[
        F.max(F.col("action") == action).alias(action) for action in ("view", "add_to_cart", "purchase")])
    whole = Window.partitionBy(*group)
    steps = (seconds
             .withColumn("v", F.min(F.when(F.col("view"), t)).over(whole))
             .withColumn("a", F.min(F.when(F.col("add_to_cart") & (t >= F.col("v")), t)).over(whole)))
    users = steps.groupBy(*group).agg(
        F.first("v").alias("v"), F.first("a").alias("a"),
        F.min(F.when(F.col("purchase") & (t >= F.col("a")), t)).alias("p"))
    # Users with equal durations are combined before the durations are ordered.
    took = users.groupBy("source", "device_type", (F.col("p") - F.col("v")).alias("seconds")).agg(
        F.count("v").alias("viewed"), F.count("a").alias("added"), F.count("p").alias("purchased"))
    upto = F.sum("purchased").over(Window.partitionBy("source", "device_type").orderBy("seconds"))
    buyers = F.sum("purchased").over(Window.partitionBy("source", "device_type"))
    reached = took.withColumn("reached", (F.col("purchased") > 0) & (upto >= F.ceil(buyers / 2)))
    return reached.groupBy("source", "device_type").agg(
        *[F.sum(c).alias(c) for c in ("viewed", "added", "purchased")],
        F.min(F.when(F.col("reached"), F.col("seconds"))).alias("median_seconds"))


def active_users_by_period(events: DataFrame) -> DataFrame:
    """Distinct users and events per UTC day, Monday week and month, by source and device type.

    NULL in source, device_type or both stands for all values. A user's days
    and weeks of a month are kept as the bits of one number, so that a user
    has one row per month, source and device type, not one for every period.
    A week belongs to the month of its Monday.
    """
    every = F.lit(None).cast("string")

    def with_totals(rows: DataFrame, *columns: str) -> DataFrame:
        views = F.array(*[F.struct(s.alias("source"), d.alias("device_type"))
                          for s in (F.col("seen_source"), every) for d in (F.col("seen_device"), every)])
        return rows.withColumnsRenamed({"source": "seen_source", "device_type": "seen_device"}).select(*columns, F.inline(views))

    def mark(date: Column, first_bit: int) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth(date) - 1 + first_bit)

    day = utc_date("t")
    monday, month = F.trunc(day, "week"), F.trunc(day, "month")
    monday_month = F.trunc(monday, "month")
    marks = F.when(month == monday_month, F.array(F.struct(month.alias("month"), mark(day, 0).bitwiseOR(mark(monday, 31)).alias("marks")))).otherwise(
        F.array(F.struct(month.alias("month"), mark(day, 0).alias("marks")), F.struct(monday_month.alias("month"), mark(monday, 31).alias("marks"))))
    active = (events.select("user_id", "source", "device_type", F.inline(marks))
              .groupBy("user_id", "month", "source", "device_type").agg(F.bit_or("marks").alias("marks"))
              .repartition("user_id", "month"))
    per_user = with_totals(active, "user_id", "month", "marks").groupBy("user_id", "month", "source", "device_type").agg(
        F.bit_or("marks").alias("marks"))
    # Bits 0 to 30 are days, 31 to 61 Mondays; 62 stands for the month, in which the user has a day.
    held = F.filter(F.sequence(F.lit(0), F.lit(62)), lambda i: F.when(
        i == 62, F.col("marks").bitwiseAND(F.lit((1 << 31) - 1)) != 0).otherwise(F.getbit("marks", i) == 1))
    bit = F.col("bit")
    users = (per_user.select("month", "source", "device_type", F.explode(held).alias("bit"))
             .groupBy("month", "bit", "source", "device_type").agg(F.count(F.lit(1)).alias("users"))
             .select(F.when(bit < 31, "day").when(bit < 62, "week").otherwise("month").alias("period"),
                     F.when(bit < 31, F.date_add("month", bit)).when(bit < 62, F.date_add("month", bit - 31)).otherwise(F.col("month")).alias("period_start"),
                     "source", "device_type", "users", F.lit(0).cast("long").alias("events")))

    daily = events.groupBy(day.alias("day"), "source", "device_type").agg(F.count(F.lit(1)).alias("events"))
    spans = F.array(*[F.struct(F.lit(p).alias("period"), (F.trunc("day", p) if p != "day" else F.col("day")).alias("period_start"))
                      for p in ACTIVITY_PERIODS])
    counted = with_totals(daily.select("source", "device_type", "events", F.inline(spans)), "period", "period_start", "events")
    return users.unionByName(counted.withColumn("users", F.lit(0).cast("long"))).groupBy(
        "period", "period_start", "source", "device_type").agg(F.sum("users").alias("users"), F.sum("events").alias("events"))


def weekly_retention(events: DataFrame) -> DataFrame:
    """For users first seen in a week, how many are active in each later week, up to the last one.

    Weeks start on Monday, 00:00 UTC. Weeks in which nobody came back are
    listed with 0.
    """
    week = utc_date(period_start_seconds(F.col("t"), "week"))
    users = events.groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
    first = F.array_min("weeks")
    active = (users.select(first.alias("cohort_week"), F.explode("weeks").alias("week"))
              .groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("users")))
    # From here on there is one row per pair of weeks.
    cohorts = active.groupBy("cohort_week").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "users"))).alias("active"),
        F.max("week").alias("last_week"))
    last = F.max("last_week").over(Window.partitionBy())
    weeks = F.floor(F.date_diff(last, F.col("cohort_week")) / 7).cast("int")
    grid = cohorts.withColumn("weeks", weeks).select(
        "cohort_week", "active", F.explode(F.sequence(F.lit(0), F.col("weeks"))).alias("weeks_later"))
    users_in = F.try_element_at("active", F.col("cohort_week"))
    still = F.coalesce(F.try_element_at("active", F.date_add("cohort_week", F.col("weeks_later") * 7)), F.lit(0))
    return grid.select("cohort_week", "weeks_later", users_in.alias("cohort_users"),
                       still.cast("long").alias("active_users"), (still / users_in).alias("share"))


def peak_visits(events: DataFrame, pause: int = PAUSE_SECONDS) -> DataFrame:
    """The most visits open in one second of each UTC day, and the first such second.

    A visit is open from its first to its last second, both included. Visits
    that start or end are first added up per second, and a day's count goes on
    from the sum of all earlier days, so no task holds more than a day's
    seconds. These sums are stored, as they are read twice and visits take
    long to find. Days on which no visit is open are not listed.
    """
    visits = sessions(events, pause).select(
        F.unix_timestamp("session_start").alias("first_t"), F.unix_timestamp("session_end").alias("last_t"))
    midnight = lambda t: t - F.pmod(t, F.lit(DAY_SECONDS))
    changes = F.concat(
        F.array(F.struct(F.col("first_t").alias("t"), F.lit(1).alias("change")),
                F.struct((F.col("last_t") + 1).alias("t"), F.lit(-1).alias("change"))),
        # A day that a visit goes on into has a first second to look at.
        F.transform(F.sequence(midnight(F.col("first_t")), midnight(F.col("last_t")), F.lit(DAY_SECONDS)),
                    lambda t: F.struct(t.alias("t"), F.lit(0).alias("change"))))
    seconds = visits.select(F.inline(changes)).groupBy("t").agg(F.sum("change").alias("change")).withColumn("day", midnight(F.col("t"))).checkpoint()
    days = seconds.groupBy("day").agg(F.sum("change").alias("net"))
    carried = days.select("day", (F.sum("net").over(Window.orderBy("day")) - F.col("net")).alias("carried"))  # one row a day
    open_now = F.col("carried") + F.sum("change").over(Window.partitionBy("day").orderBy("t"))
    best = seconds.join(F.broadcast(carried), "day").withColumn("open", open_now).groupBy("day").agg(
        F.max(F.struct("open", (-F.col("t")).alias("t"))).alias("best"))
    return best.where("best.open > 0").select(
        utc_date("day").alias("day"), F.col("best.open").alias("peak"), seconds_to_timestamp(-F.col("best.t")).alias("peak_at"))
