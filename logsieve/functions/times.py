"""Event-time functions: lenient parsing, epoch seconds and UTC text.

Every function here builds on Spark's
built-in functions, so it runs inside whole-stage code generation and
gives the same answer whatever the session time zone is: text without an
offset is read as UTC, and formatting always writes UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time spellings, white space around them allowed: a date
# yyyy-M-d, alone or followed by a space or 'T' and H:m:s, with an optional
# fraction of 1 to 6 digits and an optional offset such as +02:00.
TIME_TEXT_PATTERN = (
    r"^\s*\d{4}-\d{1,2}-\d{1,2}"
    r"(?:[ T]\d{1,2}:\d{1,2}:\d{1,2}(?:\.\d{1,6})?(?:[+-]\d{2}:\d{2})?)?\s*$"
)

UTC_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _locate(needle: str, text: Column, start: Column | None = None) -> Column:
    args = [F.lit(needle), text] + ([start] if start is not None else [])
    return F.call_function("locate", *args)


def parse_timestamp(text: Column | str) -> Column:
    """Parse event-time text into a timestamp; anything malformed gives NULL.

    Impossible dates (month 13, 30 February, day 32), hour 24, other layouts
    such as dd/MM/yyyy, words and blanks all become NULL instead of failing
    the job. Text without an offset is read as UTC whatever the session
    time zone: it gets the zone Z before the cast (which reads it faster than
    +00:00). Text that passes the pattern has an offset exactly when it holds
    a third colon, and is then at least 20 characters long.

    Most text has the usual 19 characters yyyy-MM-dd HH:mm:ss. Four of them
    are enough to know that the cast accepts nothing that the pattern
    refuses, so only other text is tested against the pattern.
    """
    c = _col(text)
    usual = ((F.octet_length(c) == 19) & (F.substring(c, 5, 1) == "-") & (F.substring(c, 17, 1) == ":")
             & F.substring(c, 19, 1).between("0", "9"))
    third_colon = _locate(":", c, _locate(":", c, _locate(":", c) + 1) + 1)
    zone = (F.when((F.length(c) >= 20) & (third_colon > 0), "")
            .when(_locate(":", c) > 0, "Z").otherwise(" 00:00:00Z"))
    # The cast skips white space before the text; only some texts have any after it.
    trimmed = F.when(F.substring(c, -1, 1) >= "0", c).otherwise(F.rtrim(c, F.lit(" \t\n\x0b\f\r")))
    full = F.concat(trimmed, zone)
    return (F.when(usual, F.concat(c, F.lit("Z")).try_cast("timestamp"))
            .when(c.rlike(TIME_TEXT_PATTERN), full.try_cast("timestamp")))


def with_epoch_seconds(df, text_column: str, name: str = "t"):
    """df with ``name``: the parsed time of ``text_column`` in whole epoch seconds.

    The parse is the most expensive expression of a pass. Spark copies a
    computed column into every filter it pushes below the projection, so a
    filter and a later use would each parse the text. Producing the column
    from a one-element generator keeps filters on it above the generator,
    and the text is parsed once per row; filters on other columns are
    still pushed down to the scan.
    """
    seconds = to_epoch_seconds(parse_timestamp(F.col(text_column)))
    return df.select("*", F.inline(F.array(F.struct(seconds.alias(name)))))


def to_epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 UTC, fractions truncated toward zero."""
    return F.unix_timestamp(_col(ts))


def utc_wall_clock(seconds: Column | str) -> Column:
    """The UTC calendar time of an epoch second, as a zone-free timestamp."""
    return F.timestamp_add("SECOND", _col(seconds), _epoch_ntz())


def format_epoch_seconds(seconds: Column | str) -> Column:
    """Format epoch seconds as 'yyyy-MM-dd HH:mm:ss' text in UTC.

    A whole-second zone-free time cast to text has exactly this layout, and
    the cast is cheaper than a pattern-based formatter.
    """
    return utc_wall_clock(seconds).cast("string")


def seconds_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds back to a timestamp at whole seconds."""
    return F.timestamp_seconds(_col(seconds))


def utc_date(seconds: Column | str) -> Column:
    """The UTC calendar date of an epoch second."""
    return utc_wall_clock(seconds).cast("date")


def period_start_seconds(seconds: Column | str, period: str) -> Column:
    """Start of the UTC calendar hour, day, week (Monday) or month, in epoch seconds."""
    t = _col(seconds)
    if period == "hour":
        return t - F.pmod(t, F.lit(3600))
    if period == "day":
        return t - F.pmod(t, F.lit(86400))
    if period in ("week", "month"):
        day = utc_date(t)
        return F.unix_date(F.trunc(day, period)).cast("long") * F.lit(86400)
    raise ValueError(f"unknown period {period!r}; use hour, day, week or month")
