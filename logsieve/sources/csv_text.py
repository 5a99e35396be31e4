"""Raw CSV log files: header checks, line splitting and per-file field binding.

Landed CSV files are handled as a table of lines (file_id, line_no, line),
which is what a landing area stores and what ``read_text_files`` builds
from real files. Working on lines instead of Spark's CSV reader lets each
file bind fields by its own header (a collector may reorder columns),
and lets every line that does not become a row be reported with a reason.

Rules:

* line 1, without a leading byte-order mark and a trailing carriage return,
  is the header; a header that is not the five log column names (exact
  case, any order) rejects the whole file;
* other lines lose a trailing carriage return; blank lines and lines equal
  to the header are skipped;
* fields split on commas outside double quotes: those with an even number of
  quotes before them, so a quote that is never closed takes the rest of the
  line into its field. A field in quotes loses them, and one with an opening
  quote only loses that; an empty or quoted-empty field is NULL; missing
  trailing fields are NULL and extra fields are ignored; nothing is trimmed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsieve.functions.times import parse_timestamp
from logsieve.plans.joins import broadcast_if_small

LOG_COLUMNS = ("user_id", "timestamp", "action", "source", "device_type")
CANONICAL_HEADER = ",".join(LOG_COLUMNS)
ALL_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in LOG_COLUMNS])

QUOTE = '"'
# Marks the ends of fields while a line is split; no line holds a line feed.
FIELD_END = "\n"


def without_line_end(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def header_text(line: Column) -> Column:
    """Line 1 without a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(without_line_end(line), "^\ufeff", "")


def split_fields(line: Column) -> Column:
    """The raw fields of a CSV line (quotes still on), split outside quotes.

    Cut at its quotes, a line lies outside quotes in every other part, the
    first one included. Only the commas of those parts end a field. The time
    grows with the line's length alone, however many quotes it has.
    """
    parts = F.transform(F.split(line, QUOTE, -1), lambda part, i: F.when(
        i % 2 == 0, F.replace(part, F.lit(","), F.lit(FIELD_END))).otherwise(part))
    return F.when(F.contains(line, F.lit(QUOTE)), F.split(F.array_join(parts, QUOTE), FIELD_END, -1)).otherwise(F.split(line, ",", -1))


def field_value(raw: Column) -> Column:
    """A raw field as text: outer quotes removed ("" inside becomes "), empty is NULL."""
    opened = F.startswith(raw, F.lit(QUOTE))
    closed = opened & F.endswith(raw, F.lit(QUOTE)) & (F.length(raw) > 1)
    inner = F.substring(raw, F.lit(2), F.length(raw) - F.when(closed, 2).otherwise(1))
    text = F.when(opened, F.replace(inner, F.lit(QUOTE * 2), F.lit(QUOTE))).otherwise(raw)
    return F.when(text != F.lit(""), text)


def header_status(header: Column, columns: Sequence[str] = LOG_COLUMNS) -> Column:
    """'ok' for the canonical header, 'reordered' for the same names in another order, else 'bad'."""
    names = F.split(header, ",", -1)
    wanted = F.array_sort(F.array(*[F.lit(c) for c in columns]))
    return (
        F.when(header == F.lit(",".join(columns)), F.lit("ok"))
        .when((F.size(names) == len(columns)) & (F.array_sort(names) == wanted), F.lit("reordered"))
        .otherwise(F.lit("bad"))
    )


def file_headers(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per file: file_id, header (NULL without a line 1), header_status."""
    first = lines.where(F.col("line_no") == 1).select("file_id", header_text(F.col("line")).alias("header"))
    return (
        files.select("file_id").join(first, "file_id", "left")
        .select("file_id", "header", F.coalesce(header_status(F.col("header")), F.lit("bad"))
                .alias("header_status"))
    )


def classified_lines(lines: DataFrame, files: DataFrame, max_broadcast_files: int = 1_000_000,
                     headers: DataFrame | None = None) -> DataFrame:
    """Every line of the given files with its header and a kind.

    kind is 'header' (line 1), 'blank', 'header_repeat' or 'data'; the
    file's header and header_status come along. The per-file header table
    (``file_headers``, which callers staging several outputs compute once)
    is broadcast only when the number of files is within the bound.
    """
    headers = file_headers(lines, files) if headers is None else headers
    headers = broadcast_if_small(headers, max_broadcast_files)
    text = without_line_end(F.col("line"))
    kind = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(text == F.lit(""), F.lit("blank"))
        .when(text == F.col("header"), F.lit("header_repeat"))
        .otherwise(F.lit("data"))
    )
    return lines.join(headers, "file_id").select(
        "file_id", "line_no", "line", "header", "header_status", kind.alias("kind"),
        text.alias("text"))


def rows_from_lines(classified: DataFrame, columns: Sequence[str] = LOG_COLUMNS,
                    keep_file_id: bool = False) -> DataFrame:
    """Data lines of accepted files as rows of nullable text columns, bound by header."""
    data = classified.where((F.col("kind") == "data") & (F.col("header_status") != "bad"))
    fields = split_fields(F.col("text"))
    names = F.split(F.col("header"), ",", -1)
    out = [field_value(F.try_element_at(fields, F.array_position(names, F.lit(c)).cast("int"))).alias(c)
           for c in columns]
    lead = [F.col("file_id")] if keep_file_id else []
    return data.select(*lead, *out)


def lines_to_rows(lines: DataFrame, files: DataFrame, keep_file_id: bool = False,
                  headers: DataFrame | None = None) -> DataFrame:
    """Rows of all accepted CSV files (text columns exactly as unquoted)."""
    return rows_from_lines(classified_lines(lines, files, headers=headers), keep_file_id=keep_file_id)


def stage_rows(rows: DataFrame) -> DataFrame:
    """Text rows with the event time parsed; every row is kept."""
    return rows.withColumn("timestamp", parse_timestamp(F.col("timestamp")))


def validate_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per file: header_status and counts of data, blank, short, long and repeated-header lines."""
    c = classified_lines(lines, files)
    nfields = F.size(split_fields(F.col("text")))
    is_data = F.col("kind") == "data"
    counts = c.groupBy("file_id").agg(
        F.count_if(is_data).alias("data_lines"),
        F.count_if(F.col("kind") == "blank").alias("blank_lines"),
        F.count_if(is_data & (nfields < len(LOG_COLUMNS))).alias("short_lines"),
        F.count_if(is_data & (nfields > len(LOG_COLUMNS))).alias("long_lines"),
        F.count_if(F.col("kind") == "header_repeat").alias("header_repeats"),
    )
    zero = F.lit(0).cast("long")
    return file_headers(lines, files).join(counts, "file_id", "left").select(
        "file_id", "header_status",
        *[F.coalesce(F.col(n), zero).alias(n)
          for n in ("data_lines", "blank_lines", "short_lines", "long_lines", "header_repeats")])


def rejected_files(lines: DataFrame, files: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Files rejected for their header: file_id, header (as read), header_status."""
    headers = file_headers(lines, files) if headers is None else headers
    return headers.where(F.col("header_status") == "bad")


def quarantined_lines(lines: DataFrame, files: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Lines that do not become rows, with the reason.

    All lines of a rejected file ('rejected_file'), and blank lines
    ('blank') and repeated headers ('header_repeat') of accepted files.
    """
    c = classified_lines(lines, files, headers=headers)
    reason = (
        F.when(F.col("header_status") == "bad", F.lit("rejected_file"))
        .when(F.col("kind") == "blank", F.lit("blank"))
        .when(F.col("kind") == "header_repeat", F.lit("header_repeat"))
    )
    return c.select("file_id", "line_no", "line", reason.alias("reason")).where(F.col("reason").isNotNull())


def numbered_lines(read: DataFrame) -> DataFrame:
    """Number the lines of text files from 1: (file_id, line_no, line) of rows as the scan gives them.

    ``read`` has file_id, block (where the scanned part of the file begins)
    and line. A line's number is its place in its block plus the lines of the
    file's earlier blocks.
    """
    read = read.select("file_id", "block", F.monotonically_increasing_id().alias("place"), "line")
    blocks = read.groupBy("file_id", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("file_id").orderBy("block")) - F.col("n")
    starts = blocks.select("file_id", "block", (earlier - F.col("first") + 1).alias("shift"))
    return read.join(broadcast_if_small(starts), ["file_id", "block"]).select(
        "file_id", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def read_text_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read CSV files under path as (lines, files) tables for the functions above.

    Large files are read by several tasks, a block each. Files are identified
    by their path. Spark passes over files of no bytes, so they
    appear in neither table.
    """
    where = F.col("_metadata.file_path")
    lines = numbered_lines(spark.read.option("lineSep", "\n").text(path).select(
        F.xxhash64(where).alias("file_id"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line")))
    files = spark.read.format("binaryFile").load(path).select(
        F.xxhash64(where).alias("file_id"), where.alias("file_name"))
    return lines, files


def read_csv_rows(spark: SparkSession, path: str) -> DataFrame:
    """Spark's CSV reader for well-formed files: header line, every field as text.

    The explicit all-text schema avoids type inference, and enforceSchema
    off makes a file whose header names differ fail instead of binding
    fields by position.
    """
    return (spark.read.schema(ALL_TEXT_SCHEMA).option("header", True)
            .option("enforceSchema", False).csv(path))
