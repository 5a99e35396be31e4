"""Structured Streaming jobs over log deliveries landing in a folder.

Deliveries land as files (Parquet with the log's text fields, or raw CSV
text). Every job keeps its progress in a checkpoint folder, so a restart
continues after the last committed micro-batch, and every sink write is
keyed by the micro-batch id, so a batch replayed after a failure replaces
its own output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logsieve.functions.times import parse_timestamp, with_epoch_seconds
from logsieve.operators.ranking import top_k_per_group
from logsieve.operators.stats import literal_rows
from logsieve.plans.joins import DEFAULT_MAX_BROADCAST_ROWS
from logsieve.sources import csv_text

KEYS = ("user_id", "action", "source", "device_type")
GROUP = ("user_id", "source", "device_type")
DELIVERY_SCHEMA = ("user_id string, timestamp string, action string, source string, "
                   "device_type string, file_id bigint")


def delivery_stream(spark: SparkSession, landing: str, files_per_batch: int = 1,
                    schema: str = DELIVERY_SCHEMA) -> DataFrame:
    """Log rows from Parquet delivery files as they land, oldest file first.

    With files_per_batch=1 each micro-batch is exactly one delivery.
    """
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", False).parquet(landing))


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# -- running action counts and top actions -------------------------------------------

def _complete(df: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for k in KEYS:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def start_action_counts(stream: DataFrame, out: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Running counts per (user, action, source, device), kept in files.

    Each micro-batch appends the totals it updated to ``out/changes``, and
    every MERGE_EVERY micro-batches all current totals go to ``out/merged``.
    The next micro-batch, also after a restart, adds to the totals stored
    there, so no executor holds them in memory. ``latest_counts`` reads the
    current table back.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        _add_counts(batch, batch_id, out)

    writer = _complete(stream).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


COUNTS_SCHEMA = "user_id string, action string, source string, device_type string, action_count bigint, batch_id bigint"
TOP_SCHEMA = ("user_id string, source string, device_type string, top_action string, "
              "action_count bigint, rank int, batch_id bigint")
# The current counts or top actions are merged into one table after so many micro-batches.
MERGE_EVERY = 16


def _committed(spark: SparkSession, root: str) -> list[int]:
    """Ids of the micro-batches with complete output under root."""
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    where = path_of(root)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in files.listStatus(where)] if files.exists(where) else []
    return [int(n.split("=", 1)[1]) for n in names if n.startswith("batch_id=") and files.exists(path_of(f"{root}/{n}/_SUCCESS"))]


def _merge(spark: SparkSession, out: str, batch_id: int, latest: Callable[..., DataFrame]) -> None:
    """Write the current table as a whole every MERGE_EVERY micro-batches, unless this one did so before it was repeated."""
    if (batch_id + 1) % MERGE_EVERY == 0 and batch_id not in _committed(spark, f"{out}/merged"):
        latest(spark, out, before=batch_id + 1).write.mode("overwrite").parquet(_batch_dir(f"{out}/merged", batch_id))


def _add_counts(batch: DataFrame, batch_id: int, out: str) -> str:
    """Write the new totals of all keys that a micro-batch holds, and return their folder."""
    spark, changes = batch.sparkSession, _batch_dir(f"{out}/changes", batch_id)
    known = _since_merge(spark, out, "changes", COUNTS_SCHEMA, batch_id).select(*KEYS, "action_count", F.lit(None).cast("long").alias("added"))
    rows = batch.select(*KEYS, F.lit(None).cast("long").alias("action_count"), F.lit(1).cast("long").alias("added"))
    # Totals only grow, so the last one is the greatest.
    totals = known.unionByName(rows).groupBy(*KEYS).agg(F.max("action_count").alias("before"), F.sum("added").alias("added"))
    (totals.where(F.col("added").isNotNull()).select(*KEYS, (F.coalesce("before", F.lit(0)) + F.col("added")).alias("action_count"))
     .write.mode("overwrite").parquet(changes))
    _merge(spark, out, batch_id, latest_counts)
    return changes


def start_top_actions(stream: DataFrame, out: str, checkpoint: str, k: int = 3,
                      available_now: bool = True) -> StreamingQuery:
    """Each group's current top k actions, emitted again whenever the group changes.

    Running counts per (user, action, source, device) are kept under
    ``out/counts`` as by ``start_action_counts``, combined before any
    shuffle, so a hot user costs no more than others. Counts only
    grow, so an action that a micro-batch does not touch can stay in its
    group's top k but never enter it: the new top k come from the touched
    counts and the group's last top k. They are written to ``out/top``, ties
    broken by action in code-point order. Every MERGE_EVERY micro-batches the
    top actions of all groups are written to ``out/merged``, so that earlier
    output need not be read again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = spark.read.parquet(_add_counts(batch, batch_id, f"{out}/counts"))
        known = latest_top(spark, out, before=batch_id).join(changed.select(*GROUP).distinct(), list(GROUP), "left_semi")
        both = changed.unionByName(known.withColumnRenamed("top_action", "action").drop("rank"))
        top = top_k_per_group(both.groupBy(*KEYS).agg(F.max("action_count").alias("action_count")), k)
        top.select(*GROUP, F.col("action").alias("top_action"), "action_count", "rank").write.mode("overwrite").parquet(
            _batch_dir(f"{out}/top", batch_id))
        _merge(spark, out, batch_id, latest_top)

    writer = _complete(stream).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _since_merge(spark: SparkSession, out: str, part: str, schema: str, before: int | None) -> DataFrame:
    """The last merged table and what later micro-batches (earlier than ``before``) wrote to ``out/part``."""
    before = 1 << 62 if before is None else before
    merged = max((i for i in _committed(spark, f"{out}/merged") if i < before), default=-1)
    later = [i for i in _committed(spark, f"{out}/{part}") if merged < i < before]
    rows = spark.createDataFrame([], schema)
    for root, ids in ((f"{out}/merged", [merged] if merged >= 0 else []), (f"{out}/{part}", later)):
        if ids:
            rows = rows.unionByName(spark.read.schema(schema).option("basePath", root).parquet(*[_batch_dir(root, i) for i in ids]))
    return rows


def latest_counts(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """Current total per key: the value from the last micro-batch (earlier than ``before``) that updated it."""
    rows = _since_merge(spark, out, "changes", COUNTS_SCHEMA, before)
    return rows.groupBy(*KEYS).agg(F.max_by("action_count", "batch_id").alias("action_count"))


def latest_top(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """Each group's top rows as emitted by the last micro-batch (earlier than ``before``) that touched the group."""
    rows = _since_merge(spark, out, "top", TOP_SCHEMA, before)
    last = F.max("batch_id").over(Window.partitionBy(*GROUP))
    return (rows.withColumn("__last", last).where(F.col("batch_id") == F.col("__last"))
            .select(*GROUP, "top_action", "action_count", "rank"))


# -- hourly windows with a watermark and a late-row side output -----------------------------

OPEN_SCHEMA = "window_start bigint, action string, event_count bigint"


def _read_seen(spark: SparkSession, out: str, batch_id: int) -> tuple[int | None, str | None]:
    """Greatest used time and open-window folder committed before batch_id (None if none).

    Micro-batch ids are consecutive and every batch writes its state, so the
    previous batch's folder is looked up directly; the folder is listed only
    when that lookup misses (the first batch, or a read after the stream).
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"{out}/state")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def committed(i: int) -> bool:
        return fs.exists(jvm.org.apache.hadoop.fs.Path(f"{_batch_dir(f'{out}/state', i)}/seen/_SUCCESS"))

    previous = None
    if batch_id > 0 and committed(batch_id - 1):
        previous = batch_id - 1
    elif fs.exists(root):
        ids = [int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(root)
               if st.getPath().getName().startswith("batch_id=")]
        ids = [i for i in ids if i < batch_id and committed(i)]
        previous = max(ids) if ids else None
    if previous is None:
        return None, None
    last = _batch_dir(f"{out}/state", previous)
    return spark.read.schema("seen bigint").parquet(f"{last}/seen").first()["seen"], f"{last}/open"


def start_windowed_counts(stream: DataFrame, manifest: DataFrame | Callable[[], DataFrame], out: str, checkpoint: str,
                          low: int, high: int, delay_seconds: int = 3600, window_seconds: int = 3600,
                          available_now: bool = True) -> StreamingQuery:
    """Hourly event-time counts per action with a per-delivery watermark and late rows kept aside.

    Used rows have an action and a whole-second time within [low, high].
    Deliveries are taken in arrival order (``manifest``: file_id,
    received_at); before each delivery the watermark is the greatest time
    of the used rows of all earlier deliveries minus the delay, and a row
    whose window ends at or before it is late and goes to ``out/late``. A
    micro-batch may hold several deliveries: their watermarks are computed
    inside the batch from the arrival order, so the result does not depend
    on how deliveries are grouped. Windows are emitted to ``out/emitted``
    once the watermark passes their end; open windows and the greatest
    time seen are kept per micro-batch in ``out/state``.

    A delivery that is not in the manifest stops the stream before anything of
    its micro-batch is written; a restart takes it up again. For a manifest
    that grows while the stream runs, give a function that reads it: it is
    called for every micro-batch.
    """
    def used(rows: DataFrame) -> DataFrame:
        timed = with_epoch_seconds(rows, "timestamp").where(F.col("action").isNotNull() & F.col("t").between(low, high))
        return timed.withColumn("window_start", F.col("t") - F.pmod(F.col("t"), F.lit(window_seconds)))

    is_late = F.coalesce((F.col("window_start") + window_seconds) <= F.col("watermark"), F.lit(False))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen, open_path = _read_seen(spark, out, batch_id)
        # A row is late or not by its delivery and window, so these counts decide about all rows. Like the
        # windows below they are stored in as few parts as they need, which persist() would not do.
        counts = used(batch).groupBy("file_id", "window_start", "action").agg(
            F.count(F.lit(1)).alias("event_count"), F.max("t").alias("mx")).checkpoint()
        per_delivery = counts.groupBy("file_id").agg(F.max("mx").alias("mx"), F.min("window_start").alias("first_window"))
        order = Window.orderBy("received_at", "file_id").rowsBetween(Window.unboundedPreceding, -1)
        arrivals = (manifest() if callable(manifest) else manifest).select("file_id", "received_at", F.lit(True).alias("listed"))
        marks = (per_delivery.join(arrivals, "file_id", "left")
                 .select("file_id", "mx", "first_window", "listed", F.max("mx").over(order).alias("earlier")))
        mark = F.greatest(F.col("earlier"), F.lit(seen).cast("long")) - F.lit(delay_seconds)
        marks = marks.select("file_id", "mx", "first_window", "listed", mark.alias("watermark")).persist()
        try:
            deliveries, batch_max, unlisted, example = marks.agg(
                F.count(F.lit(1)), F.max("mx"), F.count_if(F.col("listed").isNull()),
                F.min(F.when(F.col("listed").isNull(), F.col("file_id")))).first()
            if unlisted:
                raise ValueError(f"{unlisted} deliveries are not in the manifest, such as {example}")
            small = marks if deliveries > DEFAULT_MAX_BROADCAST_ROWS else F.broadcast(marks)
            # Only deliveries whose first window is late are read again.
            behind = small.where(F.col("first_window") + window_seconds <= F.col("watermark")).select("file_id", "watermark")
            late = used(batch.join(behind, "file_id")).where(is_late).drop("window_start", "watermark")
            late.write.mode("overwrite").parquet(_batch_dir(f"{out}/late", batch_id))
            windows = counts.join(small.select("file_id", "watermark"), "file_id").where(~is_late).select(
                "window_start", "action", "event_count")
            if open_path is not None:
                windows = spark.read.schema(OPEN_SCHEMA).parquet(open_path).unionByName(windows)
            windows = windows.groupBy("window_start", "action").agg(F.sum("event_count").alias("event_count")).checkpoint()
        finally:
            marks.unpersist()
        known = [v for v in (seen, batch_max) if v is not None]
        new_seen = max(known) if known else None
        closed = (F.lit(False) if new_seen is None
                  else (F.col("window_start") + window_seconds) <= F.lit(new_seen - delay_seconds))
        windows.where(closed).write.mode("overwrite").parquet(_batch_dir(f"{out}/emitted", batch_id))
        windows.where(~closed).write.mode("overwrite").parquet(_batch_dir(f"{out}/state", batch_id) + "/open")
        literal_rows(spark, [{"seen": new_seen}], (("seen", "bigint"),)).write.mode("overwrite").parquet(
            _batch_dir(f"{out}/state", batch_id) + "/seen")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def windowed_result(spark: SparkSession, out: str, window_seconds: int = 3600) -> DataFrame:
    """Every window with kept rows: emitted ones plus those still open at the end."""
    emitted = spark.read.parquet(f"{out}/emitted").select("window_start", "action", "event_count")
    _, open_path = _read_seen(spark, out, 1 << 62)
    if open_path is not None:
        emitted = emitted.unionByName(spark.read.parquet(open_path))
    return emitted.select(
        F.timestamp_seconds("window_start").alias("window_start"),
        F.timestamp_seconds(F.col("window_start") + window_seconds).alias("window_end"),
        "action", F.col("event_count").cast("long"))


# -- CSV text files to staged Parquet --------------------------------------------------------

def csv_file_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None, bytes_per_batch: int = 64 << 20) -> DataFrame:
    """Lines of CSV text files as they land, with their file and block: (file_name, block, line).

    A micro-batch takes files up to ``bytes_per_batch``, so many small files
    do not make many batches, or ``files_per_batch`` files where that is given.
    """
    limit = ("maxBytesPerTrigger", bytes_per_batch) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return (spark.readStream.option(*limit).option("lineSep", "\n").text(landing)
            .select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
                    F.col("value").alias("line")))


def start_csv_ingest(stream: DataFrame, out: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Stage landed CSV files as typed Parquet rows; rejected files go to a report.

    Large files are read by several tasks, a block each.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = csv_text.numbered_lines(batch.withColumn("file_id", F.xxhash64("file_name")))
        names = batch.select(F.xxhash64("file_name").alias("file_id"), "file_name").distinct()
        rows = csv_text.stage_rows(csv_text.lines_to_rows(lines, names))
        rows.write.mode("overwrite").parquet(_batch_dir(f"{out}/staged", batch_id))
        csv_text.rejected_files(lines, names).join(names, "file_id").write.mode("overwrite").parquet(
            _batch_dir(f"{out}/rejected", batch_id))

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# -- staging a delivery stream for the report ---------------------------------------------------

def start_staging(stream: DataFrame, staged: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Append every delivered row, time parsed, to a Parquet table (exactly once)."""
    typed = stream.select("user_id", parse_timestamp(F.col("timestamp")).alias("timestamp"),
                          "action", "source", "device_type")
    writer = (typed.writeStream.format("parquet").option("path", staged)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run(starter: Callable[..., StreamingQuery], *args, **kwargs) -> None:
    """Start a streaming job and wait until it has processed everything available."""
    run_to_end(starter(*args, **kwargs))
