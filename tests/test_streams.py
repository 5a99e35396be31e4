"""Streaming jobs: a restart continues from the checkpoint without loss or double counting."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from logsieve.operators.ranking import top_k_per_group
from logsieve.streaming import streams

SCHEMA = "user_id string, timestamp string, action string, source string, device_type string"


def delivery(spark, landing, file_id, rows):
    df = spark.createDataFrame(rows, SCHEMA).withColumn("file_id", F.lit(file_id).cast("long"))
    df.coalesce(1).write.mode("overwrite").parquet(f"{landing}/file_id={file_id}")
    return df


# Made-up deliveries for the test: users, actions and times are invented.
BATCHES = {
    1: [("1", "2026-03-02 10:00:00", "view", "web", "desktop")] * 3 + [("2", "2026-03-02 10:30:00", "click", "app", "mobile")],
    2: [("1", "2026-03-02 12:00:00", "click", "web", "desktop"), ("1", None, "share", "web", "desktop")],
    3: [("1", "2026-03-02 08:10:00", "view", "web", "desktop"), (None, "2026-03-02 13:00:00", "view", "web", "mobile"),
        ("2", "2026-03-02 13:05:00", "click", "app", "mobile")],
    4: [("3", "2026-03-02 14:00:00", "search", "web", "tablet"), ("1", "2026-03-02 14:00:00", "share", "web", "desktop")],
}


def run_in_two_parts(spark, tmp_path, starter, *extra):
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    frames = []
    for fid in (1, 2):
        frames.append(delivery(spark, landing, fid, BATCHES[fid]))
    stream = streams.delivery_stream(spark, landing, files_per_batch=1)
    streams.run(starter, stream, *extra, out, ck)
    for fid in (3, 4):
        frames.append(delivery(spark, landing, fid, BATCHES[fid]))
    stream = streams.delivery_stream(spark, landing, files_per_batch=1)
    streams.run(starter, stream, *extra, out, ck)
    all_rows = frames[0]
    for f in frames[1:]:
        all_rows = all_rows.unionByName(f)
    return out, all_rows


def complete_counts(rows):
    keep = F.col("user_id").isNotNull() & F.col("action").isNotNull() & F.col("source").isNotNull() \
        & F.col("device_type").isNotNull()
    return rows.where(keep).groupBy("user_id", "action", "source", "device_type").agg(
        F.count(F.lit(1)).alias("action_count"))


def table(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_counts_survive_a_restart(spark, tmp_path):
    out, all_rows = run_in_two_parts(spark, tmp_path, streams.start_action_counts)
    assert table(streams.latest_counts(spark, out)) == table(complete_counts(all_rows))


def test_counts_are_read_from_the_last_merged_table_on(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "MERGE_EVERY", 3)
    out, all_rows = run_in_two_parts(spark, tmp_path, streams.start_action_counts)
    assert [p.name for p in (tmp_path / "out" / "merged").iterdir()] == ["batch_id=2"]
    counts = streams.latest_counts(spark, out)
    assert table(counts) == table(complete_counts(all_rows))
    assert not any("batch_id=0" in f or "batch_id=1/" in f for f in counts.inputFiles())


def test_top_actions_stay_exact_when_counts_overtake_each_other(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "MERGE_EVERY", 3)
    rng, rows, landing = random.Random(1), [], str(tmp_path / "landing")
    for fid in range(10):
        new = [(rng.choice(["1", "1", "2", " 2"]), "t", rng.choice("abcdefg"[fid % 3:]), rng.choice(["web", "app"]), "mobile") for _ in range(40)]
        delivery(spark, landing, fid, new)
        rows += new
        if fid in (3, 9):
            streams.run(streams.start_top_actions, streams.delivery_stream(spark, landing), str(tmp_path / "out"), str(tmp_path / "ck"))
            expected = top_k_per_group(complete_counts(spark.createDataFrame(rows, SCHEMA)), 3).select(
                "user_id", "source", "device_type", F.col("action").alias("top_action"), "action_count", "rank")
            assert table(streams.latest_top(spark, str(tmp_path / "out"))) == table(expected)
    assert len(list((tmp_path / "out" / "merged").iterdir())) == 3


def test_csv_ingest_takes_each_file_once_across_a_restart(spark, tmp_path, monkeypatch):
    """Made-up files, one of them long enough to be read in several blocks, and a run that stops halfway."""
    header, landing = "user_id,timestamp,action,source,device_type", tmp_path / "landing"
    landing.mkdir()
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")

    def go():
        streams.run(streams.start_csv_ingest, streams.csv_file_stream(spark, str(landing), files_per_batch=1), out, ck)

    try:
        (landing / "a.csv").write_text(header + "\n" + "".join(f"{i},2026-03-02 10:00:00,view,web,mobile\n" for i in range(3000)))
        (landing / "b.csv").write_text("no header\n1,2,3,4,5\n")
        stage_rows, calls = streams.csv_text.stage_rows, []

        def stops_once(rows):
            calls.append(1)
            if len(calls) == 2:
                raise RuntimeError("stopped")
            return stage_rows(rows)

        monkeypatch.setattr(streams.csv_text, "stage_rows", stops_once)
        with pytest.raises(StreamingQueryException, match="stopped"):
            go()
        (landing / "c.csv").write_text('device_type,user_id,timestamp,action,source\r\n"a, b",x,13/13/2026,click,app\r\n\r\n')
        go()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    staged = spark.read.parquet(f"{out}/staged")
    assert staged.count() == 3001 and staged.where("timestamp is not null").select("user_id").distinct().count() == 3000
    assert [tuple(r)[:5] for r in staged.where("timestamp is null").collect()] == [("x", None, "click", "app", "a, b")]
    assert [r.file_name.rsplit("/", 1)[1] for r in spark.read.parquet(f"{out}/rejected").collect()] == ["b.csv"]


def test_small_csv_files_share_a_batch(spark, tmp_path):
    """Made-up files: many small ones in one batch, and a limit in bytes that divides them."""
    (tmp_path / "landing").mkdir()
    for i in range(40):
        (tmp_path / "landing" / f"{i}.csv").write_text(f"user_id,timestamp,action,source,device_type\n{i},2026-03-02,view,web,mobile\n")
    for name, limit, divided in (("whole", {}, False), ("parts", {"bytes_per_batch": 20 * 75}, True)):
        stream = streams.csv_file_stream(spark, str(tmp_path / "landing"), **limit)
        streams.run(streams.start_csv_ingest, stream, str(tmp_path / name), str(tmp_path / f"{name}-ck"))
        staged = spark.read.parquet(f"{tmp_path}/{name}/staged")
        assert staged.count() == staged.select("user_id").distinct().count() == 40
        assert (staged.select("batch_id").distinct().count() > 1) == divided


def test_staging_takes_each_delivery_once_across_a_restart(spark, tmp_path):
    staged, rows = run_in_two_parts(spark, tmp_path, streams.start_staging)
    assert table(spark.read.parquet(staged).select("user_id", "action")) == table(rows.select("user_id", "action"))


def test_top_actions_survive_a_restart(spark, tmp_path):
    out, all_rows = run_in_two_parts(spark, tmp_path, streams.start_top_actions)
    expected = top_k_per_group(complete_counts(all_rows), 3).select(
        "user_id", "source", "device_type", F.col("action").alias("top_action"), "action_count", "rank")
    assert table(streams.latest_top(spark, out)) == table(expected)


def test_windowed_counts_drop_late_rows_across_a_restart(spark, tmp_path):
    start = datetime(2026, 3, 1, 0, 0)
    manifest = spark.createDataFrame(
        [(fid, start + timedelta(hours=fid)) for fid in BATCHES], "file_id long, received_at timestamp")
    low, high = 1772409600, 1774828799
    from functools import partial
    starter = partial(streams.start_windowed_counts, low=low, high=high)
    out, _ = run_in_two_parts(spark, tmp_path, starter, manifest)
    # Hand-worked: after deliveries 1 and 2 the greatest time is 12:00, so delivery 3's 08:10 row
    # (window ending 09:00, at or before 11:00) is late; every other used row is counted.
    got = sorted((r["window_start"].hour, r["action"], r["event_count"])
                 for r in streams.windowed_result(spark, out).collect())
    assert got == [(10, "click", 1), (10, "view", 3), (12, "click", 1), (13, "click", 1), (13, "view", 1),
                   (14, "search", 1), (14, "share", 1)]
    late = spark.read.parquet(f"{out}/late").collect()
    assert [(r["user_id"], r["timestamp"]) for r in late] == [("1", "2026-03-02 08:10:00")]


def test_windowed_counts_stop_at_an_unlisted_delivery_and_take_it_after_a_restart(spark, tmp_path):
    landing, out, ck = (str(tmp_path / name) for name in ("landing", "out", "ck"))
    delivery(spark, landing, 1, BATCHES[1])
    start, listed = datetime(2026, 3, 1), []

    def manifest():
        return spark.createDataFrame(listed, "file_id long, received_at timestamp")

    def go():
        stream = streams.delivery_stream(spark, landing, files_per_batch=1)
        streams.run(streams.start_windowed_counts, stream, manifest, out, ck, low=1772409600, high=1774828799)

    with pytest.raises(StreamingQueryException, match="1 deliveries are not in the manifest, such as 1"):
        go()
    listed.append((1, start))
    go()
    assert sum(r["event_count"] for r in streams.windowed_result(spark, out).collect()) == 4


def test_windows_are_written_in_few_files(spark, tmp_path):
    start = datetime(2026, 3, 2)
    delivery(spark, tmp_path / "landing", 1, [("1", f"{start + timedelta(hours=i)}", "view", "web", "mobile") for i in range(100)])
    manifest = spark.createDataFrame([(1, start)], "file_id long, received_at timestamp")
    out = str(tmp_path / "out")
    streams.run(streams.start_windowed_counts, streams.delivery_stream(spark, str(tmp_path / "landing")), manifest, out, str(tmp_path / "ck"),
                low=1772409600, high=1774828799)
    assert streams.windowed_result(spark, out).count() == 100
    assert len(list((tmp_path / "out" / "emitted" / "batch_id=0").glob("part-*"))) == 1


def test_rows_of_a_micro_batch_are_not_kept_in_memory(spark, tmp_path, monkeypatch):
    delivery(spark, tmp_path / "landing", 1, BATCHES[1])
    stream, kept = streams.delivery_stream(spark, str(tmp_path / "landing")), []
    persist = type(stream).persist
    monkeypatch.setattr(type(stream), "persist", lambda df, *level: kept.append(df.columns) or persist(df, *level))
    manifest = spark.createDataFrame([(1, datetime(2026, 3, 2))], "file_id long, received_at timestamp")
    streams.run(streams.start_windowed_counts, stream, manifest, str(tmp_path / "out"), str(tmp_path / "ck"), low=1772409600, high=1774828799)
    assert kept and not any("user_id" in columns for columns in kept)


@pytest.mark.parametrize("starter, latest", [(streams.start_action_counts, streams.latest_counts), (streams.start_top_actions, streams.latest_top)])
def test_a_repeated_batch_counts_once_and_no_counts_stay_in_memory(spark, tmp_path, monkeypatch, starter, latest):
    monkeypatch.setattr(streams, "MERGE_EVERY", 2)
    out, _ = run_in_two_parts(spark, tmp_path, starter)
    before = table(latest(spark, out))
    for name in ("3", ".3.crc"):  # as if the stream had stopped between its last output and the commit
        (tmp_path / "ck" / "commits" / name).unlink()
    streams.run(starter, streams.delivery_stream(spark, str(tmp_path / "landing")), out, str(tmp_path / "ck"))
    assert (tmp_path / "ck" / "commits" / "3").exists() and table(latest(spark, out)) == before
    assert not (tmp_path / "ck" / "state").exists()
