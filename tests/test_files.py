import pytest
from pyspark.sql import functions as F

from logsieve.sources import parquet
from logsieve.sources.parquet import check_separate_paths, read_parquet, write_parquet


def test_overwrite_replaces(spark, tmp_path):
    path = str(tmp_path / "t")
    write_parquet(spark.range(3), path)
    write_parquet(spark.range(2).selectExpr("id as other"), path)
    back = read_parquet(spark, path)
    assert back.columns == ["other"] and back.count() == 2


def test_a_write_that_fails_halfway_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "t")
    write_parquet(spark.range(5), path)
    for _ in range(2):
        rows = spark.range(0, 1000, 1, 8).select(F.when(F.col("id") == 900, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
        with pytest.raises(Exception, match="stop"):
            write_parquet(rows, path)
        assert read_parquet(spark, path).count() == 5
    write_parquet(spark.range(7), path)
    assert read_parquet(spark, path).count() == 7


def test_a_run_cut_off_between_the_renames_loses_no_table(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    write_parquet(spark.range(5), path)
    move, moves = parquet._Places.move, []

    def stops(places, source, target):
        moves.append(target)
        if len(moves) == stop:
            raise KeyboardInterrupt
        move(places, source, target)

    for stop, rows in ((1, 5), (2, 6), (3, 6)):
        moves.clear()
        monkeypatch.setattr(parquet._Places, "move", stops)
        with pytest.raises(KeyboardInterrupt):
            write_parquet(spark.range(6), path)
        monkeypatch.setattr(parquet._Places, "move", move)
        assert read_parquet(spark, path).count() == rows
        write_parquet(spark.range(5), path)
        assert spark.read.parquet(path).count() == 5


def test_a_table_can_be_rewritten_from_itself(spark, tmp_path):
    path = str(tmp_path / "t")
    write_parquet(spark.range(5), path)
    write_parquet(read_parquet(spark, path).where("id > 2"), path)
    assert [r.id for r in read_parquet(spark, path).orderBy("id").collect()] == [3, 4]
    assert sorted(p.name for p in tmp_path.iterdir()) == [".t.spare", "t"]


@pytest.mark.parametrize("paths", [
    {"input": "/a/b", "staging": "/a/b"},
    {"input": "/a/b", "staging": "file:///a/b"},
    {"input": "/a/b", "staging": "/a/b/c"},
    {"staging": "file:/x/y/", "output": "/x/y/z"},
])
def test_equal_or_nested_paths_are_rejected(spark, paths):
    with pytest.raises(ValueError):
        check_separate_paths(**paths)


def test_separate_paths_pass(spark):
    check_separate_paths(input="/a/b", staging="/a/bc", output="/a/d")


def test_whole_job_rerun_gives_the_same_report(spark, small_tables, duck, tmp_path):
    from logsieve import tables
    from logsieve.plans.report import activity_report
    from logsieve.plans.sql import reference_sql

    raw = tables.raw_log(spark, small_tables)
    first = sorted(tuple(r) for r in activity_report(
        raw, str(tmp_path / "staged"), str(tmp_path / "report"), relative_error=0.0).collect())
    again = sorted(tuple(r) for r in activity_report(
        raw, str(tmp_path / "staged"), str(tmp_path / "report"), relative_error=0.0).collect())
    assert first == again == sorted(duck.sql(reference_sql("activity_report_exact")).fetchall())
    staged = read_parquet(spark, str(tmp_path / "staged"))
    assert dict(staged.dtypes)["timestamp"] == "timestamp" and staged.count() == raw.count()


def test_whole_job_rejects_nested_paths_before_writing(spark, small_tables, tmp_path):
    from logsieve import tables
    from logsieve.plans.report import activity_report

    with pytest.raises(ValueError):
        activity_report(tables.raw_log(spark, small_tables), str(tmp_path / "out"),
                        str(tmp_path / "out" / "report"))
    assert not (tmp_path / "out").exists()


def test_preview_reads_the_written_report(spark, tmp_path):
    from logsieve.plans.report import preview_report

    rows = [("10", "web", "desktop", "view", 1), ("1", "web", "desktop", "view", 2),
            ("1", "app", "mobile", "click", 5), ("2", "web", "tablet", "share", 1)]
    write_parquet(spark.createDataFrame(
        rows, "user_id string, source string, device_type string, top_action string, action_count long"),
        str(tmp_path / "report"))
    got = [tuple(r) for r in preview_report(spark, str(tmp_path / "report"), n=3).collect()]
    assert got == [(1, "1", "app", "mobile", "click", 5), (2, "1", "web", "desktop", "view", 2),
                   (3, "10", "web", "desktop", "view", 1)]


def test_command_line_report(spark, tmp_path, capsys):
    from logsieve.__main__ import main

    folder = tmp_path / "logs"
    folder.mkdir()
    # Made-up log lines for the test.
    (folder / "part1.csv").write_text(
        "user_id,timestamp,action,source,device_type\n"
        "1,2026-03-02 10:00:00,click,web,désktop\n"
        "1,2026-03-02 10:05:00,click,web,desktop\n"
        "1,2026-13-02 10:05:00,view,web,desktop\n"
        "2,2026-03-02 11:00:00,view,app,\n", encoding="utf-8")
    code = main(["report", "--input", str(folder), "--staging", str(tmp_path / "staged"),
                 "--output", str(tmp_path / "report"), "--relative-error", "0"], spark=spark)
    assert code == 0
    printed = capsys.readouterr().out.strip().splitlines()
    assert printed == ["1\t1\tweb\tdesktop\tclick\t2", "2\t1\tweb\tdesktop\tview\t1"]


def test_command_line_binds_each_file_by_its_header(spark, tmp_path, capsys):
    from logsieve.__main__ import main

    folder = tmp_path / "landing"
    folder.mkdir()
    # Made-up landed files for the test: one with reordered columns, one with a bad header.
    (folder / "a.csv").write_text("user_id,action,timestamp,source,device_type\n"
                                  "5,view,2026-03-02 10:00:00,web,mobile\n", encoding="utf-8")
    (folder / "b.csv").write_text("User_ID,Timestamp,Action,Source,Device_Type\n"
                                  "6,2026-03-02 10:00:00,view,web,mobile\n", encoding="utf-8")
    main(["report", "--input", str(folder), "--format", "csv-text", "--staging", str(tmp_path / "s"),
          "--output", str(tmp_path / "r"), "--relative-error", "0"], spark=spark)
    said = capsys.readouterr()
    assert said.out.strip().splitlines() == ["1\t5\tweb\tmobile\tview\t1"]
    rejected = [line for line in said.err.splitlines() if line.startswith("rejected for its header: ")]
    assert [line.rsplit("/", 1)[1] for line in rejected] == ["b.csv"]
