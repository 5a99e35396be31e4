import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from logsieve.sources import csv_text

HEADER = "user_id,timestamp,action,source,device_type"


def files_and_lines(spark, files: dict[int, list[str]]):
    lines = [(fid, i + 1, line) for fid, content in files.items() for i, line in enumerate(content)]
    lines_df = spark.createDataFrame(lines, "file_id long, line_no long, line string")
    files_df = spark.createDataFrame([(fid,) for fid in files], "file_id long")
    return lines_df, files_df


def brute_force_rows(files: dict[int, list[str]]):
    """Rows by the same rules, using Python's csv module for field splitting."""
    out = []
    names = ["user_id", "timestamp", "action", "source", "device_type"]
    for content in files.values():
        if not content:
            continue
        header = content[0].removeprefix("\ufeff").removesuffix("\r")
        cols = header.split(",")
        if sorted(cols) != sorted(names) or len(cols) != 5:
            continue
        for line in content[1:]:
            text = line.removesuffix("\r")
            if text == "" or text == header:
                continue
            fields = next(csv.reader(io.StringIO(text)))
            row = []
            for n in names:
                i = cols.index(n)
                v = fields[i] if i < len(fields) else None
                row.append(v if v != "" else None)
            out.append(tuple(row))
    return sorted(out, key=repr)


# Made-up file contents for the test, covering each defect a collector produces.
FILES = {
    1: [HEADER, '7,2026-03-02 10:00:00,view,web,desktop', '', HEADER, '8,2026-03-02,click,app,"desktop, touch"\r',
        '"9","2026-03-03 01:00:00","share","app",""', '10,x,view', '11,y,view,web,mobile,extra,more',
        ' 12 ,NULL,view,web,mobile'],
    2: ["\ufeff" + HEADER, "1,2026-03-04 00:00:00,view,web,tablet"],
    3: ["user_id,action,timestamp,source,device_type", "5,click,2026-03-05 00:00:00,web,mobile"],
    4: ["User_ID,Timestamp,Action,Source,Device_Type", "6,2026-03-05 00:00:00,view,web,mobile"],
    5: ["17,2026-03-12 16:00:08,view,app,desktop", "18,2026-03-12 16:00:09,view,app,desktop"],
    6: [],
}


def test_rows_match_python_csv(spark):
    lines, files = files_and_lines(spark, FILES)
    got = sorted((tuple(r) for r in csv_text.lines_to_rows(lines, files).collect()), key=repr)
    assert got == brute_force_rows(FILES)


def split_left_to_right(line: str) -> list[str | None]:
    """Fields of a line, reading one character at a time."""
    raw, inside = [""], False
    for c in line:
        inside ^= c == '"'
        if c == "," and not inside:
            raw.append("")
        else:
            raw[-1] += c
    values = [(f[1:-1] if len(f) > 1 and f[-1] == '"' else f[1:]).replace('""', '"') if f[:1] == '"' else f for f in raw]
    return [v or None for v in values]


def test_any_quotes_match_a_plain_splitter(spark):
    """Made-up lines: unclosed, doubled and stray quotes, very many of them, and unusual line ends inside quotes."""
    rng = random.Random(4)
    lines = ['1,2026-03-02,"view,web,desktop', '"', '""', '"""', ',"",,"a""b",', 'a"b,c"d,e', '"x\u2028,y",z', '"a,b"c,d', ' "a,b" ,c',
             '"' * 40_000 + ",end", ('"a,b",' * 20_000) + '"', 'x"' * 40_001 + ",y,z"]
    lines += ["".join(rng.choices(['"', ",", "a", " ", "\r"], k=rng.randint(1, 14))) for _ in range(500)]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    fields = F.transform(csv_text.split_fields(F.col("line")), csv_text.field_value)
    got = {r.i: r.fields for r in df.select("i", fields.alias("fields")).collect()}
    assert [i for i, line in enumerate(lines) if got[i] != split_left_to_right(line)] == []


def test_validation_counts(spark):
    lines, files = files_and_lines(spark, FILES)
    got = {r["file_id"]: tuple(r)[1:] for r in csv_text.validate_files(lines, files).collect()}
    assert got[1] == ("ok", 6, 1, 1, 1, 1)
    assert got[2][0] == "ok"
    assert got[3][0] == "reordered"
    assert got[4][0] == "bad"
    assert got[5] == ("bad", 1, 0, 0, 0, 0)
    assert got[6] == ("bad", 0, 0, 0, 0, 0)


def test_quarantine_reasons(spark):
    lines, files = files_and_lines(spark, FILES)
    got = sorted((r["file_id"], r["line_no"], r["reason"]) for r in csv_text.quarantined_lines(lines, files).collect())
    assert got == [(1, 3, "blank"), (1, 4, "header_repeat"), (4, 1, "rejected_file"), (4, 2, "rejected_file"),
                   (5, 1, "rejected_file"), (5, 2, "rejected_file")]


def test_read_text_files_round_trip(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    for fid in (1, 2, 3):
        (folder / f"f{fid}.csv").write_text("\n".join(FILES[fid]) + "\n", encoding="utf-8")
    lines, files = csv_text.read_text_files(spark, str(folder))
    got = sorted((tuple(r) for r in csv_text.lines_to_rows(lines, files).collect()), key=repr)
    assert got == brute_force_rows({k: FILES[k] for k in (1, 2, 3)})


def test_large_files_are_read_in_blocks_with_their_line_numbers(spark, tmp_path):
    texts = {"long": "".join(f"line {i}" + "x" * (i % 90) + "\n" for i in range(3000)),
             "blank_end": "a\r\n\n\n", "open_end": "a\nb", "empty": ""}
    for name, text in texts.items():
        (tmp_path / f"{name}.csv").write_text(text, encoding="utf-8", newline="")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines, files = csv_text.read_text_files(spark, str(tmp_path))
        got = {(r["file_name"].rsplit("/", 1)[1], r["line_no"], r["line"]) for r in lines.join(files, "file_id").collect()}
        assert lines.select("line").rdd.getNumPartitions() > 4
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert files.count() == 3  # Spark passes over the empty one
    assert got == {(f"{name}.csv", i, line) for name, text in texts.items()
                   for i, line in enumerate(text.removesuffix("\n").split("\n") if text else [], 1)}


def brute_force_validation(files: dict[int, list[str]]):
    """(header_status, data, blank, short, long, header repeats) per file by the same rules."""
    names = ["user_id", "timestamp", "action", "source", "device_type"]
    out = {}
    for fid, content in files.items():
        if not content:
            out[fid] = ("bad", 0, 0, 0, 0, 0)
            continue
        header = content[0].removeprefix("\ufeff").removesuffix("\r")
        cols = header.split(",")
        status = "ok" if header == ",".join(names) else (
            "reordered" if len(cols) == 5 and sorted(cols) == sorted(names) else "bad")
        data = blank = short = long_ = repeats = 0
        for line in content[1:]:
            text = line.removesuffix("\r")
            if text == "":
                blank += 1
            elif text == header:
                repeats += 1
            else:
                data += 1
                n = len(next(csv.reader(io.StringIO(text))))
                short += n < 5
                long_ += n > 5
        out[fid] = (status, data, blank, short, long_, repeats)
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_real_landed_files_match_python_csv(spark, data_dir, which):
    from pyspark.sql import functions as F

    from logsieve import tables

    folder = f"{data_dir}/{which}"
    files_df = tables.landed_files(spark, folder).where(F.col("layout") == "csv_text").select("file_id")
    lines_df = tables.log_lines(spark, folder).join(files_df, "file_id")
    content: dict[int, list[str]] = {r["file_id"]: [] for r in files_df.collect()}
    for r in sorted(lines_df.collect(), key=lambda r: (r["file_id"], r["line_no"])):
        content[r["file_id"]].append(r["line"])
    got = sorted((tuple(r) for r in csv_text.lines_to_rows(lines_df, files_df).collect()), key=repr)
    assert got == brute_force_rows(content)
    checked = {r["file_id"]: tuple(r)[1:] for r in csv_text.validate_files(lines_df, files_df).collect()}
    assert checked == brute_force_validation(content)


def test_one_trailing_carriage_return_is_dropped(spark):
    df = spark.createDataFrame([("a\r\r",), ("b\r",), ("c",)], "line string")
    out = df.select(csv_text.without_line_end(df.line)).collect()
    assert [r[0] for r in out] == ["a\r", "b", "c"]
