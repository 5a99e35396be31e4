"""Command line: run the whole report job.

    python -m logsieve report --input logs/ --staging staged/ --output report/

Reads the raw log (CSV files with a header by default, or Parquet), stages
it as typed Parquet, cleans it, writes each user's top actions per source
and device type as Parquet, and prints the first rows of the written
report. Works the same under ``spark-submit``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from logsieve.plans.report import activity_report, preview_report
from logsieve.sources.csv_text import lines_to_rows, read_csv_rows, read_text_files, rejected_files
from logsieve.sources.parquet import read_parquet
from logsieve.tables import LOG_FIELDS


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="logsieve", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="stage, clean and rank a raw interaction log")
    rep.add_argument("--input", required=True, help="folder or file of the raw log")
    rep.add_argument("--format", choices=("csv", "csv-text", "parquet"), default="csv",
                     help="csv: Spark's CSV reader; csv-text: each file bound by its own header, "
                          "rejecting files with a bad header; parquet: staged or split rows")
    rep.add_argument("--staging", required=True, help="where the typed log is staged (replaced)")
    rep.add_argument("--output", required=True, help="where the report is written (replaced)")
    rep.add_argument("--relative-error", type=float, default=0.01,
                     help="rank error of the median and quartiles; 0 for exact statistics")
    rep.add_argument("--top", type=int, default=3, help="actions kept per user, source and device")
    rep.add_argument("--preview", type=int, default=20, help="report rows to print (0 for none)")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = spark or SparkSession.builder.appName("logsieve-report").getOrCreate()
    if args.format == "csv":
        raw = read_csv_rows(spark, args.input)
    elif args.format == "csv-text":
        lines, files = read_text_files(spark, args.input)
        raw = lines_to_rows(lines, files)
        for row in rejected_files(lines, files).select("file_id").join(files, "file_id").toLocalIterator():
            print(f"rejected for its header: {row['file_name']}", file=sys.stderr)
    else:
        raw = read_parquet(spark, args.input).select(*LOG_FIELDS)
    activity_report(raw, args.staging, args.output, input_path=args.input,
                    relative_error=args.relative_error, k=args.top)
    if args.preview > 0:
        for row in preview_report(spark, args.output, args.preview).collect():
            print("\t".join("" if v is None else str(v) for v in row))
    return 0


if __name__ == "__main__":
    sys.exit(main())
