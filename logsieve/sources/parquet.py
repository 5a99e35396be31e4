"""Parquet reading and writing, and the path rules of the staged pipeline."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


class _Places:
    """Where versions of a table lie: in place, beside it as the spare, and set aside during a switch."""

    def __init__(self, spark: SparkSession, path: str):
        path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.table = path_of(path)
        self.files = self.table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.spare, self.aside = (path_of(self.table.getParent(), f".{self.table.getName()}.{x}") for x in ("spare", "aside"))

    def cut_off(self) -> bool:
        """Whether a run stopped after it set the old table aside and before the new one, now the spare, took its place."""
        return not self.files.exists(self.table) and self.files.exists(self.aside)

    def move(self, source, target) -> None:
        if not self.files.rename(source, target):
            raise OSError(f"cannot move {source.toString()} to {target.toString()}")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with its stored schema, also if a run of write_parquet stopped before its last step."""
    places = _Places(spark, path)
    return spark.read.parquet(places.spare.toString() if places.cut_off() else path)


def write_parquet(df: DataFrame, path: str) -> str:
    """Write unpartitioned Parquet to path, replacing whatever was there once the new table is complete.

    The new table is written beside the old one, as ``.<name>.spare``, and two
    renames then switch them. If the write fails, the old table is still in
    place, whole; df may even read from path. The replaced table stays as the
    spare, from which it can be taken back, until the next write puts its own
    data there, so there are never more than two. A run that stops between the
    renames is completed by the next write, and read_parquet finds its table.
    The file system must be able to rename folders in one step, as HDFS and
    local disks are; one run at a time may write to a path.
    """
    places = _Places(df.sparkSession, path)
    if places.cut_off():
        places.move(places.spare, places.table)
    if places.files.exists(places.aside):
        places.move(places.aside, places.spare)
    df.write.mode("overwrite").parquet(places.spare.toString())
    replaces = places.files.exists(places.table)
    if replaces:
        places.move(places.table, places.aside)
    places.move(places.spare, places.table)
    if replaces:
        places.move(places.aside, places.spare)
    return path


def _normal(path: str) -> str:
    """The full path with its file system, as the session resolves it."""
    context = SparkSession.active().sparkContext
    where = context._jvm.org.apache.hadoop.fs.Path(path)
    full = where.getFileSystem(context._jsc.hadoopConfiguration()).makeQualified(where).toUri()
    return f"{full.getScheme()}://{full.getAuthority() or ''}{posixpath.normpath(full.getPath())}/"


def check_separate_paths(**paths: str) -> None:
    """Reject paths that are equal or nested in one another.

    The pipeline overwrites its staging and output folders, so neither may
    be, contain, or lie inside the input or each other.
    """
    items: Sequence[tuple[str, str]] = [(k, _normal(v)) for k, v in paths.items()]
    for i, (a, pa) in enumerate(items):
        for b, pb in items[i + 1:]:
            if pa.startswith(pb) or pb.startswith(pa):
                raise ValueError(f"{a} path {paths[a]!r} and {b} path {paths[b]!r} "
                                 "must not be equal or nested")
