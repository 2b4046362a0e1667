"""Few large files in place of the many small ones that streams leave in partitioned Parquet tables.

No row can get lost on the way: the compacted files are written and counted
beside the table first, and then each partition folder is exchanged by renaming.
The next run finishes an exchange that broke off. Replaced folders stay in
`_compaction` inside the table, which readers skip, until its owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators.joins import broadcast_if_small
from encore.sources.workspace import materialize

TARGET_BYTES = 128 << 20


class _Folders:
    """Renames and listings in whatever file system holds the table."""

    def __init__(self, spark: SparkSession, table: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(table).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, path: str) -> list[str]:
        return [s.getPath().getName() for s in self._fs.listStatus(self._path(path))] if self.exists(path) else []

    def make(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def move(self, old: str, new: str) -> None:
        if not self._fs.rename(self._path(old), self._path(new)):
            raise OSError(f"could not rename {old} to {new}")


def data_files(spark: SparkSession, table: str, by: str) -> DataFrame:
    """(by, folder, file, bytes, rows) of every data file, read from file footers only."""
    where = F.col("_metadata.file_path")
    return (spark.read.parquet(table).select(by, where.alias("path"), F.col("_metadata.file_size").alias("bytes"))
            .groupBy(by, "path").agg(F.first("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"))
            .select(by, F.element_at(F.split("path", "/"), -2).alias("folder"),
                    F.element_at(F.split("path", "/"), -1).alias("file"), "bytes", "rows"))


def _plan(files: DataFrame, target: int) -> DataFrame:
    """The small files of partitions that have several, each with the number of the `pack` it goes into.

    In order of size, a pack is closed once it has reached the target size.
    """
    small = files.where(F.col("bytes") < target)
    own = Window.partitionBy("folder")
    before = F.sum("bytes").over(own.orderBy("bytes", "file").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("bytes")
    return (small.withColumn("pack", F.floor(before / F.lit(target)))
            .withColumn("alone", F.count(F.lit(1)).over(Window.partitionBy("folder", "pack")) == 1)
            .where(~F.col("alone")).select("folder", "file", "pack", "rows"))


def _finish(folders: _Folders, table: str, run: str, folder: str, rewritten: set[str]) -> None:
    """Let a partition's new folder take the place of the one that was moved aside.

    Files that were not rewritten, large ones and those that landed meanwhile, move over.
    """
    for name in folders.names(f"{run}/replaced/{folder}"):
        if name not in rewritten and not name.startswith((".", "_")):
            folders.move(f"{run}/replaced/{folder}/{name}", f"{run}/rows/{folder}/{name}")
    if not folders.exists(f"{table}/{folder}"):
        folders.move(f"{run}/rows/{folder}", f"{table}/{folder}")
        return
    # A writer made the folder anew. The mark of a whole exchange is that `rows` no longer has the folder.
    for name in folders.names(f"{run}/rows/{folder}"):
        folders.move(f"{run}/rows/{folder}/{name}", f"{table}/{folder}/{name}")
    folders.make(f"{run}/done")
    folders.move(f"{run}/rows/{folder}", f"{run}/done/{folder}")


def _rewritten(plan: DataFrame) -> Iterable[tuple[str, set[str]]]:
    """The rewritten files, one partition at a time."""
    for row in plan.groupBy("folder").agg(F.collect_set("file").alias("files")).toLocalIterator():
        yield row["folder"], set(row["files"])


def finish_broken_runs(spark: SparkSession, table: str) -> None:
    """Complete the exchanges that an earlier run had begun when it failed."""
    folders = _Folders(spark, table)
    for name in folders.names(f"{table}/_compaction"):
        run = f"{table}/_compaction/{name}"
        begun = set(folders.names(f"{run}/replaced")) & set(folders.names(f"{run}/rows"))
        if begun:
            plan = spark.read.parquet(f"{run}/plan")
            for folder, files in _rewritten(plan.where(F.col("folder").isin(sorted(begun)))):
                _finish(folders, table, run, folder, files)


def _compact_once(spark: SparkSession, table: str, by: str, target: int) -> bool:
    run = f"{table}/_compaction/{uuid.uuid4().hex}"
    plan = _plan(data_files(spark, table, by), target)
    plan.write.parquet(f"{run}/plan")
    plan = spark.read.parquet(f"{run}/plan")
    packs = plan.select("folder", "pack").distinct().count()
    if not packs:
        return False
    rows = spark.read.parquet(table)
    path = F.split(F.col("_metadata.file_path"), "/")
    # The path goes with the rows only as far as the join.
    own = rows.select("*", F.element_at(path, -2).alias("_folder"), F.element_at(path, -1).alias("_file"))
    chosen = broadcast_if_small(plan.select(F.col("folder").alias("_folder"), F.col("file").alias("_file"), F.col("pack").alias("_pack")))
    (own.join(chosen, ["_folder", "_file"]).repartition(packs, "_folder", "_pack").select(*rows.columns)
     .write.partitionBy(by).parquet(f"{run}/rows"))
    counted = data_files(spark, f"{run}/rows", by).groupBy("folder").agg(F.sum("rows").alias("written"))
    wrong = (plan.groupBy("folder").agg(F.sum("rows").alias("read")).join(counted, "folder", "full")
             .where(~F.col("read").eqNullSafe(F.col("written"))))
    if not wrong.isEmpty():
        raise RuntimeError(f"compacted files of {table} do not hold the rows of the old ones; the table was left as it is")
    folders = _Folders(spark, table)
    folders.make(f"{run}/replaced")
    for folder, files in _rewritten(plan):
        folders.move(f"{table}/{folder}", f"{run}/replaced/{folder}")
        _finish(folders, table, run, folder, files)
    return True


def compact_table(spark: SparkSession, table: str, by: str, target: int = TARGET_BYTES) -> DataFrame:
    """Merge the small files of a Parquet table partitioned by `by`; returns (by, rows, files_before, files_after).

    Files below `target` bytes are merged into files of about that size until no
    partition has two that could still be merged, so a second run changes nothing
    and a partition smaller than the target ends as one file. Rows that arrive
    during the run stay. One compaction of a table at a time. A folder that a
    stream's file sink writes has a log of its files and cannot be changed under
    it: copy such a table first.
    """
    if _Folders(spark, table).exists(f"{table}/_spark_metadata"):
        raise ValueError(f"{table} belongs to a streaming file sink, whose log names its files; compact a copy")
    finish_broken_runs(spark, table)
    counts = lambda: data_files(spark, table, by).groupBy(by, "folder").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"))
    before = materialize(counts(), "files_before")
    while _compact_once(spark, table, by, target):
        spark.catalog.refreshByPath(table)
    after = materialize(counts(), "files_after").select("folder", F.col("files").alias("files_after"))
    return before.join(after, "folder").select(by, "rows", F.col("files").alias("files_before"), "files_after")
