"""Compaction keeps every row, ends with few files, changes nothing twice and survives a failure midway."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from encore.sources import compaction
from encore.sources.compaction import compact_table


def scattered(spark, path, files=6):
    rows = spark.range(600).select(F.when(F.col("id") % 7 != 0, F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 3).cast("int")))
                                   .alias("day"), (F.col("id") % 50).alias("n"), F.lit("x y").alias("text"))
    rows.repartition(files).write.partitionBy("day").parquet(path)
    return rows_of(spark, path)


def rows_of(spark, path):
    spark.catalog.refreshByPath(path)
    return Counter(map(tuple, spark.read.parquet(path).select("day", "n", "text").collect()))


def data_names(path):
    return sorted(os.path.join(d, f) for d, _, names in os.walk(path) if "_compaction" not in d for f in names if f.endswith(".parquet"))


def test_small_partitions_become_one_file(spark, scratch_dir):
    path = os.path.join(scratch_dir, "compact_small")
    rows = scattered(spark, path)
    got = compact_table(spark, path, "day").collect()
    assert {r["files_before"] for r in got} == {6} and {r["files_after"] for r in got} == {1}
    assert sum(r["rows"] for r in got) == 600 and None in {r["day"] for r in got}
    assert rows_of(spark, path) == rows
    names = data_names(path)
    assert {(r["files_before"], r["files_after"]) for r in compact_table(spark, path, "day").collect()} == {(1, 1)}
    assert data_names(path) == names


def test_files_of_target_size_stay(spark, scratch_dir):
    path = os.path.join(scratch_dir, "compact_large")
    rows = scattered(spark, path)
    size = max(os.path.getsize(f) for f in data_names(path))
    got = compact_table(spark, path, "day", target=2 * size).collect()
    assert all(1 <= r["files_after"] < 6 for r in got) and rows_of(spark, path) == rows
    names = data_names(path)
    compact_table(spark, path, "day", target=2 * size)
    assert data_names(path) == names


@pytest.mark.parametrize("steps", range(1, 8))
def test_a_run_that_fails_midway_loses_nothing(spark, scratch_dir, monkeypatch, steps):
    path = os.path.join(scratch_dir, f"compact_failing_{steps}")
    rows = scattered(spark, path, files=3)
    move, done = compaction._Folders.move, []

    def fail_later(self, old, new):
        if len(done) == steps:
            raise OSError("made-up failure while folders are exchanged")
        done.append(old)
        move(self, old, new)

    with monkeypatch.context() as broken:
        broken.setattr(compaction._Folders, "move", fail_later)
        with pytest.raises(OSError):
            compact_table(spark, path, "day")
    # Meanwhile a stream goes on writing.
    late = spark.createDataFrame([("2024-01-01", 99, "late")], "day string, n long, text string").withColumn("day", F.col("day").cast("date"))
    late.write.mode("append").partitionBy("day").parquet(path)
    compact_table(spark, path, "day")
    assert rows_of(spark, path) == rows + Counter(map(tuple, late.collect()))
    assert len(data_names(path)) == 4


def test_tables_of_file_sinks_are_refused(spark, scratch_dir):
    path = os.path.join(scratch_dir, "compact_sink")
    os.makedirs(os.path.join(path, "_spark_metadata"))
    with pytest.raises(ValueError, match="copy"):
        compact_table(spark, path, "day")
