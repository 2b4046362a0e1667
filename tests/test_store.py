"""Result tables replace their contents, and an empty result is still a readable table."""

from __future__ import annotations

import os

from encore.sources.files import read_chart_csv, write_chart_csv
from encore.sources.store import ResultStore


def test_overwrite_and_empty_write(spark, scratch_dir):
    store = ResultStore(os.path.join(scratch_dir, "store"))
    store.write(spark.createDataFrame([(1, "a"), (2, "b")], "n int, s string"), "t")
    store.write(spark.createDataFrame([(3, "c")], "n int, s string"), "t")
    assert [tuple(r) for r in store.read(spark, "t").collect()] == [(3, "c")]
    store.write(spark.createDataFrame([], "n int, s string"), "t")
    again = store.read(spark, "t")
    assert again.count() == 0 and again.columns == ["n", "s"]


def test_csv_export_round_trip_keeps_text_exact(spark, scratch_dir):
    rows = [("0100", " 5 ", 'say "hi", ok', None), ("1e3", "", "x\ty", "z")]  # invented values
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    path = os.path.join(scratch_dir, "export")
    write_chart_csv(df.select("d", "c", "b", "a"), path, files=2)
    back = read_chart_csv(spark, path, columns=["a", "b", "c", "d"])
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(
        [("0100", " 5 ", 'say "hi", ok', None), ("1e3", None, "x\ty", "z")], key=repr)


def test_csv_files_with_different_column_orders(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "mixed_orders")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part-1.csv"), "w", encoding="utf-8") as fh:
        fh.write('a,b,c\n1,2,3\n4,"x, ""y""",\n')
    with open(os.path.join(folder, "part-2.csv"), "w", encoding="utf-8") as fh:
        fh.write("c,a,extra,b\n30,10,zz,20\n")
    got = sorted(map(tuple, read_chart_csv(spark, folder, columns=["a", "b", "c"]).collect()), key=repr)
    assert got == sorted([("1", "2", "3"), ("4", 'x, "y"', None), ("10", "20", "30")], key=repr)
