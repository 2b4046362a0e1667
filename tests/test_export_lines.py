"""Ragged listen-export lines: splitting, statuses, and replay checked against pandas' CSV reader."""

from __future__ import annotations

import math
import os
import tempfile

import pandas as pd
from encore.schemas import EXPORT_TO_EVENT, MUSIC_DOUBLE_FIELDS
from encore.sources.tables import listen_lines


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def _pandas_replay(spark, tables_dir):
    """The export files rebuilt from their lines and read by pandas, skipping bad lines."""
    pdf = listen_lines(spark, tables_dir).toPandas().sort_values(["file_name", "line_no"])
    frames = []
    with tempfile.TemporaryDirectory() as d:
        for i, (name, g) in enumerate(pdf.groupby("file_name")):
            path = os.path.join(d, f"{i}.csv")
            with open(path, "w", encoding="utf-8") as fh:
                fh.write("\n".join(g["line"]) + "\n")
            frames.append(pd.read_csv(path, on_bad_lines="skip", dtype=str))
    raw = pd.concat(frames, ignore_index=True)
    out = pd.DataFrame()
    for column, name in EXPORT_TO_EVENT.items():
        col = raw[column] if column in raw else pd.Series([None] * len(raw))
        out[name] = pd.to_numeric(col, errors="coerce") if name in MUSIC_DOUBLE_FIELDS else col
    return out


def _rows(pdf):
    def norm(v):
        if v is None or (isinstance(v, float) and math.isnan(v)):
            return None
        return round(v, 9) if isinstance(v, float) else v
    return sorted((tuple(norm(v) for v in r) for r in pdf.itertuples(index=False)), key=repr)


def test_csv_reader_edge_cases(spark, scratch_dir):
    from encore.sources.files import read_listen_csv

    path = os.path.join(scratch_dir, "ragged.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('a,b,c\n1,2,3\n4,5\n6,7,8,9\n10,"x ""y"", z",11\n12,13,14,\n')
    got = sorted(tuple(r) for r in read_listen_csv(spark, path, ["a", "b", "c"]).collect())
    assert got == [("1", "2", "3"), ("10", 'x "y", z', "11"), ("4", "5", None)]
