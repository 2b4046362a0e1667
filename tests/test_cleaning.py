"""Row filters and casts used before aggregation."""

from __future__ import annotations

from pyspark.sql import functions as F

from encore.functions.text import lenient_long, streams_as_long
from encore.operators import cleaning as cl


def test_numeric_text_rules(spark):
    values = ["1", "1.5", "-1", ".5", "5.", "1e3", " 5", "", "5\n", "0100", None, "12345678901234567890"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    kept = [r["s"] for r in cl.keep_numeric_text(df, ["s"]).collect()]
    assert kept == ["1", "1.5", "0100", "12345678901234567890"]
    rejected = [r["s"] for r in cl.reject_numeric_text(df, ["s"]).collect()]
    assert rejected == ["-1", ".5", "5.", "1e3", " 5", "", "5\n"]


def test_casts_truncate_before_summing(spark):
    df = spark.createDataFrame([("100.9",), ("7",), ("12345678901234567890",)], "s string")
    assert [r[0] for r in df.select(streams_as_long("s")).collect()] == [100, 7, None]
    lenient = spark.createDataFrame([(" 1e3 ",), ("-5",), ("NaN",), ("inf",), ("2.9",), ("1e30",), ("x",)], "s string")
    assert [r[0] for r in lenient.select(lenient_long("s")).collect()] == [1000, -5, None, None, 2, None, None]


def test_null_prefix_and_coerce(spark):
    df = spark.createDataFrame([("a", "2020-01"), (None, "2020"), ("c", "1999"), ("d", None)], "k string, d string")
    assert [r["k"] for r in cl.require_not_null(df, ["k", "d"]).collect()] == ["a", "c"]
    assert [r["d"] for r in cl.filter_prefix(df, "d", "2020").collect()] == ["2020-01", "2020"]
    out = cl.coerce_columns(df, {"key": F.upper("k"), "year": F.substring("d", 1, 4).try_cast("int")})
    assert out.columns == ["key", "year"] and out.first()["year"] == 2020
