"""CSV and JSON readers for exported and fetched files.

Chart exports are read as text by header name and never typed by inference:
inference turns large stream counts into doubles that print with an exponent
and then fail validation. Doubled quotes inside quoted fields are read as one
quote, so a title holding commas or quotes never shifts the columns.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.schemas import CHART_COLUMNS, CHART_PAYLOAD_SCHEMA

CSV_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
}


def file_headers(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """(file, header): the first line of every file under `path`, found on the executors.

    The first line is the earliest row of the split that starts at offset 0.
    """
    lines = (spark.read.text(path)
             .select(F.input_file_name().alias("file"), F.input_file_block_start().alias("start"),
                     F.monotonically_increasing_id().alias("row"), F.col("value").alias("line")))
    return lines.where(F.col("start") == 0).groupBy("file").agg(F.min_by("line", "row").alias("header"))


def read_chart_csv(spark: SparkSession, path: str | list[str], columns: list[str] | None = None,
                   multi_line: bool = False) -> DataFrame:
    """Chart rows from CSV files with a header, every column nullable text.

    Columns are chosen by each file's own header, so files may hold them in
    different orders and carry extra columns: files are grouped by header
    layout (a handful of layouts, listed with their files) and each group is
    read by name. An empty field reads as null; nothing is trimmed, typed or
    dropped, so repeated rows stay repeated.
    """
    wanted = columns or CHART_COLUMNS
    layouts = (file_headers(spark, path).groupBy("header")
               .agg(F.collect_list("file").alias("files")).collect())
    # Spark reports file names as encoded URIs, and reads them as plain paths.
    groups = [path] if len(layouts) <= 1 else [[unquote(f) for f in row["files"]] for row in layouts]
    parts = []
    for files in groups:
        raw = (spark.read.options(**CSV_READ_OPTIONS)
               .option("multiLine", "true" if multi_line else "false")
               .csv(files))
        present = set(raw.columns)
        parts.append(raw.select([
            (F.nullif(F.col(f"`{c}`"), F.lit("")) if c in present else F.lit(None).cast("string")).alias(c)
            for c in wanted
        ]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_chart_csv(df: DataFrame, path: str, files: int | None = None, mode: str = "overwrite") -> None:
    """Write rows as CSV with a header; nulls become empty fields, inner quotes are doubled."""
    out = df.repartition(files) if files else df
    (out.write.mode(mode)
     .option("header", "true").option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("emptyValue", "").csv(path))


def read_listen_csv(spark: SparkSession, path: str | list[str], header: list[str] | None = None) -> DataFrame:
    """Listen-export CSV files: lines with more fields than their header are skipped, short ones padded.

    Files are read as text lines and split with the quote-aware field
    splitter, so a line whose extra field is empty still counts as too long
    (a CSV reader cannot tell that field from a missing one). Each file's own
    first line is its header, unless `header` gives one for all files; the
    columns returned are the given header, or the export's usual columns.
    Empty lines give no row; empty fields become null; values stay text, and
    `normalize_listens` types them.
    """
    from encore.operators.export_lines import fields_by_file_header, fields_by_header
    from encore.schemas import EXPORT_COLUMNS

    if header is not None:
        lines = spark.read.text(path).select(F.col("value").alias("line"))
        return fields_by_header(lines, header)
    lines = spark.read.text(path).select(F.input_file_name().alias("file"), F.col("value").alias("line"))
    return fields_by_file_header(lines, file_headers(spark, path), EXPORT_COLUMNS)


def read_track_catalog_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The track catalog from a CSV dump, rows with a null name dropped, duplicates kept."""
    return (spark.read.options(**CSV_READ_OPTIONS).csv(path)
            .where(F.col("track_name").isNotNull()))


def read_chart_payload_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Landed chart documents, one JSON document per file, with the fixed nested schema.

    Files are expected under `chart_id=<id>/chart_date=<yyyy-MM-dd>/` folders;
    partition discovery turns those into columns. A document was fetched when
    its file was written, so the later of two fetches of a day can be told.
    """
    docs = (spark.read.schema(CHART_PAYLOAD_SCHEMA)
            .option("multiLine", "true").option("mode", "PERMISSIVE")
            .json(path))
    payload = F.struct(F.col("chartEntryViewResponses").alias("chartEntryViewResponses"))
    return docs.select(
        F.col("chart_id").cast("string").alias("chart_id"),
        F.col("chart_date").cast("date").alias("chart_date"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.when(F.col("chartEntryViewResponses").isNotNull(), payload).alias("payload"),
    )
