"""Named result tables and dated snapshots.

A store is a format plus a root (or connector options). Writing replaces the
whole table from the executors; nothing passes through the driver. An empty
result still leaves an empty, readable table behind.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_PATH_FORMATS = {"parquet", "orc", "json", "csv", "text", "delta"}


@dataclass(frozen=True)
class ResultStore:
    """Where result tables live: `root/<name>` for file formats, a collection otherwise."""

    root: str
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def write(self, df: DataFrame, name: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
        """Replace (or append to) one named table, in folders by the `partition_by` columns if there are any."""
        writer = df.write.mode(mode).format(self.fmt).options(**self.options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if self.fmt in _PATH_FORMATS:
            writer.save(self.path(name))
        else:
            writer.option("collection", name).save()

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Scan a whole named table, without any connector-side `_id` column."""
        reader = spark.read.format(self.fmt).options(**self.options)
        df = reader.load(self.path(name)) if self.fmt in _PATH_FORMATS else (
            reader.option("collection", name).load())
        return df.drop("_id") if "_id" in df.columns else df


def write_dated_snapshot(df: DataFrame, path: str, date_column: str = "chart_date") -> None:
    """One CSV folder per date, with a header; rewriting a date replaces only that date."""
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("header", "true").option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .partitionBy(date_column)
     .csv(path))


def stored_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at `path`, or None if nothing is there yet. Any other read error is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def finished_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at `path` if a write to it has run to its end, else None.

    Spark removes the `_SUCCESS` file before it replaces a table and writes it
    after the last row, so a table left half written does not count.
    """
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    done = mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)
    return spark.read.parquet(path) if done else None
