"""Landed tables, one Parquet dataset per name inside a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one landed table; column pruning and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(tables_dir, name))


def chart_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "chart_history")


def chart_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "chart_payloads")


def listen_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listen_messages")


def listen_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listen_lines")


def track_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "track_catalog")


def spread_thin_scan(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-spread a scan that has fewer splits than the cluster has task slots.

    A landed file written as one large row group is read by one task; CPU-heavy
    work after it (JSON decoding, line splitting) would then run on one core.
    A scan with enough splits is returned unchanged, so on large inputs this
    adds no shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots, *keys)
