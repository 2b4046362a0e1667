"""All-time stream totals per country and track, kept up to date as chart days arrive.

The chart history arrives in deliveries of whole chart days, and a day that
arrives again replaces its earlier rows. Two stored tables carry everything a
later delivery needs, so none reads the chart rows of an earlier one:

- `days`: what each track earned on each day in each country, in one folder a day;
- `totals`: the all-time totals, in two folders that deliveries write in turn.

A delivery changes the totals by the difference between its days' new and old
sums. Writing the totals commits it: a run that fails before leaves the earlier
totals in force, and its days reach `days` only when the next delivery begins.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.chart_rankings import top_song_job
from encore.plans.charts import chart_rows
from encore.sources.store import finished_table, stored_rows
from encore.sources.workspace import fresh_dir, materialize

KEY = ["country", "track_name", "uri"]

#: The expected totals after every row of `chart_history` has arrived.
CHART_TOTALS_SQL = """
SELECT country, track_name, uri,
       CAST(sum(CAST(split_part(streams, '.', 1) AS BIGINT)) AS BIGINT) AS total_streams,
       count(DISTINCT chart_date) AS days, max(chart_date) AS last_day
FROM chart_history
WHERE country IS NOT NULL AND track_name IS NOT NULL AND uri IS NOT NULL
  AND regexp_full_match(streams, '[0-9]+(\\.[0-9]+)?') AND NOT regexp_full_match(country, '[0-9]+(\\.[0-9]+)?')
GROUP BY country, track_name, uri
"""


def _day_sums(rows: DataFrame) -> DataFrame:
    """Streams per day and track, and one row without a track for every day delivered, even if none of its rows counts."""
    job = top_song_job()
    kept = F.coalesce(job.keep(), F.lit(False))
    keys = [F.when(kept, F.col(k)).alias(k) for k in KEY]
    sums = rows.select("chart_date", *keys, F.when(kept, job.streams()).alias("s"))
    sums = sums.groupBy("chart_date", *KEY).agg(F.coalesce(F.sum("s"), F.lit(0)).alias("streams"))
    marks = rows.select("chart_date").distinct().select("chart_date", *[F.lit(None).cast("string").alias(k) for k in KEY],
                                                        F.lit(0).cast("long").alias("streams"))
    # A folder's name cannot tell null from the empty text, so every day has a letter before it.
    day = F.coalesce(F.concat(F.lit("d"), "chart_date"), F.lit("none"))
    return sums.where(F.col("uri").isNotNull()).unionByName(marks).withColumn("day", day)


def _delivered_days(sums: DataFrame) -> DataFrame:
    return F.broadcast(sums.where(F.col("uri").isNull()).select("day").distinct())


def _store_days(spark: SparkSession, root: str, delivery: DataFrame) -> None:
    """Let the delivery's days replace theirs in `days`; doing it twice changes nothing."""
    (delivery.drop("delivery").hint("rebalance", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{root}/days"))


def _committed(spark: SparkSession, root: str) -> tuple[int, DataFrame | None]:
    """Number of the last delivery that was completed, and its totals."""
    found = []
    for slot in (0, 1):
        totals = finished_table(spark, f"{root}/totals-{slot}")
        if totals is not None:
            found.append((totals.where(F.col("uri").isNull()).first()["delivery"], totals))
    return max(found, key=lambda f: f[0]) if found else (0, None)


def add_chart_days(spark: SparkSession, rows: DataFrame, root: str) -> None:
    """Take one delivery of whole chart days into the totals stored under `root`.

    `rows` has the columns of the chart history. A null `chart_date` is a day of
    its own that counts towards no track's days. One writer at a time.
    """
    number, totals = _committed(spark, root)
    last = finished_table(spark, f"{root}/delivery")
    if last is not None and not last.where(F.col("delivery") == number).isEmpty():
        _store_days(spark, root, last)
    (_day_sums(rows).withColumn("delivery", F.lit(number + 1).cast("long"))
     .write.mode("overwrite").parquet(f"{root}/delivery"))
    new = spark.read.parquet(f"{root}/delivery").drop("delivery")
    stored = stored_rows(spark, f"{root}/days")
    changes = new.withColumn("sign", F.lit(1))
    if stored is not None:
        old = stored.join(_delivered_days(new), "day", "left_semi")
        changes = changes.unionByName(old.select(new.columns).withColumn("sign", F.lit(-1)))
    day_of = lambda sign: F.max(F.when(F.col("sign") == sign, F.col("chart_date")))
    changes = changes.where(F.col("uri").isNotNull()).groupBy(*KEY).agg(
        F.sum(F.col("sign") * F.col("streams")).alias("more_streams"),
        F.sum(F.when(F.col("chart_date").isNotNull(), F.col("sign")).otherwise(0)).alias("more_days"),
        F.sum("sign").alias("more_rows"), day_of(1).alias("new_day"), day_of(-1).alias("old_day"))
    if totals is None:
        totals = spark.createDataFrame([], "country string, track_name string, uri string, total_streams long, days long, "
                                           "day_rows long, last_day string")
    plus = lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    merged = totals.where(F.col("uri").isNotNull()).join(changes, KEY, "full").select(
        *KEY, plus("total_streams", "more_streams").alias("total_streams"), plus("days", "more_days").alias("days"),
        plus("day_rows", "more_rows").alias("day_rows"), F.greatest("last_day", "new_day").alias("last_day"),
        # The track's last day came again without the track: only the stored days know the one before.
        F.coalesce((F.col("old_day") == F.col("last_day")) & ~F.coalesce(F.col("new_day") >= F.col("last_day"), F.lit(False)),
                   F.lit(False)).alias("lost_last")).where("day_rows > 0")
    if stored is not None:
        merged = materialize(merged, "chart_totals")
        lost = merged.where("lost_last").select(*KEY)
        kept = stored.join(_delivered_days(new), "day", "left_anti").select(*KEY, "chart_date").unionByName(new.select(*KEY, "chart_date"))
        found = kept.join(lost, KEY, "left_semi").groupBy(*KEY).agg(F.max("chart_date").alias("found"))
        merged = merged.join(found, KEY, "left").withColumn("last_day", F.when(F.col("lost_last"), F.col("found")).otherwise(F.col("last_day")))
    columns = [*KEY, "total_streams", "days", "day_rows", "last_day"]
    mark = spark.range(1).select(*[F.lit(None).cast(merged.schema[c].dataType).alias(c) for c in columns])
    (merged.select(*columns).unionByName(mark).withColumn("delivery", F.lit(number + 1).cast("long"))
     .write.mode("overwrite").parquet(f"{root}/totals-{(number + 1) % 2}"))


def chart_totals(spark: SparkSession, root: str) -> DataFrame:
    """The stored totals: country, track_name, uri, total_streams, days, last_day."""
    _, totals = _committed(spark, root)
    if totals is None:
        raise FileNotFoundError(f"no chart days have been added to {root}")
    return totals.where(F.col("uri").isNotNull()).select(*KEY, "total_streams", "days", "last_day")


def incremental_chart_totals(spark: SparkSession, tables_dir: str, root: str | None = None,
                             deliveries: Iterable[Column] | None = None) -> DataFrame:
    """All-time totals per country and track, from the chart history taken in one delivery per span of years.

    `deliveries` are conditions on `chart_date` that choose whole days; `root`
    keeps the totals between runs.
    """
    root = root or fresh_dir(spark, "chart_totals")
    if deliveries is None:
        recent = F.coalesce(F.col("chart_date") >= F.lit("2020"), F.lit(False))
        deliveries = [recent, ~recent]
    for wanted in deliveries:
        add_chart_days(spark, chart_rows(spark, tables_dir).where(wanted), root)
    return chart_totals(spark, root)
