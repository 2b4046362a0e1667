"""The five chart result jobs: top song, top 2020 song, top genre, top artist, audio profile.

Each job has its own cleaning rule, group keys and measure (a `ChartJob`).
Several jobs can run over one scan of the chart rows: every row is tagged with
the jobs whose rule it passes, then one aggregation and one ranking serve them
all. The group keys are the tag plus up to three text keys, so a single
`HashAggregate` with map-side partial sums does the work of five.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.text import is_numeric_text, lenient_long, streams_as_long
from encore.operators.cleaning import all_not_null
from encore.operators.ranking import top_n_per_group
from encore.schemas import (
    AUDIO_PROFILE_TABLE,
    TOP_ARTIST_TABLE,
    TOP_GENRE_TABLE,
    TOP_SONG_YEAR_TABLE,
    TOP_SONGS_TABLE,
)


def _null(dtype: str) -> Column:
    return F.lit(None).cast(dtype)


@dataclass(frozen=True)
class ChartJob:
    """One chart result: which rows count, how they group, and what is summed.

    `keys` are (output name, expression) pairs; the first one is the group a
    winner is chosen in. `ranked` jobs keep the largest total per group, ties
    going to the smaller later keys (nulls last). Unranked jobs average the
    two audio features instead.
    """

    table: str
    keep: Callable[[], Column]
    keys: Sequence[tuple[str, Callable[[], Column]]]
    streams: Callable[[], Column] | None = None
    ranked: bool = True

    @property
    def key_names(self) -> list[str]:
        return [name for name, _ in self.keys]


def _c(name: str) -> Callable[[], Column]:
    return lambda: F.col(name)


def top_song_job() -> ChartJob:
    """Most-streamed (track_name, uri) per country; streams must be numeric text."""
    return ChartJob(
        table=TOP_SONGS_TABLE,
        keep=lambda: (all_not_null(["streams", "country", "track_name", "uri"])
                      & is_numeric_text("streams") & ~is_numeric_text("country")),
        keys=[("country", _c("country")), ("track_name", _c("track_name")), ("uri", _c("uri"))],
        streams=lambda: streams_as_long("streams"),
    )


def top_song_by_release_year_job(year: int = 2020) -> ChartJob:
    """Most-streamed track_name per country among tracks released in `year`.

    No country or format check: a null country is its own group, and streams
    is read leniently (signs and exponents allowed, bad text counting as null).
    """
    prefix = str(year)
    return ChartJob(
        table=TOP_SONG_YEAR_TABLE if year == 2020 else f"top_song_{year}",
        keep=lambda: F.col("streams").isNotNull() & F.col("release_date").startswith(prefix),
        keys=[("country", _c("country")), ("track_name", _c("track_name"))],
        streams=lambda: lenient_long("streams"),
    )


def top_genre_job() -> ChartJob:
    """Most-streamed artist genre per country; genre text compares exactly."""
    return ChartJob(
        table=TOP_GENRE_TABLE,
        keep=lambda: (all_not_null(["streams", "country", "artist_genre"])
                      & is_numeric_text("streams") & ~is_numeric_text("country")),
        keys=[("country", _c("country")), ("genre", _c("artist_genre"))],
        streams=lambda: streams_as_long("streams"),
    )


def top_artist_job() -> ChartJob:
    """Most-streamed (artist, artist_id) per genre over all countries."""
    return ChartJob(
        table=TOP_ARTIST_TABLE,
        keep=lambda: (all_not_null(["streams", "artist_genre", "artist_individual", "artist_id"])
                      & is_numeric_text("streams")
                      & F.col("artist_id").startswith("spotify:artist")),
        keys=[("genre", _c("artist_genre")), ("artist", _c("artist_individual")),
              ("artist_id", _c("artist_id"))],
        streams=lambda: streams_as_long("streams"),
    )


def audio_profile_job() -> ChartJob:
    """Mean danceability and energy per country, one vote per row (not weighted by streams)."""
    return ChartJob(
        table=AUDIO_PROFILE_TABLE,
        keep=lambda: (all_not_null(["country", "danceability", "energy"])
                      & is_numeric_text("danceability") & is_numeric_text("energy")),
        keys=[("country", _c("country"))],
        ranked=False,
    )


def all_chart_jobs(year: int = 2020) -> list[ChartJob]:
    return [top_song_job(), top_song_by_release_year_job(year), top_genre_job(),
            top_artist_job(), audio_profile_job()]


def _tagged_row(job: ChartJob) -> Column:
    keys = [expr() for _, expr in job.keys] + [_null("string") for _ in range(3 - len(job.keys))]
    if job.ranked:
        values = [job.streams(), _null("double"), _null("double")]
    else:
        values = [_null("bigint"), F.col("danceability").cast("double"),
                  F.col("energy").cast("double")]
    return F.struct(
        F.lit(job.table).alias("job"),
        keys[0].alias("k1"), keys[1].alias("k2"), keys[2].alias("k3"),
        values[0].alias("streams"), values[1].alias("danceability"), values[2].alias("energy"),
    )


def _tag(chart_rows: DataFrame, jobs: Sequence[ChartJob]) -> DataFrame:
    if len(jobs) == 1:
        job = jobs[0]
        return chart_rows.where(job.keep()).select(_tagged_row(job).alias("t")).select("t.*")
    tags = F.array(*[F.when(job.keep(), _tagged_row(job)) for job in jobs])
    return (chart_rows
            .select(F.filter(tags, lambda t: t.isNotNull()).alias("tags"))
            .select(F.inline("tags")))


def rank_chart_jobs(chart_rows: DataFrame, jobs: Sequence[ChartJob], n: int = 1,
                    rank_col: str | None = None) -> DataFrame:
    """Winners of several jobs from one scan: columns job, k1, k2, k3, total_streams, averages."""
    sums = [F.sum("streams").alias("total_streams"), F.avg("danceability").alias("avg_danceability"),
            F.avg("energy").alias("avg_energy")]
    if len(jobs) == 1:
        # One job: its tag is a constant, so it is added after the shuffle, not hashed per row.
        grouped = (_tag(chart_rows, jobs).drop("job").groupBy("k1", "k2", "k3").agg(*sums)
                   .withColumn("job", F.lit(jobs[0].table)))
    else:
        grouped = _tag(chart_rows, jobs).groupBy("job", "k1", "k2", "k3").agg(*sums)
    if not any(job.ranked for job in jobs):
        return grouped
    order = [F.col("total_streams").desc_nulls_last(), F.col("k2").asc_nulls_last(),
             F.col("k3").asc_nulls_last()]
    return top_n_per_group(grouped, ["job", "k1"], order, n=n, rank_col=rank_col)


def job_result(ranked: DataFrame, job: ChartJob, rank_col: str | None = None) -> DataFrame:
    """The rows of one job, with that job's own column names."""
    rows = ranked.where(F.col("job") == F.lit(job.table)) if "job" in ranked.columns else ranked
    keys = [F.col(f"k{i + 1}").alias(name) for i, name in enumerate(job.key_names)]
    if not job.ranked:
        return rows.select(*keys, "avg_danceability", "avg_energy")
    rank = [F.col(rank_col).cast("int").alias(rank_col)] if rank_col else []
    return rows.select(keys[0], *rank, *keys[1:], "total_streams")


def run_chart_job(chart_rows: DataFrame, job: ChartJob, n: int = 1,
                  rank_col: str | None = None) -> DataFrame:
    return job_result(rank_chart_jobs(chart_rows, [job], n=n, rank_col=rank_col), job, rank_col)


def top_song_per_country(chart_rows: DataFrame) -> DataFrame:
    """Most-streamed track per country, all time: country, track_name, uri, total_streams."""
    return run_chart_job(chart_rows, top_song_job())


def top_song_by_release_year(chart_rows: DataFrame, year: int = 2020) -> DataFrame:
    """Most-streamed track per country among tracks released in `year`."""
    return run_chart_job(chart_rows, top_song_by_release_year_job(year))


def top_genre_per_country(chart_rows: DataFrame) -> DataFrame:
    """Most-streamed genre per country: country, genre, total_streams."""
    return run_chart_job(chart_rows, top_genre_job())


def top_artist_per_genre(chart_rows: DataFrame) -> DataFrame:
    """Most-streamed artist per genre: genre, artist, artist_id, total_streams."""
    return run_chart_job(chart_rows, top_artist_job())


def audio_profile_per_country(chart_rows: DataFrame) -> DataFrame:
    """Unweighted mean danceability and energy per country."""
    return run_chart_job(chart_rows, audio_profile_job())


def top_songs_per_country(chart_rows: DataFrame, n: int = 10) -> DataFrame:
    """The n most-streamed tracks per country, numbered by `rank`."""
    return run_chart_job(chart_rows, top_song_job(), n=n, rank_col="rank")


def quarantine_top_song_rows(chart_rows: DataFrame) -> DataFrame:
    """Rows the top-song job rejects, unchanged, with the first reason that applies."""
    reason = (F.when(~all_not_null(["streams", "country", "track_name", "uri"]), F.lit("missing_field"))
              .when(~is_numeric_text("streams"), F.lit("bad_streams"))
              .when(is_numeric_text("country"), F.lit("numeric_country")))
    return chart_rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
