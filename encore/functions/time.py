"""Event-time expressions that do not depend on the session time zone.

Dates, hours and weeks are derived from epoch seconds, so a job gives the same
UTC answer whatever `spark.sql.session.timeZone` is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(c: str | Column) -> Column:
    """`yyyy-MM-dd HH:mm:ss` text read as a UTC instant; any other form gives null."""
    text = _col(c)
    return F.when(
        text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
        F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(EVENT_TIME_FORMAT + "X")),
    )


def unix_day(ts: str | Column) -> Column:
    """Days since 1970-01-01 of an instant, in UTC."""
    return F.floor(F.unix_seconds(_col(ts)) / F.lit(86400))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(unix_day(ts).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """Hour of day 0-23 of an instant, in UTC."""
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / F.lit(3600)), F.lit(24)).cast("int")


def hour_start(ts: str | Column) -> Column:
    """Start of the whole UTC hour holding an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / F.lit(3600)) * F.lit(3600))


def week_start(ts: str | Column) -> Column:
    """Monday (UTC) of the week holding an instant; 1970-01-01 was a Thursday."""
    day = unix_day(ts)
    return F.date_from_unix_date((day - F.pmod(day + F.lit(3), F.lit(7))).cast("int"))
