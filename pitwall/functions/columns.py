"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# A time of day as HH:mm:ss, hours 00-23, minutes and seconds 00-59.
TIME_OF_DAY = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

# A lap or session time as minutes, colon, two-digit seconds, dot, three-digit
# milliseconds, for example 1:26.572.
LAP_TIME = r"^([0-9]+):([0-5][0-9])\.([0-9]{3})\z"

# The text that raw files use for an unknown value.
UNKNOWN = "\\N"


def full_name(forename: Column, surname: Column) -> Column:
    """Forename, one space, surname, kept as they are; NULL if either is NULL."""
    return F.concat(forename, F.lit(" "), surname)


def valid_time_of_day(time: Column) -> Column:
    """TRUE when ``time`` is exactly a valid HH:mm:ss time of day."""
    return F.coalesce(time.rlike(TIME_OF_DAY), F.lit(False))


def combine_date_time(date: Column, time: Column) -> Column:
    """Race start as a UTC timestamp from a date and an HH:mm:ss text.

    NULL when the date is NULL or the text is not a valid time of day
    (``\\N``, empty, ``TBC``, ``14:10``, ``25:00:00``); the row is kept.
    The time zone is explicit, so the session's zone does not matter.
    """
    parts = F.split(time, ":")
    stamp = F.make_timestamp(
        F.year(date), F.month(date), F.dayofmonth(date),
        parts.getItem(0).cast("int"), parts.getItem(1).cast("int"),
        parts.getItem(2).cast("decimal(8,6)"), F.lit("UTC"))
    return F.when(date.isNotNull() & valid_time_of_day(time), stamp)


def lap_time_ms(text: Column) -> Column:
    """Milliseconds of an ``m:ss.SSS`` text; NULL for anything else."""
    minutes = F.regexp_extract(text, LAP_TIME, 1)
    seconds = F.regexp_extract(text, LAP_TIME, 2)
    millis = F.regexp_extract(text, LAP_TIME, 3)
    value = (minutes.cast("bigint") * 60000 + seconds.cast("bigint") * 1000
             + millis.cast("bigint"))
    return F.when(F.coalesce(text.rlike(LAP_TIME), F.lit(False)),
                  F.when(value <= F.lit(2147483647), value.cast("int")))


def format_lap_time(ms: Column) -> Column:
    """``m:ss.SSS`` text of a milliseconds value."""
    return F.format_string("%d:%02d.%03d", F.floor(ms / 60000).cast("bigint"),
                           F.floor((ms % 60000) / 1000).cast("bigint"), (ms % 1000).cast("bigint"))


def position_score(position: Column, cutoff: int = 10) -> Column:
    """The same ``cutoff``-to-1 scale in every season: ``cutoff + 1 - position``."""
    return F.lit(cutoff + 1) - position


def run_time(now=None) -> Column:
    """The run time as a timestamp column: a given instant, or the current instant.

    The current instant is taken once, here, so every table a run writes
    carries the same run time.
    """
    if now is None:
        now = datetime.now(timezone.utc)
    if isinstance(now, Column):
        return now
    return F.lit(now).cast("timestamp")
