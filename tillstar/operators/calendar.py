"""Date spines and calendar attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import date_key
from tillstar.operators.joins import repartition_for_fanout

_CHUNK_DAYS = 1_000


def date_spine(
    df: DataFrame, date_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one `full_date` per day from each group's min to max `date_col`, or no rows if all dates are null."""
    ranges = df.groupBy(*group_cols).agg(
        F.min(date_col).alias("first_day"), F.max(date_col).alias("last_day")
    )
    return explode_date_ranges(ranges, group_cols)


def explode_date_ranges(ranges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Explode each range into one row per `full_date` from `first_day` to `last_day`, inclusive.

    A mistyped year can extend a range to millions of days, so ranges are exploded in chunks of 1,000 days. If
    `group_cols` is given, the chunks are first repartitioned to spread them across tasks.
    """
    first = F.unix_date("first_day")
    last = F.unix_date("last_day")
    start = F.col("_start")
    chunks = ranges.withColumn(
        "_start", F.explode(F.sequence(first, last, F.lit(_CHUNK_DAYS)))
    )
    if group_cols:
        chunks = repartition_for_fanout(chunks, *group_cols, start)
    days = chunks.withColumn(
        "_day", F.explode(F.sequence(start, F.least(start + _CHUNK_DAYS - 1, last)))
    )
    return days.withColumn("full_date", F.date_from_unix_date("_day")).drop(
        "first_day", "last_day", "_start", "_day"
    )


def with_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Add the date key and the calendar attributes of `date_col`.

    `week` is the ISO week, while `year` is the calendar year. `day_of_week` runs from 1 (Monday) to 7 (Sunday).
    """
    attributes = {
        "year": F.year(date_col),
        "quarter": F.quarter(date_col),
        "month": F.month(date_col),
        "week": F.weekofyear(date_col),
        "day_of_week": F.weekday(date_col) + 1,
        "day_of_month": F.dayofmonth(date_col),
    }
    smallint_cols = {name: value.cast("smallint") for name, value in attributes.items()}
    return df.withColumns({"date_key": date_key(date_col), **smallint_cols})
