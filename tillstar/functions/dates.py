"""Date parsing and integer date keys. All functions are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions._columns import column_function
from tillstar.functions.text import strip

_DAY_FIRST_PATTERN = r"\A([0-9]{1,2})([./])([0-9]{1,2})\2([0-9]{4})\z"
_YEAR_FIRST_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_SECONDS_PER_DAY = 86_400


@column_function
def parse_date(cell: Column) -> Column:
    """Parse a year-first (2024-03-05) or day-first (05.03.2024, 5/3/2024) date. Return null for anything else."""
    year_first = F.regexp_replace(strip(cell), _DAY_FIRST_PATTERN, "$4-$3-$1")
    return F.regexp_substr(year_first, F.lit(_YEAR_FIRST_PATTERN)).try_cast("date")


@column_function
def date_key(day: Column) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


@column_function
def key_year(key: Column) -> Column:
    return (key / 10_000).cast("int")


@column_function
def key_month(key: Column) -> Column:
    return (key / 100).cast("int") % 100


@column_function
def key_quarter(key: Column) -> Column:
    return ((key_month(key) + 2) / 3).cast("int")


@column_function
def key_date(key: Column) -> Column:
    """Convert a date key back to a date, avoiding a join to the date dimension."""
    return F.make_date(key_year(key), key_month(key), key % 100)


@column_function
def utc_date(instant: Column) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )
