"""Parse amounts and quantities from text and compute ratios. No input value raises an error, even in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions._columns import column_function
from tillstar.functions.text import strip

# Stricter than Spark's casts, which also accept "2f", "NaN" and "Infinity".
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


@column_function
def number_text(cell: Column) -> Column:
    """Return the trimmed cell if the entire value is a decimal number, otherwise null."""
    return F.regexp_substr(strip(cell), F.lit(_NUMBER_PATTERN))


@column_function
def money_text(cell: Column) -> Column:
    """Apply `number_text` after removing dollar signs and digit separators. Commas are never decimal separators."""
    for char in "$,_":
        cell = F.replace(cell, F.lit(char))
    return number_text(cell)


@column_function
def to_amount(number: Column) -> Column:
    """Cast a numeric string to decimal(10,2), rounding half away from zero. Return null on overflow."""
    # The decimal cast rejects "0e50" and takes seconds on "1e-9999999", although both round to zero.
    is_near_zero = F.abs(number.cast("double")) < 0.001
    return F.when(is_near_zero, "0").otherwise(number).try_cast("decimal(10,2)")


@column_function
def to_quantity(number: Column) -> Column:
    """Cast a numeric string to int, truncating toward zero. Return 1 for null input and null on overflow."""
    return F.coalesce(number.cast("double"), F.lit(1.0)).try_cast("int")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is zero."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def safe_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `100 * numerator / denominator` as a double, or null if the denominator is zero."""
    return safe_divide(_to_column(numerator) * 100, denominator)


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column
