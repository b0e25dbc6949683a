"""Deduplication that keeps the first row per key.

Both implementations deduplicate map-side before the shuffle, so even a heavily skewed key shuffles only one
row per task. Both let Spark prune unused columns.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(rows: DataFrame, key: Sequence[str], order: str = "row_id") -> DataFrame:
    """Deduplicate by `key`, keeping the entire row with the smallest `order`. `order` must be unique within a key.

    Using an aggregate tells the optimizer that the key is unique. If a query left joins to the result but uses
    none of its columns, the optimizer can then eliminate the join and the work of computing that result.
    """
    return rows.groupBy(*key).agg(
        *first_values([name for name in rows.columns if name not in key], order)
    )


def keep_first_by_rank(
    rows: DataFrame, key: Sequence[str], order: str = "row_id"
) -> DataFrame:
    """Return the same rows as `keep_first`, about 20% faster. Intended for large tables not used for lookups.

    Spark plans the filter as a `WindowGroupLimit` on both sides of the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(order))
    return rows.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def first_values(columns: Iterable[str], order: str) -> list[Column]:
    """Return aggregate expressions that select `columns` from the row with the smallest `order`."""
    return [F.expr(f"min_by(`{name}`, `{order}`) AS `{name}`") for name in columns]
