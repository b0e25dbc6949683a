"""Match rows to parent records by name when a feed provides no parent ID."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.text import match_key
from tillstar.operators.joins import lookup_join


def build_name_index(
    parents: DataFrame,
    name_column: str,
    value_columns: Sequence[str],
    scope_columns: Sequence[str] = (),
) -> DataFrame:
    """Index parents by the match key of `name_column`. See `build_key_index`."""
    return build_key_index(
        parents.withColumn("match_key", match_key(name_column)),
        value_columns,
        scope_columns,
    )


def build_key_index(
    parents: DataFrame, value_columns: Sequence[str], scope_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per scope and `match_key`, with the number of matching parents as `match_count`.

    `value_columns` hold the parent's values if the match is unique, and null if it is ambiguous.
    """
    match_count = F.count("*")
    return parents.groupBy(*scope_columns, "match_key").agg(
        match_count.alias("match_count"),
        *(
            F.when(match_count == 1, F.min(column)).alias(column)
            for column in value_columns
        )
    )


def resolve_matches(
    df: DataFrame, index: DataFrame, scope_columns: Sequence[str] = ()
) -> DataFrame:
    """Look up each row's `match_key` in an index, setting `match_count` to 0 for unmatched rows.

    The index has one row per key, so no rows are dropped or duplicated when several parents share a name.
    """
    return lookup_join(df, index, [*scope_columns, "match_key"]).fillna(
        {"match_count": 0}
    )
