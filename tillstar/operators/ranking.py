"""Exact ranks, running totals, tiers and quantiles over groups of any size.

A plain window sorts each group in one task. Here the rows are range-partitioned by group and sort order, so a
large group is split into evenly sized *slices*. Each slice is processed independently, then offset by the totals
of the preceding slices.

In all functions `order_by` must have no ties within a group. Spark samples its input to find the range bounds, so
pass a DataFrame that is materialized or comes directly from an aggregation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.joins import null_safe_join
from tillstar.sources.scratch import materialize

Order = Sequence[Column | str]


def with_position(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Add `position`, the 1-based row number within the group, and `position_total`, the size of the group."""
    sorted_df = _range_partition(df, group_cols, order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    sliced_df = _materialize_slices(
        sorted_df.withColumn("_serial", F.monotonically_increasing_id()), group_cols
    )
    offsets = _slice_offsets(
        sliced_df,
        group_cols,
        {"position": F.lit(1)},
        F.min("_serial").alias("_first_serial"),
    )
    position = F.col("_position_before") + F.col("_serial") - F.col("_first_serial") + 1
    return sliced_df.join(offsets, "_slice").select(
        *df.columns, position.alias("position"), "position_total"
    )


def with_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, **measures: Column
) -> DataFrame:
    """For each `name=measure`, add the inclusive running total as `name` and the group total as `name_total`.

    Measures must not be null.
    """
    sliced_df = _materialize_slices(
        _range_partition(df, group_cols, order_by), group_cols
    )
    window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return sliced_df.join(
        _slice_offsets(sliced_df, group_cols, measures), "_slice"
    ).select(
        *df.columns,
        *(
            (F.sum(value).over(window) + F.col(f"_{name}_before")).alias(name)
            for name, value in measures.items()
        ),
        *(f"{name}_total" for name in measures),
    )


def with_offset_values(
    df: DataFrame, group_cols: Sequence[str], offset: int, **columns: str
) -> DataFrame:
    """Add values from the row `offset` positions ahead, given as `new_name="column"`, to a `with_position` result.

    Equivalent to `lead`, or `lag` for a negative offset, but uses a join on a unique key to handle any group size.
    """
    shifted_df = df.select(
        *group_cols,
        (F.col("position") - offset).alias("position"),
        *(F.col(column).alias(name) for name, column in columns.items()),
    )
    return null_safe_join(df, shifted_df, [*group_cols, "position"])


def _range_partition(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    return df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )


def _materialize_slices(
    partitioned_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    # Range bounds come from a sample, so materialize to give both downstream branches the same slices.
    return materialize(partitioned_df).withColumn(
        "_slice", F.struct(*group_cols, "_range")
    )


def _slice_offsets(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    measures: Mapping[str, Column],
    *extra_aggs: Column,
) -> DataFrame:
    """Return, per slice, each measure's sum over the preceding slices and over the whole group, plus `extra_aggs`."""
    sums = sliced_df.groupBy(*group_cols, "_range", "_slice").agg(
        *(F.sum(value).alias(f"_{name}_sum") for name, value in measures.items()),
        *extra_aggs,
    )
    # These windows see one row per slice of a group, so at most as many as there are shuffle partitions.
    window = Window.partitionBy(*group_cols).orderBy("_range")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = {
        f"_{name}_before": F.coalesce(F.sum(f"_{name}_sum").over(preceding), F.lit(0))
        for name in measures
    }
    totals = {
        f"{name}_total": F.sum(f"_{name}_sum").over(unbounded) for name in measures
    }
    return sums.withColumns(offsets | totals).drop(*group_cols, "_range")


def with_dense_rank(
    df: DataFrame, group_cols: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add a dense rank by `value_col` descending, nulls first. Only distinct values are ranked, then joined back."""
    df = materialize(df)
    values = with_position(
        df.select(*group_cols, value_col).distinct(),
        group_cols,
        [F.desc_nulls_first(value_col)],
    )
    ranks = values.select(
        *group_cols, value_col, F.col("position").cast("int").alias(rank_col)
    )
    return null_safe_join(df, ranks, [*group_cols, value_col], "inner")


def top_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    rank_col: str,
    max_rank: int,
) -> DataFrame:
    """Rank rows as `with_dense_rank` does and return those with a rank of at most `max_rank`.

    Spark applies the limit in every task before the shuffle, so a group's task receives only the top candidates.
    """
    window = Window.partitionBy(*group_cols).orderBy(F.desc_nulls_first(value_col))
    return df.withColumn(rank_col, F.dense_rank().over(window)).where(
        F.col(rank_col) <= max_rank
    )


def top_with_ties(
    df: DataFrame, group_cols: Sequence[Column | str], value_col: str, n: int
) -> DataFrame:
    """Return the `n` rows of each group with the highest `value_col`, including ties at the cutoff."""
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(F.desc(value_col)))
    return df.withColumn("_rank", rank).where(F.col("_rank") <= n).drop("_rank")


def top_rows(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the first `n` rows of each group with their `position`. Each task shuffles only its local top `n`."""
    candidates = df if group_cols else df.orderBy(*order_by).limit(n)
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return candidates.withColumn("position", position).where(F.col("position") <= n)


def tier(position: Column, group_size: Column, num_tiers: int) -> Column:
    """Return the 1-based tier of a position, as `ntile` would. Remainder rows go to the earlier tiers."""
    base_size = F.floor(group_size / num_tiers)
    remainder = group_size % num_tiers
    upper_bounds = [
        base_size * i + F.least(remainder, F.lit(i)) for i in range(1, num_tiers)
    ]
    return sum(((position > bound).cast("int") for bound in upper_bounds), F.lit(1))


def exact_percentiles(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute nearest-rank percentiles: the value at position `ceil(n * percentile / 100)` in each group of `n`.

    `histogram` has one row per group and value, with its `count`. The result also includes `n` as `value_count`,
    and any `extra_aggs` computed over the histogram.
    """
    cumulative_df = with_running_totals(
        histogram, group_cols, [value_col], _seen=F.col("count")
    )
    percentile_aggs = [
        F.min(
            F.when(
                F.col("_seen") * 100 >= F.col("_seen_total") * percentile,
                F.col(value_col),
            )
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return cumulative_df.groupBy(*group_cols).agg(
        F.sum("count").alias("value_count"), *percentile_aggs, *extra_aggs
    )
