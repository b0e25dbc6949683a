"""Join and repartitioning helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.packing import pack_keys, text_keys, unpack_keys
from tillstar.session import get_shuffle_partitions

MAX_BROADCAST_ROWS = 1_000_000
_FANOUT_BYTES_PER_TASK = 256 << 10


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    scatter_nulls_by: str | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup table, splitting hot keys such as a walk-in customer or null.

    Spark broadcasts the lookup if it is below the session's threshold. Otherwise, adaptive query execution (AQE)
    splits skewed partitions, but only if both sides come directly from a shuffle. A lookup that was just grouped
    by the join key would skip that shuffle and disable skew handling. Adding a hash of the key to the join
    condition forces the shuffle, and a single bit is enough.

    Rows whose last key column is null never match, so they are distributed by `scatter_nulls_by` if it is set.
    """
    left_hash = key_hash = F.xxhash64(*on).bitwiseAND(1)
    if scatter_nulls_by:
        left_hash = F.when(F.isnull(on[-1]), F.xxhash64(scatter_nulls_by)).otherwise(
            key_hash
        )
    joined = df.withColumn("_digest", left_hash).join(
        lookup.withColumn("_digest", key_hash), [*on, "_digest"], how
    )
    return joined.drop("_digest")


def packed_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    scatter_nulls_by: str | None = None,
) -> DataFrame:
    """Run `lookup_join` with packed keys to reduce shuffle size, for lookups that grow with `df`."""
    joined = lookup_join(pack_keys(df), pack_keys(lookup), on, how, scatter_nulls_by)
    return unpack_keys(joined, [*text_keys(df), *text_keys(lookup)])


def size_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    lookup_row_count: int,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    how: str = "inner",
) -> DataFrame:
    """Broadcast-join a narrow lookup table if its row count is within the limit; otherwise use `lookup_join`."""
    if lookup_row_count <= max_broadcast_rows:
        return df.join(F.broadcast(lookup), list(on), how)
    return lookup_join(df, lookup, on, how)


def null_safe_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run `lookup_join` with null-safe equality, so null keys match each other."""
    join_key = F.struct(*on)
    keyed_lookup = lookup.withColumn("_group", join_key).drop(*on)
    return lookup_join(
        df.withColumn("_group", join_key), keyed_lookup, ["_group"], how
    ).drop("_group")


def join_on_keys(df: DataFrame, keys: DataFrame, key_count: int, how: str) -> DataFrame:
    """Run `null_safe_join` on all columns of `keys`, broadcasting them if `key_count` is within the limit."""
    if key_count <= MAX_BROADCAST_ROWS:
        return null_safe_join(df, F.broadcast(keys), keys.columns, how)
    return unpack_keys(
        null_safe_join(pack_keys(df), pack_keys(keys), keys.columns, how), text_keys(df)
    )


def with_exists_flag(
    df: DataFrame, flag_column: str, parents: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in `parents`. Parent keys must be unique."""
    joined = lookup_join(df, parents.select(*on, F.lit(True).alias(flag_column)), on)
    return joined.withColumn(flag_column, F.isnotnull(flag_column))


def filter_matching_rows(df: DataFrame, other_df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose `column` value also occurs in `other_df`. Either side may be skewed."""
    return lookup_join(df, other_df.select(column).distinct(), [column], "left_semi")


def salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], spread_by: str, salts: int
) -> DataFrame:
    """Left join with each key salted into `salts` buckets, at the cost of replicating the lookup once per salt.

    Intended for stateful streaming queries, where Spark disables AQE. `spread_by` should be nearly unique.
    """
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    )
    salted = df.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(salts)))
    return salted.join(replicated_lookup, [*on, "_salt"], "left").drop("_salt")


def repartition_for_fanout(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Repartition a small input ahead of an expensive fan-out.

    AQE sizes tasks by input bytes and would coalesce such an input into very few, but it respects an explicit
    partition count. Hashing prevents the shuffle from being optimized away after a grouping by `columns`.
    """
    return df.repartition(estimate_partition_count(df), F.xxhash64(*columns))


def estimate_partition_count(df: DataFrame) -> int:
    """Choose a fan-out partition count by estimated size, from one per core up to the shuffle partition count."""
    max_partitions = get_shuffle_partitions(df.sparkSession)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if max_partitions <= cores:
        return max_partitions
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return min(max(size_bytes // _FANOUT_BYTES_PER_TASK, cores), max_partitions)
