"""Bloom-style prefiltering that rules out non-matching rows without shuffling the table.

The hash of each value sets one bit in a bitmap with a fixed number of slots, which is broadcast. More values raise
the false positive rate rather than the broadcast size, so an exact check must follow.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import MAX_BROADCAST_ROWS
from tillstar.sources.scratch import materialize


def split_duplicate_candidates(
    df: DataFrame, key_cols: Sequence[str], slots: int = MAX_BROADCAST_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with a guaranteed unique key and possible duplicates. Each result rescans `df`."""
    key_hash = F.xxhash64(*key_cols)
    duplicate_hashes = (
        df.groupBy(key_hash.alias("digest")).count().where("count > 1").select("digest")
    )
    flagged_df = _with_candidate_flag(df, "_suspect", key_hash, duplicate_hashes, slots)
    return flagged_df.where("NOT _suspect").select(*df.columns), flagged_df.where(
        "_suspect"
    ).select(*df.columns)


def prefilter_rows(
    df: DataFrame, *wanted: DataFrame, slots: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Return all rows with a null-safe match on the columns of any `wanted` DataFrame. May include false positives."""
    return split_by_prefilter(df, *wanted, slots=slots)[1]


def split_by_prefilter(
    df: DataFrame, *wanted: DataFrame, slots: int = MAX_BROADCAST_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows that `prefilter_rows` drops and those it keeps. Each result rescans `df`."""
    flagged_df = df
    flag_cols = [f"_maybe{i}" for i in range(len(wanted))]
    dtypes = dict(df.dtypes)
    for flag_col, keys_df in zip(flag_cols, wanted, strict=True):
        hashes = keys_df.select(
            F.xxhash64(
                *(F.col(name).try_cast(dtypes[name]) for name in keys_df.columns)
            )
        )
        flagged_df = _with_candidate_flag(
            flagged_df, flag_col, F.xxhash64(*keys_df.columns), hashes, slots
        )
    is_candidate = F.expr(" OR ".join(flag_cols))
    return flagged_df.where(~is_candidate).select(*df.columns), flagged_df.where(
        is_candidate
    ).select(*df.columns)


def _with_candidate_flag(
    df: DataFrame, flag_col: str, key_hash: Column, hashes: DataFrame, slots: int
) -> DataFrame:
    """Add `flag_col`, which is false only if the row's `key_hash` is definitely not in `hashes`."""
    slot = F.expr(f"pmod(shiftright(_digest, 6), {slots})")
    bit_mask = F.expr("shiftleft(1L, int(_digest & 63))")
    bitmap = materialize(
        hashes.toDF("_digest")
        .groupBy(slot.alias("_slot"))
        .agg(F.bit_or(bit_mask).alias("_bits"))
    )
    joined_df = (
        df.withColumn("_digest", key_hash)
        .withColumn("_slot", slot)
        .join(F.broadcast(bitmap), "_slot", "left")
    )
    return joined_df.select(
        *df.columns, (F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0).alias(flag_col)
    )
