"""Exact edit-distance join, implemented as an equi-join on hashed signatures.

Each string is split into equal chunks. `k` edits affect at most `k` chunks, so a matching string contains all other
chunks unchanged, each shifted by the preceding insertions and deletions. A signature is the hash of a string with `k`
chunks omitted. Because it covers most of the string, a common first name or brand does not put every string that
contains it into one bucket, and the number of signatures is independent of string length.

Strings that still land in a hot bucket, such as numbered guest accounts, differ only in the omitted chunks. Instead
of comparing them pairwise, the join splits those chunks recursively until no hot buckets remain.
"""

import json
from collections.abc import Sequence
from itertools import combinations, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join, repartition_for_fanout
from tillstar.sources.scratch import materialize, materialize_with_count
from tillstar.tables import union_by_name

HOT_SIGNATURE_THRESHOLD = 300

# Chunks per string, keyed by max edit distance. More chunks give more selective signatures, but more of them.
_CHUNKS = {1: 12, 2: 6}


class _Variant(NamedTuple):
    """A candidate edit pattern: the indices of the omitted chunks and the length change of each."""

    gaps: tuple[int, ...]
    growths: tuple[int, ...]


def edit_distance_join(
    left_texts: DataFrame,
    right_texts: DataFrame,
    max_edits: int,
    hot_threshold: int = HOT_SIGNATURE_THRESHOLD,
) -> DataFrame:
    """Return every (`text`, `other`) pair with a Levenshtein `distance` of at most `max_edits`.

    Both inputs must have a single column of distinct strings and are read more than once. `right_texts` generates
    several times more signatures per row, so it should be the smaller input.
    """
    num_chunks = _CHUNKS.get(max_edits, 2 * max_edits + 1)
    variants = _generate_variants(num_chunks, max_edits)
    unshifted_variants = [variant for variant in variants if not any(variant.growths)]

    left, right = (
        df.toDF("text").selectExpr("text", "text AS rest", "0L AS signature")
        for df in (left_texts, right_texts)
    )
    candidates = []
    while True:
        left, right = _extend_signatures(
            left, num_chunks, unshifted_variants
        ), _extend_signatures(right, num_chunks, variants)
        # Single-character chunks cannot be split further, and strings that share such a bucket are true near matches.
        bucket_sizes = (
            left.where(F.col("original_length") > num_chunks)
            .groupBy("signature")
            .count()
        )
        hot_signatures, hot_count = materialize_with_count(
            bucket_sizes.where(F.col("count") > hot_threshold)
        )
        if not hot_count:
            candidates.append(_join_on_signature(left, right))
            break
        candidates.append(
            _join_on_signature(
                lookup_join(left, hot_signatures, ["signature"], "left_anti"), right
            )
        )
        left, right = (
            materialize(lookup_join(df, hot_signatures, ["signature"], "left_semi"))
            for df in (left, right)
        )

    distance = F.levenshtein("text", "other", max_edits)
    return (
        union_by_name(candidates)
        .distinct()
        .withColumn("distance", distance)
        .where("distance >= 0")
    )


def _generate_variants(num_chunks: int, max_edits: int) -> list[_Variant]:
    length_deltas = product(range(-max_edits, max_edits + 1), repeat=max_edits)
    valid_deltas = [
        deltas for deltas in length_deltas if sum(map(abs, deltas)) <= max_edits
    ]
    return [
        _Variant(gaps, deltas)
        for gaps in combinations(range(num_chunks), max_edits)
        for deltas in valid_deltas
    ]


def _join_on_signature(left: DataFrame, right: DataFrame) -> DataFrame:
    renamed_right = right.select("signature", F.col("text").alias("other"))
    # Force a sort-merge join: the planner underestimates `explode` output and would broadcast an oversized side.
    return left.hint("merge").join(renamed_right, "signature").select("text", "other")


def _extend_signatures(
    texts: DataFrame, num_chunks: int, variants: Sequence[_Variant]
) -> DataFrame:
    """For each text and variant, hash the retained chunks of `rest` into `signature` and set `rest` to the gaps."""
    gap_count = len(variants[0].gaps)

    def offset_sql(chunk: str | int, gaps_before: int) -> str:
        """Build the SQL for a chunk's start offset, adjusted for length changes in the preceding gaps."""
        shift = "".join(f" + growths[{gap}]" for gap in range(gaps_before))
        return f"int(original_length * ({chunk}) div {num_chunks}{shift})"

    def substring_sql(start: str, end: str) -> str:
        return f"substring(rest, 1 + {start}, {end} - {start})"

    gap_starts = [offset_sql(f"gaps[{gap}]", gap) for gap in range(gap_count)]
    gap_ends = [offset_sql(f"gaps[{gap}] + 1", gap + 1) for gap in range(gap_count)]
    retained_sql = ", ".join(
        map(
            substring_sql,
            ["0", *gap_ends],
            [*gap_starts, offset_sql(num_chunks, gap_count)],
        )
    )
    omitted_sql = " || ".join(map(substring_sql, gap_starts, gap_ends))
    length_delta_sql = " + ".join(f"growths[{gap}]" for gap in range(gap_count))

    with_length = repartition_for_fanout(
        texts.selectExpr("text", "rest", "signature", "bigint(length(rest)) AS size"),
        "text",
    )
    with_variants = with_length.select("*", F.inline(_as_array(variants)))
    return with_variants.withColumn(
        "original_length", F.expr(f"size - ({length_delta_sql})")
    ).selectExpr(
        "text",
        "original_length",
        f"xxhash64(signature, original_length, gaps, {retained_sql}) AS signature",
        f"{omitted_sql} AS rest",
    )


def _as_array(variants: Sequence[_Variant]) -> Column:
    """Build a constant array of structs. Passing it as JSON takes one JVM call instead of one per number."""
    variants_json = json.dumps([variant._asdict() for variant in variants])
    return F.from_json(
        F.lit(variants_json), "array<struct<gaps: array<int>, growths: array<int>>>"
    )
