"""Exact top-k maximum inner product search over vectors bucketed by norm.

Candidates are sorted by norm and split into fixed-size *stripes*. Each query first searches the highest-norm stripe
to get a score threshold (`floor`). Queries are then grouped into blocks by the candidate norm required to reach that
threshold, and each block is joined only to stripes containing a large enough norm. Each block-stripe pair (a *tile*)
is a small, independent unit of work that returns at most `k` hits per query, even when many vectors are identical.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.jobs import Batches, map_batches, stored_result
from tillstar.llm.kernels.norm_buckets import NO_THRESHOLD, TOLERANCE, Vectors, search
from tillstar.llm.kernels.ragged import RaggedArray
from tillstar.operators.joins import lookup_join
from tillstar.operators.ranking import top_rows, with_position
from tillstar.sources.scratch import materialize, materialize_with_metrics

STRIPE_VALUES = 1 << 18

_MAX_QUERIES = 1024
# Cap norms so that the product of any two fits in a signed 64-bit score.
_MAX_NORM = 3e9


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to `floor(scale * x)`. Null, non-finite and out-of-range components become null."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) <= _MAX_NORM, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    stripe_values: int = STRIPE_VALUES,
) -> DataFrame:
    """Return the top `k` candidates per query by inner product: `query_id`, `rank` (1-based), `vec_id` and `score`.

    Vectors are integer arrays, such as the output of `quantize`, so scores are exact. Each stripe holds about
    `stripe_values` components. With `skip_own_id`, candidates with the same ID as the query are excluded.

    Ties are broken by ascending ID. Rows are dropped if the ID, the vector or any component is null, or if the norm
    exceeds 3e9 and could overflow a score. Vectors with fewer dimensions are zero-padded, so an empty vector scores
    0. Queries and candidates are not deduplicated. Empty input produces no rows. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_inputs = [
        _filter_valid_vectors(df, id_column, vector_column)
        for df in (queries, candidates)
    ]
    return _find_top_k(*valid_inputs, k, skip_own_id, stripe_values)


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        F.col(id_column).cast("long"), F.col(vector_column).cast("array<long>")
    ).toDF("id", "vector")
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return vectors.withColumn("norm", F.sqrt(squared_norm)).where(
        F.isnotnull("id") & (F.col("norm") <= _MAX_NORM)
    )


@stored_result
def _find_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool,
    stripe_values: int,
) -> DataFrame:
    candidates, metrics = materialize_with_metrics(
        candidates, count=F.count("*"), width=F.max(F.size("vector"))
    )
    width = max(metrics["width"] or 0, 1)
    stripe_size = max(stripe_values // width, 1)
    block_size = min(stripe_size, _MAX_QUERIES)
    options = {"width": width, "k": k, "skip_own_id": skip_own_id}
    stripes = _pack_rows(
        candidates, [F.desc("norm"), "id"], stripe_size, F.max("norm")
    ).toDF("stripe", "vectors", "norm")

    first_stripe = stripes.where("stripe = 0").select(F.inline("vectors")).toArrow()
    first_stripe = candidates.sparkSession.sparkContext.broadcast(
        _to_vectors(first_stripe, width)
    )
    seed_search = partial(
        _search_highest_norms, stripe=first_stripe, block_size=block_size, **options
    )
    seeded = map_batches(
        queries,
        seed_search,
        f"{queries.schema.toDDL()}, hits array<struct<vec_id long, score long>>",
    )
    threshold = F.coalesce(F.get("hits", k - 1)["score"], F.lit(NO_THRESHOLD))
    seeded = materialize(
        seeded.withColumns(
            {"query": F.monotonically_increasing_id(), "floor": threshold}
        )
    )

    query_bounds = seeded.drop("hits").withColumn(
        "needed", F.col("floor") / F.greatest("norm", F.lit(0.5))
    )
    blocks = _pack_rows(
        query_bounds, ["needed", "query"], block_size, F.min("needed")
    ).toDF("block", "queries", "needed")
    stripe_id = F.explode(
        F.sequence(F.lit(0), F.lit(metrics["count"] // stripe_size).cast("long"))
    ).alias("stripe")
    tiles = (
        blocks.select("block", "needed", stripe_id)
        .where("stripe > 0")
        .join(stripes.drop("vectors"), "stripe")
    )
    tiles = tiles.where(F.col("norm") * (1 + TOLERANCE) >= F.col("needed")).select(
        "block", "stripe"
    )
    tiles = lookup_join(
        lookup_join(tiles, blocks, ["block"], "inner"), stripes, ["stripe"], "inner"
    )

    schema = "query long, query_id long, vec_id long, score long"
    hits = map_batches(
        tiles.select("queries", "vectors"), partial(_search_tiles, **options), schema
    )
    hits = hits.union(seeded.select("query", "id", F.inline("hits")))
    ranked = top_rows(hits, ["query"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", F.col("position").alias("rank"), "vec_id", "score")


def _pack_rows(
    df: DataFrame, order_by: list[Column | str], size: int, agg_expr: Column
) -> DataFrame:
    """Pack every `size` consecutive rows into one row holding the group index, the sorted rows and `agg_expr`."""
    numbered = with_position(df, [], order_by)
    rows = F.sort_array(F.collect_list(F.struct("position", *df.columns)))
    return materialize(
        numbered.groupBy(F.expr(f"(position - 1) DIV {size}"))
        .agg(rows, agg_expr)
        .toDF("n", "rows", "s")
    )


def _to_vectors(table: pa.Table, width: int) -> Vectors:
    """Pad or truncate vectors into a `width`-column matrix. Truncated components would only be multiplied by zero."""
    ragged = RaggedArray.of_lists(table["vector"].combine_chunks())
    ragged = ragged.slices(ragged.offsets[:-1], np.minimum(ragged.lengths, width))
    matrix = np.zeros((len(ragged), width), np.int64)
    matrix[np.arange(width) < ragged.lengths[:, None]] = ragged.values
    return Vectors(
        table["id"].to_numpy(),
        matrix,
        np.sqrt(np.square(matrix, dtype=np.float64).sum(axis=1)),
    )


def _search_highest_norms(
    batches: Batches,
    stripe: Broadcast,
    block_size: int,
    width: int,
    k: int,
    skip_own_id: bool,
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch.slice(start, block_size)
        for batch in batches
        for start in range(0, len(batch), block_size)
    ):
        hits = search(
            _to_vectors(pa.table(block), width),
            np.full(len(block), NO_THRESHOLD),
            stripe.value,
            k,
            skip_own_id,
        )
        offsets = pa.array(
            np.searchsorted(hits.query, np.arange(len(block) + 1)), pa.int32()
        )
        hit_structs = pa.StructArray.from_arrays(
            [hits.id, hits.score], ["vec_id", "score"]
        )
        yield block.append_column(
            "hits", pa.ListArray.from_arrays(offsets, hit_structs)
        )


def _search_tiles(
    batches: Batches, width: int, k: int, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    for tile in (
        tile for batch in batches for tile in zip(batch["queries"], batch["vectors"])
    ):
        block, stripe = (pa.Table.from_struct_array(rows.values) for rows in tile)
        queries = _to_vectors(block, width)
        hits = search(
            queries,
            block["floor"].to_numpy(),
            _to_vectors(stripe, width),
            k,
            skip_own_id,
        )
        query_columns = {
            "query": block["query"].to_numpy()[hits.query],
            "query_id": queries.ids[hits.query],
        }
        yield pa.record_batch(query_columns | {"vec_id": hits.id, "score": hits.score})
