"""Count item co-occurrences without a self-join.

All functions operate on materialized *members*: one row per `basket` and `item`, with the source row count as
`weight`. Duplicates are handled by multiplying weights instead of pairing rows. Where a threshold applies, items that
cannot meet it are pruned first, and the rest of a large basket is split into tiles that are counted in parallel.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join, estimate_partition_count
from tillstar.operators.packing import packed, unpack_keys
from tillstar.operators.ranking import top_rows, top_with_ties
from tillstar.sources.scratch import materialize, materialize_with_metrics

BLOCK_ITEMS = 200


def basket_members(
    rows: DataFrame, basket: Column | str, item: Column | str
) -> DataFrame:
    """Aggregate rows into materialized members, dropping rows with a null basket or item."""
    valid_rows = (
        rows.select(basket, item)
        .toDF("basket", "item")
        .where("basket IS NOT NULL AND item IS NOT NULL")
    )
    packed_columns = {
        name: packed(name) for name, dtype in valid_rows.dtypes if dtype == "string"
    }
    members = (
        valid_rows.withColumns(packed_columns)
        .groupBy("basket", "item")
        .agg(F.count("*").alias("weight"))
    )
    return materialize(unpack_keys(members, packed_columns))


def count_item_frequencies(members: DataFrame) -> DataFrame:
    """Count the `baskets` that contain each item."""
    return members.groupBy("item").agg(F.count("*").alias("baskets"))


def filter_by_items(members: DataFrame, items: DataFrame) -> DataFrame:
    return lookup_join(members, items.select("item"), ["item"], "left_semi")


def with_item_columns(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Join `items` (one row per `item`) to both sides of each pair, suffixing its columns with `_a` and `_b`."""
    for side in "ab":
        item_lookup = items.toDF(*(f"{column}_{side}" for column in items.columns))
        pairs = lookup_join(pairs, item_lookup, [f"item_{side}"], "inner")
    return pairs


def pair_totals(members: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Count the shared `baskets` and source row pairs (`weight`) for each pair `item_a < item_b`.

    Co-occurrences are aggregated map-side, so only partial counts are shuffled.
    """
    return _aggregate_pairs(generate_cooccurrences(members, block_items))


def generate_cooccurrences(
    members: DataFrame,
    block_items: int = BLOCK_ITEMS,
    basket: Sequence[str] = ("basket",),
) -> DataFrame:
    """Return one row per basket and item pair. Callers should aggregate or filter the result immediately.

    Each basket, identified by the `basket` columns, is hashed into blocks of about `block_items` items. A tile pairs
    a block with itself or another block, so no group holds more than two blocks regardless of basket size. A typical
    basket fits in a single tile.
    """
    # Count by basket hash, which is cheaper to shuffle. A collision only splits both baskets into more blocks.
    hashed = members.withColumn("digest", F.xxhash64(*basket))
    block_counts = hashed.groupBy("digest").agg(
        F.ceil(F.count("*") / block_items).alias("blocks")
    )
    large_baskets = materialize(block_counts.where("blocks > 1"))
    return _generate_cooccurrences_by_tile(
        hashed.join(large_baskets, "digest", "left").fillna({"blocks": 1}),
        estimate_partition_count(members),
        basket,
    )


def _generate_cooccurrences_by_tile(
    members: DataFrame, num_partitions: int, basket: Sequence[str] = ("basket",)
) -> DataFrame:
    """Generate co-occurrences from members whose `blocks` column holds their basket's block count."""
    blocked = members.selectExpr(
        *basket,
        "struct(item, weight) AS member",
        "pmod(xxhash64(item), blocks) AS block",
        "explode(sequence(0L, blocks - 1)) AS facing",
    )
    tile_keys = [*basket, "low", "high"]
    tiles = (
        blocked.withColumns(
            {"low": F.least("block", "facing"), "high": F.greatest("block", "facing")}
        )
        # Tiles are small but expensive to process, so fix the partition count to prevent AQE from coalescing them.
        .repartition(num_partitions, *tile_keys)
        .groupBy(*tile_keys)
        .agg(
            F.expr("collect_list(member) FILTER (WHERE block = low)").alias("own"),
            F.expr("collect_list(member) FILTER (WHERE block != low)").alias("other"),
        )
    )
    partners_sql = "IF(low = high, slice(own, place + 2, size(own)), other)"
    return (
        tiles.selectExpr("*", "posexplode(own) AS (place, member)")
        .selectExpr(*basket, "member.*", f"{partners_sql} AS partners")
        .selectExpr("*", "inline(partners) AS (partner, partner_weight)")
        .selectExpr(
            *basket,
            "least(item, partner) AS item_a",
            "greatest(item, partner) AS item_b",
            "weight * partner_weight AS weight",
        )
    )


def _aggregate_pairs(cooccurrences: DataFrame) -> DataFrame:
    return cooccurrences.groupBy("item_a", "item_b").agg(
        F.count("*").alias("baskets"), F.sum("weight").alias("weight")
    )


def compute_weight_bounds(members: DataFrame) -> DataFrame:
    """Compute each item's `reach`, an upper bound on the weight of any pair that contains it.

    The bound assumes the other item has the maximum weight in every basket, so no pairs need to be generated.
    Baskets are identified by hash here, and the bound still holds if two hashes collide.
    """
    hashed = members.select(F.xxhash64("basket").alias("digest"), "item", "weight")
    max_weights = (
        hashed.where("weight > 1").groupBy("digest").agg(F.max("weight").alias("peak"))
    )
    with_max_weight = lookup_join(hashed, max_weights, ["digest"]).fillna({"peak": 1})
    return with_max_weight.groupBy("item").agg(
        F.sum(F.col("weight") * F.col("peak")).alias("reach")
    )


def find_top_pairs(
    members: DataFrame, count: int, shortlist: int = BLOCK_ITEMS
) -> DataFrame:
    """Return exact `pair_totals` for the top `count` pairs by weight, including ties.

    Pairs among the `shortlist` items with the highest weight bounds set a minimum weight. If any other item could
    reach that minimum, the totals are recomputed over all items that can.
    """
    weight_bounds = materialize(compute_weight_bounds(members))
    top_items = weight_bounds.orderBy(F.desc("reach"), "item").take(shortlist)
    shortlisted = members.where(F.col("item").isin([row.item for row in top_items]))
    top_pairs = top_with_ties(_shortlist_totals(shortlisted), [], "weight", count)
    top_pairs, metrics = materialize_with_metrics(
        top_pairs, pairs=F.count("*"), lightest=F.min("weight")
    )

    min_weight = metrics["lightest"] if metrics["pairs"] >= count else 0
    if len(top_items) < shortlist or top_items[-1].reach < min_weight:
        return top_pairs
    return top_with_ties(
        _find_pairs_with_min_weight(members, weight_bounds, min_weight),
        [],
        "weight",
        count,
    )


def find_top_pairs_by_group(
    members: DataFrame,
    count: int,
    group_key_fn: Callable[[str], Column],
    shortlist: int = 32,
) -> DataFrame:
    """Return the top pairs per item group, as in `find_top_pairs`. Groups must not share baskets.

    `group_key_fn` maps an item column name to its group key. Each group gets a minimum weight from its own
    shortlist, and only items that can reach it are fully paired.
    """
    weight_bounds = materialize(compute_weight_bounds(members)).withColumn(
        "group", group_key_fn("item")
    )
    top_items = top_rows(weight_bounds, ["group"], [F.desc("reach"), "item"], shortlist)
    shortlist_pairs = _shortlist_totals(filter_by_items(members, top_items)).withColumn(
        "group", group_key_fn("item_a")
    )
    thresholds = top_rows(shortlist_pairs, ["group"], [F.desc("weight")], count).where(
        F.col("position") == count
    )
    with_thresholds = lookup_join(
        weight_bounds, thresholds.selectExpr("group", "weight AS floor"), ["group"]
    )
    candidates = materialize(
        with_thresholds.where("reach >= coalesce(floor, 0)").select("item")
    )
    return top_with_ties(
        pair_totals(filter_by_items(members, candidates)),
        [group_key_fn("item_a")],
        "weight",
        count,
    )


def _shortlist_totals(shortlisted: DataFrame) -> DataFrame:
    """Compute `pair_totals` for shortlisted items. The shortlist bounds basket size, so no splitting is needed."""
    return _aggregate_pairs(
        _generate_cooccurrences_by_tile(
            shortlisted.withColumn("blocks", F.lit(1)),
            estimate_partition_count(shortlisted),
        )
    )


def find_frequent_pairs(members: DataFrame, share_denominator: int) -> DataFrame:
    """Return exact `pair_totals` for pairs with at least `1 / share_denominator` of the total pair weight."""
    weight = F.col("weight").cast("decimal(18,0)")
    per_basket = members.groupBy("basket").agg(
        F.sum("weight").alias("weight"), F.sum(weight * weight).alias("squares")
    )
    (doubled_total,) = per_basket.agg(F.sum(weight * weight - F.col("squares"))).first()
    min_weight = -(-int(doubled_total or 0) // (2 * share_denominator))
    return _find_pairs_with_min_weight(
        members, materialize(compute_weight_bounds(members)), min_weight
    )


def _find_pairs_with_min_weight(
    members: DataFrame, weight_bounds: DataFrame, floor: int
) -> DataFrame:
    return pair_totals(
        filter_by_items(members, weight_bounds.where(F.col("reach") >= floor))
    ).where(F.col("weight") >= floor)
