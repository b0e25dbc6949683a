"""Frequent pair and itemset mining with a minimum support count.

The support threshold avoids enumerating all item pairs in *large* baskets. Items that occur in exactly the same large
baskets form an *equivalence class* (the `kind` column), and only classes are paired within those baskets. A frequent
pair either occurs in a regular basket, in which case its classes supply the rest of its count, or its classes share
enough large baskets to make all their pairs frequent. The cost of pairing large baskets therefore depends on how they
overlap, not on their size or number.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join, repartition_for_fanout
from tillstar.operators.pairs import (
    count_item_frequencies,
    generate_cooccurrences,
    filter_by_items,
    pair_totals,
    with_item_columns,
)
from tillstar.sources.scratch import materialize, materialize_with_count
from tillstar.tables import union_by_name

LARGE_BASKET_ITEMS = 1_000

_PAIR_COLUMNS = ["item_a", "item_b"]


def frequent_pairs(
    members: DataFrame,
    min_baskets: int,
    large_basket_items: int = LARGE_BASKET_ITEMS,
    min_share: float = 0,
) -> DataFrame:
    """Return pairs `item_a < item_b` in at least `min_baskets` `baskets`, with item counts `baskets_a` and `baskets_b`.

    If `min_share` is set, a pair must also occur in at least that fraction of each item's baskets.
    """
    return _Baskets(members, min_baskets, large_basket_items).frequent_pairs(min_share)


def find_frequent_itemsets(
    members: DataFrame, min_baskets: int, large_basket_items: int = LARGE_BASKET_ITEMS
) -> DataFrame:
    """Return sets of two or more items in at least `min_baskets` baskets, as sorted `items` and a `baskets` count.

    An itemset can be frequent only if both subsets that omit one of its last two items are frequent. Each level
    therefore mines frequent pairs, treating the previous level's itemsets as items and each (basket, prefix) group
    as a basket. Unlike FP-growth, this never needs all the baskets of a popular item in one task.

    An item is shuffled once per pair it belongs to, so frequent items are dictionary-encoded as short codes.
    """
    frequent_items = count_item_frequencies(members).where(
        F.col("baskets") >= min_baskets
    )
    codes = materialize(
        frequent_items.select(
            "item", F.conv(F.monotonically_increasing_id(), 10, 36).alias("code")
        )
    )
    encoded = lookup_join(members, codes, ["item"], "inner").selectExpr(
        "basket", "code AS item"
    )
    exploded = _mine_itemsets_by_level(
        encoded, min_baskets, large_basket_items
    ).withColumn("code", F.explode("items"))
    by_itemset = lookup_join(exploded, codes, ["code"], "inner").groupBy(
        F.col("items").alias("codes"), "baskets"
    )
    return by_itemset.agg(F.sort_array(F.collect_list("item")).alias("items")).select(
        "items", "baskets"
    )


def _mine_itemsets_by_level(
    members: DataFrame, min_baskets: int, large_basket_items: int
) -> DataFrame:
    prefix_sql = "slice(item, 1, size(item) - 1)"
    extended_sql = "array_append(item_a, element_at(item_b, -1))"
    occurrences = members.selectExpr("basket", "array(item) AS item")
    levels = []
    while True:
        projected = occurrences.selectExpr(
            f"struct(basket AS whole, {prefix_sql} AS prefix) AS basket",
            "item",
            "1 AS weight",
        )
        baskets = _Baskets(
            materialize(projected) if levels else projected,
            min_baskets,
            large_basket_items,
        )
        frequent, frequent_count = materialize_with_count(baskets.frequent_pairs())
        levels.append(frequent.selectExpr(f"{extended_sql} AS items", "baskets"))
        # A frequent itemset of size k + 1 requires k + 1 frequent subsets at the current level.
        if frequent_count < len(levels) + 2:
            return union_by_name(levels)
        occurrences = baskets.holding(frequent).selectExpr(
            "basket.whole AS basket", f"{extended_sql} AS item"
        )


class _Baskets:
    """Basket members filtered to frequent items and split into regular and large baskets."""

    def __init__(self, members: DataFrame, min_baskets: int, large_basket_items: int):
        self.min_baskets = min_baskets
        self.items = materialize(
            count_item_frequencies(members).where(F.col("baskets") >= min_baskets)
        )
        members = filter_by_items(members, self.items)
        sizes = members.groupBy("basket").count()
        large_baskets, self.giant_count = materialize_with_count(
            sizes.where(F.col("count") > large_basket_items).select("basket")
        )
        self.in_giants = lookup_join(members, large_baskets, ["basket"], "left_semi")
        self.ordinary = (
            lookup_join(members, large_baskets, ["basket"], "left_anti")
            if self.giant_count
            else members
        )

    def frequent_pairs(self, min_share: float = 0) -> DataFrame:
        pair_counts = pair_totals(self.ordinary).select(*_PAIR_COLUMNS, "baskets")
        if self.giant_count:
            pair_counts = self._with_giants(pair_counts, min_share)
        frequent = with_item_columns(
            pair_counts.where(F.col("baskets") >= self.min_baskets), self.items
        )
        qualifying_pairs = frequent.where(
            F.col("baskets") / F.greatest("baskets_a", "baskets_b") >= min_share
        )
        return qualifying_pairs.select(
            *_PAIR_COLUMNS, "baskets", "baskets_a", "baskets_b"
        )

    def holding(self, pairs: DataFrame) -> DataFrame:
        """Return one row for each of the given pairs and each `basket` that contains it."""
        pair_items = materialize(
            pairs.select(F.explode(F.array(*_PAIR_COLUMNS)).alias("item")).distinct()
        )
        cooccurrences = generate_cooccurrences(
            filter_by_items(self.ordinary, pair_items)
        )
        regular_matches = lookup_join(
            cooccurrences, pairs, _PAIR_COLUMNS, "left_semi"
        ).select("basket", *_PAIR_COLUMNS)
        if not self.giant_count:
            return regular_matches
        item_a_matches = lookup_join(
            self.in_giants.selectExpr("basket", "item AS item_a"),
            pairs,
            ["item_a"],
            "inner",
        )
        large_matches = item_a_matches.join(
            self.in_giants.selectExpr("basket", "item AS item_b"),
            ["basket", "item_b"],
            "left_semi",
        )
        return regular_matches.unionByName(
            large_matches.select("basket", *_PAIR_COLUMNS)
        )

    def _with_giants(self, regular_pairs: DataFrame, min_share: float) -> DataFrame:
        """Add large-basket counts to `regular_pairs` and include pairs that are frequent in large baskets alone."""
        class_key = F.struct(
            *(
                F.bit_xor(F.xxhash64(F.lit(seed), "basket")).alias(f"half_{seed}")
                for seed in range(2)
            )
        )
        item_classes = materialize(
            self.in_giants.groupBy("item").agg(
                class_key.alias("kind"), F.count("*").alias("giants")
            )
        )
        basket_classes = lookup_join(
            self.in_giants, item_classes, ["item"], "inner"
        ).selectExpr("basket", "kind AS item", "1 AS weight")
        cross_class_counts = pair_totals(materialize(basket_classes.distinct())).select(
            *_PAIR_COLUMNS, "baskets"
        )
        same_class_counts = item_classes.selectExpr(
            "kind", "kind AS same", "giants"
        ).distinct()
        class_pair_counts = materialize(
            cross_class_counts.union(same_class_counts).toDF("low", "high", "giants")
        )

        for side in "ab":
            class_lookup = item_classes.selectExpr(
                f"item AS item_{side}", f"kind AS kind_{side}"
            )
            regular_pairs = lookup_join(regular_pairs, class_lookup, [f"item_{side}"])
        sorted_classes = F.sort_array(F.array("kind_a", "kind_b"))
        keyed_pairs = regular_pairs.withColumns(
            {"low": sorted_classes[0], "high": sorted_classes[1]}
        )
        with_large_counts = lookup_join(keyed_pairs, class_pair_counts, ["low", "high"])

        expanded = class_pair_counts.where(F.col("giants") >= self.min_baskets)
        item_stats = item_classes.join(self.items, "item")
        for end in ("low", "high"):
            class_lookup = item_stats.selectExpr(
                f"kind AS {end}", f"item AS {end}_item", "baskets"
            )
            expanded = lookup_join(expanded, class_lookup, [end], "inner").where(
                F.col("giants") / F.col("baskets") >= min_share
            )
            expanded = repartition_for_fanout(expanded.drop("baskets"), f"{end}_item")
        expanded = expanded.where("low_item != high_item")
        large_basket_pairs = expanded.selectExpr(
            "least(low_item, high_item)", "greatest(low_item, high_item)", "giants"
        )
        all_pairs = with_large_counts.selectExpr(
            *_PAIR_COLUMNS, "baskets + coalesce(giants, 0) AS baskets"
        ).union(large_basket_pairs)
        return all_pairs.groupBy(*_PAIR_COLUMNS).agg(F.max("baskets").alias("baskets"))
