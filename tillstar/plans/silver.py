"""The silver layer: keyed, deduplicated and typed tables with resolved foreign keys.

Every table is cleaned during the scan, shuffled once to keep the first row per key, and then linked to its parent.
Keys are packed for the shuffles. Rows keep their `row_id` and the flags used by the layer's data quality checks.
"""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import parse_date
from tillstar.functions.text import (
    last_word,
    lower_label,
    match_key,
    strip,
    title_label,
)
from tillstar.operators.cleanse import (
    with_required_key,
    with_pushdown_barrier,
    with_keys,
    with_money,
    normalise_nulls,
    with_quantity,
)
from tillstar.operators.dedup import keep_first, keep_first_by_rank
from tillstar.operators.matching import build_name_index, resolve_matches
from tillstar.operators.packing import pack_keys, unpack_keys
from tillstar.operators.sieve import split_duplicate_candidates
from tillstar.schemas import BRONZE, SILVER, get_id_column
from tillstar.tables import LazyTables, Tables


def plan(
    bronze: Tables,
    run_time: datetime | None = None,
    scope: Sequence[str] = (),
    sift: bool = False,
    sift_orders: bool = False,
) -> LazyTables:
    """Lazily define the five silver tables from a bronze layer or the raw feeds.

    `sift` enables the duplicate prefilter described in `prepare_lines`, which runs when the order lines are first
    accessed. `sift_orders` does the same for orders, but prevents the optimizer from eliminating unused joins to them.
    """
    transformed_at = F.lit(run_time or datetime.now(UTC))

    def make_builder(
        name: str, transform: Callable[..., DataFrame], *parents: str
    ) -> Callable[[], DataFrame]:
        return lambda: transform(
            bronze[name], *(silver[parent] for parent in parents), scope
        ).withColumn("transformed_at", transformed_at)

    silver = LazyTables(
        {
            "customers": make_builder("customers", customers),
            "stores": make_builder("stores", stores),
            "products": make_builder("products", products),
            "orders": make_builder(
                "orders", partial(orders, sift=sift_orders), "customers"
            ),
            "order_items": make_builder(
                "order_items", partial(order_items, sift=sift), "products"
            ),
        },
        unique_keys=True,
    )
    return silver


def referenced_orders(bronze: Tables, scope: Sequence[str] = ()) -> DataFrame:
    """Return every `order_id` referenced by a raw line. Lines arrive clustered by order, so few rows are shuffled."""
    order_numbers = bronze["order_items"].select(*scope, "order_no").distinct()
    return with_required_key(
        normalise_nulls(order_numbers, ["order_no"]), "order_id", "order_no"
    )


def keyed_rows(raw: DataFrame, table_name: str) -> DataFrame:
    """Normalise nulls in a bronze table, drop rows without an ID and add the silver key. Duplicates are kept."""
    bronze_table = BRONZE[table_name]
    (key_col,) = SILVER[table_name].key
    return with_required_key(
        normalise_nulls(raw, bronze_table.columns), key_col, get_id_column(bronze_table)
    )


def _clean_and_deduplicate(
    df: DataFrame, key_cols: Sequence[str], *passthrough: str, **derived: Column
) -> DataFrame:
    cleaned_df = df.select(
        *key_cols,
        "row_id",
        *passthrough,
        *(value.alias(name) for name, value in derived.items()),
    )
    return keep_first(cleaned_df, key_cols)


def customers(raw: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    return _clean_and_deduplicate(
        keyed_rows(raw, "customers"),
        [*scope, "customer_id"],
        "name",
        "city",
        registration_date=parse_date("registration_date"),
        customer_type=title_label("customer_type"),
    )


def stores(raw: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Build the stores table. A missing region defaults to the last word of the title, which is usually the region."""
    deduplicated_df = _clean_and_deduplicate(
        keyed_rows(raw, "stores"),
        [*scope, "store_id"],
        "city",
        title=title_label("title"),
        region=title_label("region"),
    )
    region_missing = F.expr("region IS NULL OR region = 'None'")
    region = F.when(region_missing, last_word("title")).otherwise(F.col("region"))
    return deduplicated_df.withColumns(
        {"region_missing": region_missing, "region": region}
    )


def products(raw: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    return _clean_and_deduplicate(
        with_money(keyed_rows(raw, "products"), "cost", "cost"),
        [*scope, "product_id"],
        "cost",
        "cost_overflow",
        title=strip("title"),
        category=title_label("category"),
    )


def prepare_orders(
    raw: DataFrame,
    scope: Sequence[str] = (),
    carry: Sequence[str] = (),
    sift: bool = False,
    keep_repeats: bool = False,
) -> DataFrame:
    """Clean and deduplicate orders ahead of the customer lookup.

    `carry` lists extra raw columns to pass through. See `prepare_lines` for `sift` and `keep_repeats`.
    """
    return unpack_keys(
        _prepare_packed_orders(raw, scope, carry, sift, keep_repeats),
        ["order_id", "store_id"],
    )


def _prepare_packed_orders(
    raw: DataFrame,
    scope: Sequence[str],
    carry: Sequence[str] = (),
    sift: bool = False,
    keep_repeats: bool = False,
) -> DataFrame:
    key_cols = [*scope, "order_id"]
    keyed_df = keyed_rows(raw, "orders")

    def parse(df: DataFrame) -> DataFrame:
        return pack_keys(with_keys(df, store_id="store")).select(
            *key_cols,
            "row_id",
            "customer_name",
            "store_id",
            *carry,
            parse_date("order_date").alias("order_date"),
            lower_label("status").alias("status"),
        )

    if keep_repeats:
        orders_df = with_pushdown_barrier(parse(keyed_df), "store_id")
    elif sift:
        unique, candidates = split_duplicate_candidates(keyed_df, key_cols)
        orders_df = with_pushdown_barrier(parse(unique), "store_id").unionByName(
            keep_first(parse(candidates), key_cols)
        )
    else:
        orders_df = keep_first(parse(keyed_df), key_cols)
    return orders_df.withColumn("match_key", match_key("customer_name"))


def link_customers(
    orders_df: DataFrame, known_customers: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    return resolve_matches(
        orders_df,
        build_name_index(known_customers, "name", ["customer_id"], scope),
        scope,
    )


def orders(
    raw: DataFrame,
    known_customers: DataFrame,
    scope: Sequence[str] = (),
    sift: bool = False,
) -> DataFrame:
    """Build orders, linked to customers by unambiguous name match. The store key is derived, not looked up.

    `packed_order_id` is included as a join key, because without `sift` the optimizer knows it is unique.
    """
    linked_df = link_customers(
        _prepare_packed_orders(raw, scope, sift=sift), known_customers, scope
    )
    return unpack_keys(
        linked_df.withColumn("packed_order_id", F.col("order_id")),
        ["order_id", "store_id"],
    )


def prepare_lines(
    raw: DataFrame,
    scope: Sequence[str] = (),
    sift: bool = False,
    keep_repeats: bool = False,
) -> DataFrame:
    """Clean and deduplicate order lines ahead of the product lookup.

    With `sift`, an extra scan of the IDs finds possible duplicates, and only those lines are shuffled. This pays off
    when all columns are written, especially as lines in their original order compress better.
    `keep_repeats` skips both the scan and the shuffle, for callers that deduplicate by key themselves.
    """
    key_cols = [*scope, "item_id"]
    keyed_df = keyed_rows(raw, "order_items")

    def deduplicate(df: DataFrame) -> DataFrame:
        return unpack_keys(
            keep_first_by_rank(pack_keys(_parse_lines(df, scope)), key_cols),
            ["item_id", "order_id"],
        )

    if keep_repeats:
        lines_df = with_pushdown_barrier(_parse_lines(keyed_df, scope), "order_id")
    elif sift:
        unique, candidates = split_duplicate_candidates(keyed_df, key_cols)
        lines_df = with_pushdown_barrier(
            _parse_lines(unique, scope), "order_id"
        ).unionByName(deduplicate(candidates))
    else:
        lines_df = deduplicate(keyed_df)
    # The match key is as long as the title, so derive it after the shuffle to reduce shuffle size.
    return lines_df.withColumn("match_key", match_key("product_title"))


def _parse_lines(keyed_df: DataFrame, scope: Sequence[str]) -> DataFrame:
    lines_with_quantity = with_quantity(
        with_keys(keyed_df, order_id="order_no"), "quantity", "qty"
    )
    return with_money(lines_with_quantity, "unit_price", "price").select(
        *scope,
        "item_id",
        "row_id",
        "order_id",
        "quantity",
        "quantity_overflow",
        "unit_price",
        "unit_price_overflow",
        F.col("product").alias("product_title"),
    )


def link_products(
    lines_df: DataFrame, catalogue: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Match lines to products by title, adding `unit_cost` to avoid a second lookup. Spark prunes it if unused."""
    products_df = catalogue.withColumnRenamed("cost", "unit_cost")
    return resolve_matches(
        lines_df,
        build_name_index(products_df, "title", ["product_id", "unit_cost"], scope),
        scope,
    )


def order_items(
    raw: DataFrame, catalogue: DataFrame, scope: Sequence[str] = (), sift: bool = False
) -> DataFrame:
    """Build order lines, linked to products by unambiguous title match. The order key is derived, not looked up."""
    return link_products(prepare_lines(raw, scope, sift), catalogue, scope)
