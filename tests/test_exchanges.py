"""Tests for the data each job shuffles and broadcasts, which determines its disk and memory usage."""

from functools import partial

import pytest

from tests.comparing import collect_tuples
from tests.exchanges import capture_exchanges, get_shuffled_types
from tillstar.operators import itemsets, pairs
from tillstar.queries.catalogue import QUERIES


@pytest.fixture
def job(spark, single_sale_dir):
    return lambda name, data_dir=single_sale_dir: partial(
        QUERIES[name], spark, data_dir
    )


def test_franchise_refresh_does_not_auto_broadcast_parent_tables(
    spark, job, awkward_dir
):
    original_conf = spark.conf.getAll
    exchanges = capture_exchanges(job("warehouse_full_refresh", awkward_dir))
    broadcast_columns = {
        name
        for exchange in exchanges
        if exchange.is_broadcast
        for name in exchange.columns
    }
    assert broadcast_columns.isdisjoint(
        {"date_key", "order_id", "customer_id", "product_id", "store_id"}
    )
    assert spark.conf.getAll == original_conf


def test_franchise_dashboards_do_not_auto_broadcast_dimensions(job, awkward_dir):
    exchanges = capture_exchanges(job("franchise_dashboards", awkward_dir))
    broadcast_columns = {
        name
        for exchange in exchanges
        if exchange.is_broadcast
        for name in exchange.columns
    }
    assert broadcast_columns.isdisjoint(
        {"customer_full_name", "product_name", "primary_product", "store_region"}
    )


def test_recommendations_are_ranked_without_shuffling_candidates(job):
    assert not get_shuffled_types(job("product_recommendations"), "score", "max")


def test_upsert_shuffles_packed_keys(job):
    assert get_shuffled_types(job("upsert_fact_sales"), "item_id") == {"binary"}


def test_star_join_shuffles_packed_keys(job):
    assert get_shuffled_types(job("star_join"), "item_id", "order_id") == {"binary"}


def test_dashboard_shuffles_packed_baskets(job):
    assert get_shuffled_types(job("dashboard_reports"), "basket") == {"binary"}


def test_fact_stream_deduplicates_only_candidate_duplicates(job):
    item_plans = [
        exchange.plan
        for exchange in capture_exchanges(job("stream_fact_sales"))
        if "quantity" in exchange.columns
    ]
    item_plans = [
        plan
        for plan in item_plans
        if plan.startswith("Exchange hashpartitioning(item_id")
    ]
    assert item_plans and all("_bits" in plan for plan in item_plans)


def test_purge_shuffles_packed_keys(job):
    assert get_shuffled_types(
        job("purge_customers_cascade"), "item_id", "order_id"
    ) == {"binary"}


def test_fact_sales_shuffles_packed_keys(job):
    assert get_shuffled_types(job("gold_fact_sales"), "item_id", "order_id") == {
        "binary"
    }


def test_foreign_key_check_shuffles_packed_keys(job):
    assert get_shuffled_types(job("check_foreign_key"), "item_id", "order_id") == {
        "binary"
    }


def test_audit_timestamps_deduplicates_only_candidate_duplicate_items(job):
    item_plans = [
        exchange.plan
        for exchange in capture_exchanges(job("audit_timestamps"))
        if "quantity" in exchange.columns
    ]
    item_plans = [
        plan
        for plan in item_plans
        if plan.startswith("Exchange hashpartitioning(item_id")
    ]
    assert item_plans and all("_bits" in plan for plan in item_plans)


def test_full_refresh_shuffles_packed_keys(job):
    assert get_shuffled_types(job("load_row_counts"), "item_id", "order_id") == {
        "binary"
    }


def test_linkage_model_counts_past_orders_by_packed_keys(job):
    shuffle_schemas = [
        exchange.columns
        for exchange in capture_exchanges(job("customer_linkage_model"))
        if not exchange.is_broadcast
    ]
    count_schemas = [
        columns
        for columns in shuffle_schemas
        if {"customer_id", "count"} <= columns.keys() and len(columns) <= 3
    ]
    assert {columns["customer_id"] for columns in count_schemas} == {"binary"}


def test_dedup_identifies_dropped_rows_by_packed_keys(job):
    assert get_shuffled_types(job("dedup_keep_first"), "key") == {"binary"}


def test_frequent_itemsets_are_counted_over_packed_baskets(job):
    basket_types = get_shuffled_types(job("frequent_product_sets"), "basket")
    assert basket_types == {"binary", "struct<whole:binary,prefix:array<string>>"}


def test_gold_layer_rebuild_shuffles_packed_keys(job):
    assert get_shuffled_types(job("gold_layer_rebuild"), "item_id", "order_id") == {
        "binary"
    }


def shuffles_only_prefiltered_rows(exchanges, key: str, column: str) -> bool:
    """Return whether rows containing `column` are shuffled by `key` and are prefiltered before every such shuffle."""
    plans = [
        exchange.plan
        for exchange in exchanges
        if column in exchange.columns and "_digest" not in exchange.columns
    ]
    plans = [
        plan for plan in plans if plan.startswith(f"Exchange hashpartitioning({key}")
    ]
    return bool(plans) and all("_bits" in plan for plan in plans)


def test_fact_stream_prefilters_orders_and_joins_on_packed_keys(job, configured):
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        exchanges = capture_exchanges(job("stream_fact_sales"))
    assert shuffles_only_prefiltered_rows(
        exchanges, "order_id", "valueWithExtremumOrdering"
    )
    assert {
        exchange.columns["order_id"]
        for exchange in exchanges
        if "customer_name" in exchange.columns
    } == {"binary"}


def test_fact_sales_deduplicates_only_candidate_duplicates(job):
    assert shuffles_only_prefiltered_rows(
        capture_exchanges(job("gold_fact_sales")), "item_id", "quantity"
    )


def test_audit_timestamps_deduplicates_only_candidate_duplicate_orders(job):
    assert shuffles_only_prefiltered_rows(
        capture_exchanges(job("audit_timestamps")),
        "order_id",
        "valueWithExtremumOrdering",
    )


def test_frequent_itemsets_deduplicate_only_candidate_duplicates_without_joining_orders(
    job,
):
    exchanges = capture_exchanges(job("frequent_product_sets"))
    assert shuffles_only_prefiltered_rows(exchanges, "item_id", "product_title")
    assert all(
        "item_id" in exchange.columns and "_digest" not in exchange.columns
        for exchange in filter_order_id_exchanges(exchanges)
    )


def filter_order_id_exchanges(exchanges):
    return [exchange for exchange in exchanges if "order_id" in exchange.columns]


def test_long_items_are_encoded_for_pairing_and_decoded_in_result(spark, monkeypatch):
    paired_codes = set()

    def pair_totals_spy(basket_items_df):
        paired_codes.update(
            code
            for (code,) in collect_tuples(basket_items_df.selectExpr("explode(item)"))
        )
        return pairs.pair_totals(basket_items_df)

    monkeypatch.setattr(itemsets, "pair_totals", pair_totals_spy)
    tea, milk, rare = "t" * 36, "m" * 36, "r" * 36
    basket_items_df = spark.createDataFrame(
        [(1, tea), (1, milk), (2, tea), (2, milk), (2, rare)], "basket int, item string"
    )
    assert [
        tuple(row)
        for row in itemsets.find_frequent_itemsets(basket_items_df, 2).collect()
    ] == [([milk, tea], 2)]
    assert len(paired_codes) == 2 and max(map(len, paired_codes)) <= 8
