"""Tests for physical plan properties that affect scalability."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparing import collect_tuples
from tillstar.operators.joins import lookup_join
from tillstar.plans.gold import with_order_keys
from tillstar.queries import baskets, linkage, quality, reports, sales, star

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_lookup_join_splits_skewed_key_with_aggregated_lookup(
    spark, configured, hot_key
):
    skewed_df = spark.range(0, 1_800_000, 1, 16).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id % 5000) AS key", "sha1(string(id)) AS load"
    )
    lookup_df = (
        spark.range(20_000).selectExpr("id % 5000 AS key").groupBy("key").count()
    )
    with configured(NO_BROADCAST):
        joined_df = lookup_join(skewed_df, lookup_df, ["key"]).selectExpr(
            "spark_partition_id() AS task", "length(load) AS load", "count"
        )
        partition_sizes = [
            size
            for _, size, _ in collect_tuples(
                joined_df.groupBy("task").sum("load", "count")
            )
        ]
    assert sum(partition_sizes) == 1_800_000 * 40
    assert max(partition_sizes) < sum(partition_sizes) / 6


@pytest.mark.parametrize("hot_order", ["'0'", "NULL"])
def test_fact_join_splits_skewed_order_key(spark, configured, hot_order):
    lines_df = spark.range(0, 1_800_000, 1, 16).selectExpr(
        "id AS row_id",
        "md5(string(id)) AS item_id",
        f"IF(id % 3 = 0, {hot_order}, string(id div 4)) AS order_id",
    )
    orders_df = spark.range(450_000).selectExpr(
        "string(id) AS order_id",
        "DATE '2024-01-01' AS order_date",
        "'c' AS customer_id",
        "'s' AS store_id",
    )
    # Lines with a null join key must be evenly distributed even without AQE skew join handling.
    with configured(
        NO_BROADCAST
        | {"spark.sql.adaptive.skewJoin.enabled": str(hot_order != "NULL").lower()}
    ):
        joined_df = with_order_keys(lines_df, orders_df).withColumn(
            "task", F.spark_partition_id()
        )
        partition_stats_df = joined_df.groupBy("task").agg(
            F.count("*"), F.max("item_id"), F.max("store_id")
        )
        partition_sizes = [row[1] for row in collect_tuples(partition_stats_df)]
    assert sum(partition_sizes) == 1_800_000
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_regional_report_skips_customers_and_limits_before_final_shuffle(
    spark, generated_dir, plan_of
):
    plan = plan_of(reports.report_top_products_by_region(spark, generated_dir))
    line_columns = {"row_id", "item", "order_no", "product", "qty", "price"}
    assert get_scanned_columns(plan) == line_columns | {"title", "store", "region"}
    assert "WindowGroupLimit" in plan and re.search(r"dense_rank.*, 5, Partial", plan)


def test_retention_prunes_price_and_product_columns(spark, generated_dir, plan_of):
    columns = get_scanned_columns(
        plan_of(reports.report_retention_rate(spark, generated_dir))
    )
    assert columns == {
        "row_id",
        "item",
        "order_no",
        "order_date",
        "customer_name",
        "customer_id",
        "name",
    }


def test_line_measures_look_up_product_and_cost_in_single_join(
    spark, generated_dir, plan_of
):
    plan = plan_of(star.compute_line_measures(spark, generated_dir))
    assert len(re.findall(r"Location:.*raw_products", plan)) == 1
    assert plan.count("Join type:") == 1


def test_each_id_is_hashed_once(spark, generated_dir, plan_of):
    assert (
        plan_of(star.enrich_items_with_orders(spark, generated_dir)).count("sha1(") == 5
    )


@pytest.mark.parametrize("query, ids", [(star.enrich_items_with_orders, 5)])
def test_key_filter_does_not_recompute_hashes(
    spark, generated_dir, plan_of, query, ids
):
    assert (
        plan_of(
            query(spark, generated_dir).where("item_id < '1' AND order_id > '2'")
        ).count("sha1(")
        == ids
    )


def test_received_at_filter_is_pushed_down(spark, generated_dir, plan_of):
    assert "LessThan(received_at" in plan_of(
        sales.refresh_snapshot_diff(spark, generated_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        sales.daily_region_trend,
        sales.product_abc_classes,
        baskets.basket_association_rules,
        linkage.near_match_titles,
        quality.check_foreign_key,
    ],
)
def test_plans_avoid_cross_joins_python_udfs_and_forced_broadcasts(
    spark, awkward_dir, configured, plan_of, query
):
    with configured(NO_BROADCAST):
        plan = plan_of(query(spark, awkward_dir))
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas|Arrow|BroadcastExchange", plan
    )
