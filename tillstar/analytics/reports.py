"""The four dashboard reports, available individually or combined. All take the gold layer tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillstar.analytics import baskets, customers, sales
from tillstar.operators.ranking import top_ranks, top_rows, with_position
from tillstar.session import adaptive_broadcasts_only, run_concurrently
from tillstar.sources.scratch import materialize
from tillstar.tables import Tables, union_by_name

MAX_REGIONAL_RANK = 5
TOP_SPENDERS_LIMIT = 15
TOP_PAIRS_LIMIT = 10


def top_products_by_region(gold: Tables, ranks: int = MAX_REGIONAL_RANK) -> DataFrame:
    """Return each region's products with a revenue rank of at most `ranks`. Ties can produce extra rows."""
    top_products = _get_top_regional_products(gold, ranks).orderBy(
        *_region_sort_order()
    )
    return top_products.select(
        "store_region", "product_name", F.col("total_revenue").cast("double")
    )


def customer_segments(gold: Tables, count: int = TOP_SPENDERS_LIMIT) -> DataFrame:
    """Return the top `count` customers by spend, with their value segment among all buyers."""
    top_spenders = _get_top_spenders(gold, count).orderBy("position")
    return top_spenders.select(
        "customer_full_name", F.col("total_spending").cast("double"), "value_segment"
    )


def product_pairs(gold: Tables, count: int = TOP_PAIRS_LIMIT) -> DataFrame:
    """Return the `count` product pairs whose lines most often co-occur in an order."""
    return (
        baskets.top_product_pairs(gold, count).orderBy(*_pair_sort_order()).limit(count)
    )


def retention_rate(gold: Tables) -> DataFrame:
    """Return the buyer count, the number active in multiple quarters, and their share formatted like "33.3%"."""
    return customers.retained_share(gold).select(
        "buyers", "retained", _format_retention_rate().alias("retention_rate")
    )


REPORTS = {
    "top_products": top_products_by_region,
    "customer_segments": customer_segments,
    "product_pairs": product_pairs,
    "retention_rate": retention_rate,
}


def dashboard(gold: Tables, warehouses: DataFrame | None = None) -> DataFrame:
    """Combine all four reports into one table of `report`, `position`, `label`, `detail` and `amount`.

    Given a stored snapshot, the reports stay consistent even if a refresh is published concurrently. If the tables
    hold multiple warehouses, `warehouses` lists the values of their scope columns. The same jobs then compute the
    reports for each warehouse, including a retention rate for those with no sales.
    """
    scope = [] if warehouses is None else warehouses.columns

    def format_panel(
        report: str,
        df: DataFrame,
        label: str,
        detail: str = "NULL",
        amount: str = "NULL",
    ) -> DataFrame:
        return df.selectExpr(
            *scope,
            f"'{report}' AS report",
            "int(position) AS position",
            f"{label} AS label",
            f"string({detail}) AS detail",
            f"double({amount}) AS amount",
        )

    def build_products_panel() -> DataFrame:
        df = with_position(
            _get_top_regional_products(gold, MAX_REGIONAL_RANK, scope),
            scope,
            _region_sort_order(),
        )
        return format_panel(
            "top_products", df, "store_region", "product_name", "total_revenue"
        )

    def build_spenders_panel() -> DataFrame:
        df = _get_top_spenders(gold, TOP_SPENDERS_LIMIT, scope)
        return format_panel(
            "customer_segments",
            df,
            "customer_full_name",
            "value_segment",
            "total_spending",
        )

    def build_pairs_panel() -> DataFrame:
        df = top_rows(
            baskets.top_product_pairs(gold, TOP_PAIRS_LIMIT, scope),
            scope,
            _pair_sort_order(),
            TOP_PAIRS_LIMIT,
        )
        return format_panel(
            "product_pairs",
            df,
            "primary_product",
            "secondary_product",
            "times_purchased_together",
        )

    def build_retention_panel() -> DataFrame:
        retention = customers.retained_share(gold, scope)
        df = warehouses.join(retention, scope, "left") if scope else retention
        return format_panel(
            "retention_rate",
            df.withColumns({"position": F.lit(1), "rate": _format_retention_rate()}),
            "rate",
        )

    spark = gold["fact_sales"].sparkSession
    panel_builders = (
        build_products_panel,
        build_spenders_panel,
        build_pairs_panel,
        build_retention_panel,
    )
    if not scope:
        return union_by_name(run_concurrently(spark, *panel_builders))
    # Multi-warehouse dimensions are far larger than their file sizes suggest, so run the final joins in this block too.
    with adaptive_broadcasts_only(spark):
        return materialize(
            union_by_name(run_concurrently(spark, *panel_builders)).join(
                warehouses, scope, "left_semi"
            )
        )


def _format_retention_rate() -> Column:
    # Unlike `round` and `bround`, `format_number` applies half-even rounding to the exact binary value.
    return F.concat(F.format_number(F.zeroifnull("retained_percent"), 1), F.lit("%"))


def _get_top_regional_products(
    gold: Tables, ranks: int, scope: Sequence[str] = ()
) -> DataFrame:
    totals = sales.regional_product_revenue(gold, scope)
    return top_ranks(
        totals, [*scope, "store_region"], "total_revenue", "sales_rank", ranks
    )


def _get_top_spenders(gold: Tables, count: int, scope: Sequence[str] = ()) -> DataFrame:
    """Return the top spenders. Segments depend only on position and buyer count, so no full sort is needed."""
    spend = customers.spend_by_customer(gold, scope)
    # Fetch one extra row: the row for unresolved customers counts towards segmentation but is not returned.
    if scope:
        spend = materialize(spend)
        buyer_counts = spend.groupBy(*scope).agg(F.count("*").alias("position_total"))
        top_spenders = top_rows(spend, scope, customers.by_spend(), count + 1).join(
            buyer_counts, list(scope)
        )
    else:
        observation = Observation()
        candidates = (
            spend.observe(observation, F.count("*").alias("buyers"))
            .orderBy(*customers.by_spend())
            .limit(count + 1)
        )
        top_spenders = top_rows(
            materialize(candidates), scope, customers.by_spend(), count + 1
        )
        top_spenders = top_spenders.withColumn(
            "position_total", F.lit(observation.get["buyers"])
        )
    customer_names = gold["dim_customer"].select(
        *scope, "customer_id", F.col("name").alias("customer_full_name")
    )
    named_spenders = customers.with_value_segment(top_spenders).join(
        customer_names, [*scope, "customer_id"]
    )
    return top_rows(named_spenders, scope, customers.by_spend(), count)


def _region_sort_order() -> list[Column]:
    return [
        F.asc_nulls_last("store_region"),
        F.desc_nulls_first("total_revenue"),
        F.asc_nulls_last("product_name"),
    ]


def _pair_sort_order() -> list[Column]:
    tie_breakers = [
        F.asc_nulls_last("primary_product"),
        F.asc_nulls_last("secondary_product"),
    ]
    return [F.desc("times_purchased_together"), *tie_breakers]
