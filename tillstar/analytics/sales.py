"""Revenue by product, store and region. Cancelled orders are included, as they are in the fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.analytics.star import (
    MONEY_TOTAL_TYPE,
    dated_order_sales,
    dated_sales,
    join_dimension,
    money_sum,
)
from tillstar.functions.numbers import safe_percent, safe_divide
from tillstar.operators.ranking import with_dense_rank, with_running_totals
from tillstar.tables import Tables

CANCELLED_STATUSES = ("cancelled", "canceled")


def regional_product_revenue(gold: Tables, scope: Sequence[str] = ()) -> DataFrame:
    """Compute exact `total_revenue` per store region and product title. Null regions form their own group."""
    sales = join_dimension(
        gold["fact_sales"], gold, "dim_product", scope=scope, product_name="title"
    )
    sales = join_dimension(sales, gold, "dim_store", scope=scope, store_region="region")
    return sales.groupBy(*scope, "store_region", "product_name").agg(
        F.sum("revenue").alias("total_revenue")
    )


def regional_product_ranks(gold: Tables) -> DataFrame:
    """Return each product's revenue and dense `sales_rank` per region. Null totals rank first."""
    ranked = with_dense_rank(
        regional_product_revenue(gold), ["store_region"], "total_revenue", "sales_rank"
    )
    return ranked.select("store_region", "product_name", "total_revenue", "sales_rank")


def category_margins(gold: Tables) -> DataFrame:
    """Aggregate monthly units, revenue, cost and margin per category, over lines that have all three measures."""
    sales = join_dimension(
        dated_sales(gold).where("margin IS NOT NULL"),
        gold,
        "dim_product",
        category="category",
    )
    totals = sales.groupBy("year", "month", "category").agg(
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        *(F.sum(measure).alias(measure) for measure in ("revenue", "cost", "margin")),
    )
    return totals.withColumn("margin_percent", safe_percent("margin", "revenue"))


def revenue_rollup(gold: Tables) -> DataFrame:
    """Roll up lines, orders, distinct buyers and revenue by region, store and year, with subtotals at each `level`."""
    # An order has one store, date and customer, so order counts are additive above this grain. Buyer counts are not.
    sales = dated_order_sales(gold)
    customer_totals = sales.groupBy("store_id", "year", "customer_id").agg(
        F.sum("lines").alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("revenue").alias("revenue"),
    )
    regional_sales = join_dimension(
        customer_totals, gold, "dim_store", store_region="region"
    )
    totals = regional_sales.rollup("store_region", "store_id", "year").agg(
        F.expr(
            "elt(1 + bit_count(grouping_id()), 'year', 'store', 'region', 'total')"
        ).alias("level"),
        F.sum("lines").alias("line_count"),
        F.sum("orders").alias("order_count"),
        F.count_distinct("customer_id").alias("buyers"),
        money_sum("revenue").alias("revenue"),
    )
    return totals.select(
        "level",
        "store_region",
        "store_id",
        "year",
        "line_count",
        "order_count",
        "buyers",
        "revenue",
    )


def approx_distinct_buyers(gold: Tables, sketch_bits: int = 14) -> DataFrame:
    """Estimate each region's distinct buyers by quarter, by year and overall, with about 1% error by default.

    One HyperLogLog sketch is built per quarter, and those sketches are merged for the longer periods.
    """
    customer_sales = dated_order_sales(gold).where("customer_id IS NOT NULL")
    sales = join_dimension(customer_sales, gold, "dim_store", store_region="region")
    group_columns = ["store_region", "year", "quarter"]
    quarterly_sketches = sales.groupBy(*group_columns).agg(
        F.sum("lines").alias("lines"),
        F.hll_sketch_agg("customer_id", sketch_bits).alias("sketch"),
    )
    return quarterly_sketches.groupingSets(
        [group_columns, group_columns[:2], group_columns[:1]], *group_columns
    ).agg(
        F.sum("lines").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers_estimate"),
    )


def abc_classes(gold: Tables, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Assign ABC classes to each store's products by the cumulative revenue share of higher-ranked products."""
    sales = join_dimension(
        gold["fact_sales"].where("product_id IS NOT NULL"), gold, "dim_store"
    )
    totals = (
        sales.groupBy("store_id", "product_id")
        .agg(F.sum("revenue").alias("revenue"))
        .where("revenue > 0")
    )
    sort_order = [F.desc("revenue"), "product_id"]
    ranked = with_running_totals(
        totals, ["store_id"], sort_order, position=F.lit(1), held=F.col("revenue")
    )

    # Cast to a narrower decimal first, so that multiplying by a percentage loses no precision.
    scaled_preceding_revenue = (F.col("held") - F.col("revenue")).cast(
        MONEY_TOTAL_TYPE
    ) * 100
    total = F.col("held_total").cast(MONEY_TOTAL_TYPE)
    abc_class = (
        F.when(scaled_preceding_revenue < total * a_percent, "A")
        .when(scaled_preceding_revenue < total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "store_id",
        "product_id",
        "revenue",
        F.col("position").cast("int"),
        safe_divide("held", "held_total").alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def cancellation_rates(silver: Tables, gold: Tables) -> DataFrame:
    """Compute the cancellation rate and reported revenue of cancelled orders per store, including inactive stores."""
    order_revenue = (
        gold["fact_sales"].groupBy("order_id").agg(F.sum("revenue").alias("revenue"))
    )
    orders = silver["orders"].withColumn(
        "cancelled", F.col("status").isin(*CANCELLED_STATUSES)
    )
    orders_with_revenue = orders.join(order_revenue, "order_id", "left")
    store_totals = orders_with_revenue.groupBy("store_id").agg(
        F.count("*").alias("order_count"),
        F.count_if("cancelled").alias("cancelled_orders"),
        money_sum("revenue").alias("revenue"),
        money_sum(F.when(F.col("cancelled"), F.col("revenue"))).alias(
            "cancelled_revenue"
        ),
    )
    stores = (
        silver["stores"]
        .join(store_totals, "store_id", "left")
        .fillna({"order_count": 0, "cancelled_orders": 0})
    )
    return stores.select(
        "store_id",
        "order_count",
        "cancelled_orders",
        safe_percent("cancelled_orders", "order_count").alias("cancelled_percent"),
        "revenue",
        "cancelled_revenue",
    )
