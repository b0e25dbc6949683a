"""Revenue trends over time and their drivers."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.analytics.star import (
    MONEY_TOTAL_TYPE,
    dated_order_sales,
    dated_sales,
    join_dimension,
    money_sum,
)
from tillstar.functions.numbers import safe_percent
from tillstar.operators.calendar import explode_date_ranges
from tillstar.sources.scratch import materialize, materialize_with_metrics
from tillstar.tables import Tables


def daily_region_trend(gold: Tables) -> DataFrame:
    """Compute zero-filled daily revenue per region, with rolling 7-day and year-to-date totals."""
    date_range = F.struct(
        F.min("full_date").alias("first_day"), F.max("full_date").alias("last_day")
    )
    regions = gold["dim_store"].select(F.col("region").alias("store_region")).distinct()
    region_date_ranges = regions.withColumn(
        "span", gold["dim_date"].select(date_range).scalar()
    ).select("store_region", "span.*")

    sales = join_dimension(
        dated_order_sales(gold), gold, "dim_store", store_region="region"
    )
    daily = (
        sales.select("store_region", "full_date", "revenue")
        .unionByName(
            explode_date_ranges(region_date_ranges, ["store_region"]).withColumn(
                "revenue", F.lit(0)
            )
        )
        .groupBy("store_region", "full_date")
        .agg(money_sum("revenue").alias("revenue"))
    )
    # Each window partition has one row per day, so its size is bounded regardless of sales volume.
    rolling_7d_window = (
        Window.partitionBy("store_region").orderBy("full_date").rowsBetween(-6, 0)
    )
    ytd_window = Window.partitionBy("store_region", F.year("full_date")).orderBy(
        "full_date"
    )
    return daily.select(
        "*",
        F.sum("revenue")
        .over(rolling_7d_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("revenue_7d"),
        F.sum("revenue").over(ytd_window).cast(MONEY_TOTAL_TYPE).alias("revenue_ytd"),
    )


def like_for_like_growth(gold: Tables) -> DataFrame:
    """Compute year-over-year growth in monthly revenue per region, for stores with sales in both periods.

    This keeps store openings, closures and unreported months from appearing as growth or decline.
    """
    store_month_keys = ["store_id", "year", "month"]
    sales = dated_order_sales(gold).where("revenue IS NOT NULL")
    monthly = materialize(
        sales.groupBy(*store_month_keys).agg(F.sum("revenue").alias("revenue"))
    )
    prior_year = monthly.selectExpr(
        "store_id", "year + 1 AS year", "month", "revenue AS revenue_before"
    )
    comparable_sales = join_dimension(
        monthly.join(prior_year, store_month_keys),
        gold,
        "dim_store",
        store_region="region",
    )
    totals = comparable_sales.groupBy("store_region", "year", "month").agg(
        F.count("*").alias("store_count"),
        money_sum("revenue_before").alias("revenue_before"),
        money_sum("revenue").alias("revenue"),
    )
    growth = safe_percent(
        F.col("revenue") - F.col("revenue_before"), F.abs("revenue_before")
    )
    return totals.withColumn("growth_percent", growth)


def revenue_bridge(gold: Tables) -> DataFrame:
    """Decompose each category's year-over-year revenue change into four effects that sum to it exactly.

    For products sold in both years, `volume_effect` is the change in units at the prior year's average price and
    `price_effect` is the remainder. `new_products` and `lost_products` cover products sold in only one of the years.
    Returns and lines without units are excluded, because an average price requires a positive quantity.
    """
    sales = dated_sales(gold).where(
        "revenue IS NOT NULL AND quantity > 0 AND product_id IS NOT NULL"
    )
    totals = sales.groupBy("product_id", "year").agg(
        F.sum("quantity").alias("units"), F.sum("revenue").alias("now")
    )
    yearly, year_range = materialize_with_metrics(
        totals, first=F.min("year"), last=F.max("year")
    )
    prior_year = yearly.selectExpr(
        "product_id", "year + 1 AS year", "units AS units_before", "now AS before"
    )
    year_over_year = yearly.join(prior_year, ["product_id", "year"], "full").where(
        (F.col("year") > year_range["first"]) & (F.col("year") <= year_range["last"])
    )

    def sum_or_zero(amount: Column, alias: str) -> Column:
        return F.zeroifnull(money_sum(amount)).alias(alias)

    prior_revenue = F.col("before")
    current_revenue = F.col("now")
    volume_effect = (
        prior_revenue * (F.col("units") - F.col("units_before")) / F.col("units_before")
    ).cast(MONEY_TOTAL_TYPE)
    categorised = join_dimension(
        year_over_year, gold, "dim_product", category="category"
    )
    return categorised.groupBy("category", "year").agg(
        sum_or_zero(prior_revenue, "revenue_before"),
        sum_or_zero(volume_effect, "volume_effect"),
        sum_or_zero(current_revenue - prior_revenue - volume_effect, "price_effect"),
        sum_or_zero(F.when(prior_revenue.isNull(), current_revenue), "new_products"),
        sum_or_zero(F.when(current_revenue.isNull(), -prior_revenue), "lost_products"),
        sum_or_zero(current_revenue, "revenue"),
    )


def restated_months(
    gold_before: Tables, gold_after: Tables, closed_before: date
) -> DataFrame:
    """Find closed months, by region, whose line count or revenue differs between two gold layer snapshots."""

    def get_closed_sales(gold: Tables, snapshot: str) -> DataFrame:
        sales = dated_order_sales(gold).where(F.col("full_date") < closed_before)
        regional_sales = join_dimension(sales, gold, "dim_store", store_region="region")
        return regional_sales.select(
            "year",
            "month",
            "store_region",
            "lines",
            "revenue",
            F.lit(snapshot).alias("state"),
        )

    def sum_lines(snapshot: str) -> Column:
        return F.sum(
            F.when(F.col("state") == snapshot, F.col("lines")).otherwise(0)
        ).alias(f"lines_{snapshot}")

    def sum_revenue(snapshot: str) -> Column:
        return F.zeroifnull(
            money_sum(F.when(F.col("state") == snapshot, F.col("revenue")))
        ).alias(f"revenue_{snapshot}")

    combined_sales = get_closed_sales(gold_before, "before").unionByName(
        get_closed_sales(gold_after, "after")
    )
    monthly_totals = combined_sales.groupBy("year", "month", "store_region").agg(
        sum_lines("before"),
        sum_lines("after"),
        sum_revenue("before"),
        sum_revenue("after"),
    )
    restated = monthly_totals.where(
        "lines_before != lines_after OR revenue_before != revenue_after"
    )
    return restated.withColumn(
        "revenue_change",
        (F.col("revenue_after") - F.col("revenue_before")).cast(MONEY_TOTAL_TYPE),
    )
