"""Test the revenue bridge against exact per-product calculations."""

import pytest

from tests.comparing import create_df, collect_tuples
from tillstar.analytics import trends
from tillstar.queries.sales import revenue_bridge


def test_revenue_bridge_matches_manual_calculation(spark):
    lines = [
        ("tea", 20230101, 10, "20"),
        ("tea", 20240101, 15, "45"),
        ("tea", 20240102, -5, "-15"),
        ("mug", 20230505, 1, "7"),
        ("pot", 20241231, 2, "30"),
        ("pot", 20241231, 2, None),
        (None, 20240101, 1, "99"),
        ("tea", None, 1, "99"),
    ]
    fact_df = create_df(
        spark, lines, "product_id string, date_key int, quantity int, revenue string"
    )
    gold = {
        "fact_sales": fact_df.withColumn(
            "revenue", fact_df.revenue.cast("decimal(15,2)")
        ),
        "dim_product": create_df(
            spark,
            [("tea", None), ("mug", None), ("pot", None)],
            "product_id string, category int",
        ),
    }
    # Volume effect: 5 more teas at the prior price of 2. Price effect: 15 teas at a price increase of 1.
    assert collect_tuples(trends.revenue_bridge(gold)) == [
        (None, 2024, 27, 10, 15, 30, -7, 75)
    ]
