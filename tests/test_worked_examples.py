"""Analytics tests on small synthetic inputs, with expected results calculated by hand independently of the SQL."""

from datetime import date
from decimal import Decimal

import pytest

from tests.comparing import create_df, collect_tuples
from tillstar.analytics import feed_health, pricing, revenue_audit, trends
from tillstar.schemas import GOLD, SILVER
from tillstar.sources.deliveries import DELIVERIES
from tillstar.sources.feeds import FEEDS


@pytest.fixture
def rows_of(spark):
    """Return a factory that builds a DataFrame with a table's schema, filling unspecified columns with nulls."""

    def build_df(table, columns: str, rows: list[tuple]):
        df = create_df(
            spark,
            rows,
            ", ".join(
                f"{name} {table.stored_columns[name]}" for name in columns.split()
            ),
        )
        return table.empty(spark).unionByName(df, allowMissingColumns=True)

    return build_df


@pytest.fixture
def priced(rows_of):
    """Gold tables where tea lists at 2 in January and February and 3 in April. March has too few lines to qualify."""
    lines = [("north", 20240105, 1, 2)] * 3 + [
        ("south", 20240106, 4, Decimal("1.50")),
        ("south", 20240107, 1, 9),
    ]
    lines += [("north", 20240205, 1, 2)] * 3 + [("north", 20240305, 1, 1)] * 2
    lines += [("north", 20240405, 1, 3)] * 3 + [("south", 20240406, -1, 1)] * 4
    columns = "product_id store_id date_key quantity unit_price"
    return {
        "fact_sales": rows_of(
            GOLD["fact_sales"], columns, [("tea", *line) for line in lines]
        ),
        "dim_store": rows_of(GOLD["dim_store"], "store_id", [("north",), ("south",)]),
    }


def test_unrecognised_headers(rows_of):
    files = [
        (1, "orders.csv", "Order,Customer_Name,Memo\n1,2,3"),
        (2, "orders.csv", "Memo,Memo"),
        (3, "x.csv", "Memo"),
    ]
    result_df = feed_health.unrecognised_headers(
        rows_of(DELIVERIES, "file_id file_name file_text", files)
    )
    assert sorted(collect_tuples(result_df)) == [
        ("orders", "Customer_Name", 1, "customer_name"),
        ("orders", "Memo", 2, None),
    ]


def test_unparseable_patterns(spark, rows_of):
    dates = [
        ("March 5, 2024",),
        ("May 7, 2023",),
        ("May 7, 2023",),
        ("31.02.2024",),
        ("5/3/2024",),
        ("N/A",),
    ]
    raw = {name: feed.empty(spark) for name, feed in FEEDS.items()}
    raw["orders"] = rows_of(FEEDS["orders"], "order_date", dates)
    raw["order_items"] = rows_of(
        FEEDS["order_items"], "qty price", [("two", "$1,200.00"), ("2.5", "12 EUR")]
    )
    assert sorted(collect_tuples(feed_health.unparseable_patterns(raw))) == [
        ("raw_order_items", "price", "99 a", 1, "12 EUR"),
        ("raw_order_items", "qty", "a", 1, "two"),
        ("raw_orders", "order_date", "99.99.9999", 1, "31.02.2024"),
        ("raw_orders", "order_date", "a 9, 9999", 3, "March 5, 2024"),
    ]


def test_order_gaps(rows_of):
    # "web" has 6 orders on each of five days. "shop" has 12 each on days 1 and 4, half of the 48 orders on days 1-4.
    orders = [("web", date(2024, 1, day)) for day in range(1, 6)] * 6
    orders += [("shop", date(2024, 1, day)) for day in (1, 4)] * 12
    silver = {
        "orders": rows_of(SILVER["orders"], "store_id order_date", orders),
        "stores": rows_of(SILVER["stores"], "store_id", [("web",), ("shop",)]),
    }
    assert sorted(collect_tuples(feed_health.order_gaps(silver, min_expected=3))) == [
        ("shop", date(2024, 1, 2), date(2024, 1, 3), False, 6.0),
        ("shop", date(2024, 1, 5), date(2024, 1, 5), True, 3.0),
    ]


def test_status_revisions(rows_of):
    order_a, order_b, order_c = (
        f"00000000-0000-0000-0000-00000000000{digit}" for digit in "123"
    )
    updates = [
        (order_a, "Open"),
        (order_a, "shipped"),
        (order_a, "CANCELLED"),
        (order_a, "N/A"),
    ]
    updates += [
        (order_b, "open"),
        (order_b, "cancelled"),
        (order_c, "open"),
        (order_c, " Open "),
    ]
    raw_df = rows_of(
        FEEDS["orders"],
        "row_id order_no status",
        [(row_id, *row) for row_id, row in enumerate(updates)],
    )
    lines = [(order_a, 2, 5), (order_a, 1, 3), (order_c, 1, 9)]
    lines_df = rows_of(SILVER["order_items"], "order_id quantity unit_price", lines)
    assert collect_tuples(
        revenue_audit.status_revisions(raw_df, {"order_items": lines_df})
    ) == [("open", "cancelled", 2, 13)]


def test_like_for_like_growth(rows_of):
    sales = [
        ("old", 20230301, 60),
        ("old", 20230331, 40),
        ("old", 20240315, 110),
        ("old", 20240401, 70),
    ]
    sales += [("new", 20240301, 500), ("closed", 20230301, 300)]
    gold = {
        "fact_sales": rows_of(GOLD["fact_sales"], "store_id date_key revenue", sales),
        "dim_store": rows_of(
            GOLD["dim_store"],
            "store_id region",
            list({(sale[0], "East") for sale in sales}),
        ),
    }
    assert collect_tuples(trends.like_for_like_growth(gold)) == [
        ("East", 2024, 3, 1, 100, 110, 10.0)
    ]


def test_price_periods(priced):
    assert sorted(collect_tuples(pricing.price_periods(priced))) == [
        ("tea", date(2024, 1, 1), date(2024, 2, 1), 2, None),
        ("tea", date(2024, 4, 1), date(2024, 4, 1), 3, 50.0),
    ]


def test_store_markdowns(priced):
    # "south" sold four teas at 0.50 below list price. Its one sale above list price does not offset the markdown.
    actual = sorted(collect_tuples(pricing.store_markdowns(priced)))
    assert actual == [("north", 9, 0, 21, 0, 0.0), ("south", 2, 1, 10, 2, 20.0)]
