"""The gold layer: a star schema with four dimensions and the sales fact table."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import date_key
from tillstar.operators.calendar import date_spine, with_calendar
from tillstar.operators.joins import lookup_join, packed_join
from tillstar.schemas import GOLD
from tillstar.tables import LazyTables, Tables, has_unique_keys

ORDER_SALES = "order_sales"
FACT_LINES = "fact_lines"
FACT_ORDERS = "fact_orders"


def plan(
    silver: Tables, run_time: datetime | None = None, scope: Sequence[str] = ()
) -> LazyTables:
    """Lazily define the five gold tables from a silver layer.

    Only the date dimension uses `run_time` as its audit timestamp; all other rows inherit theirs from silver. The
    plan also exposes `ORDER_SALES`, a cheaper way to get fact totals per order, and `FACT_LINES` and `FACT_ORDERS`,
    the join inputs of the fact table. These three are never stored.
    """
    transformed_at = F.lit(run_time or datetime.now(UTC))
    builders = {
        "dim_date": lambda: calendar(silver["orders"], scope).withColumn(
            "transformed_at", transformed_at
        ),
        "dim_customer": lambda: silver["customers"],
        "dim_product": lambda: silver["products"],
        "dim_store": lambda: silver["stores"],
        "fact_sales": lambda: fact_sales(
            silver["order_items"], silver["orders"], silver["products"], scope
        ),
    }
    tables = {
        name: lambda name=name: GOLD[name].within(scope).conform(builders[name]())
        for name in GOLD
    }
    tables[ORDER_SALES] = lambda: sales_by_order(
        silver["order_items"], silver["orders"], scope
    )
    tables[FACT_LINES] = lambda: silver["order_items"]
    tables[FACT_ORDERS] = lambda: silver["orders"]
    return LazyTables(tables, unique_keys=has_unique_keys(silver))


def referenced_customers(silver: Tables, scope: Sequence[str] = ()) -> DataFrame:
    """Return every `customer_id` the fact table can reference. Fact rows inherit it from their order."""
    return silver["orders"].select(*scope, "customer_id")


def calendar(orders: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Build the date dimension, with one row per day from the first to the last order date."""
    return with_calendar(date_spine(orders, "order_date", scope), "full_date")


def fact_sales(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    scope: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per order line, whatever the order's status. Lines of unknown orders and products stay."""
    return with_measures(
        with_order_keys(with_unit_cost(lines, products, scope), orders, scope, carry)
    )


def sales_by_order(
    lines: DataFrame, orders: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the line count and revenue per order. Aggregating before the join reduces even a hot key to one row."""
    key_cols = [*scope, "order_id"]
    totals = (
        with_revenue(lines)
        .groupBy(*key_cols)
        .agg(F.count("*").alias("lines"), F.sum("revenue").alias("revenue"))
    )
    return totals.join(_order_keys(orders, scope), key_cols, "left")


def with_order_keys(
    lines: DataFrame,
    orders: DataFrame,
    scope: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add the date, customer and store keys of each line's order, plus any order columns listed in `carry`."""
    # When the optimizer knows the join key is unique, it eliminates the join from queries that use no order columns.
    if "packed_order_id" in orders.columns:
        orders = orders.withColumn("order_id", F.col("packed_order_id"))
    return packed_join(
        lines,
        _order_keys(orders, scope, carry),
        [*scope, "order_id"],
        scatter_nulls_by="row_id",
    )


def _order_keys(
    orders: DataFrame, scope: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    order_date_key = date_key("order_date").alias("date_key")
    return orders.select(
        *scope, "order_id", order_date_key, "customer_id", "store_id", *carry
    )


def with_unit_cost(
    lines: DataFrame, products: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add `unit_cost`, the current catalogue cost of each line's product, unless product matching already added it."""
    if "unit_cost" in lines.columns:
        return lines
    costs = products.selectExpr(*scope, "product_id", "cost AS unit_cost")
    return lookup_join(lines, costs, [*scope, "product_id"])


def with_measures(lines: DataFrame) -> DataFrame:
    """Add exact revenue, cost and margin. A measure that overflows its column type is set to null and flagged."""
    lines_with_cost = _with_measure(with_revenue(lines), "cost", "quantity * unit_cost")
    return _with_measure(lines_with_cost, "margin", "revenue - cost")


def with_revenue(lines: DataFrame) -> DataFrame:
    return _with_measure(lines, "revenue", "quantity * unit_price")


def _with_measure(lines: DataFrame, name: str, measure_expr: str) -> DataFrame:
    cast_expr = f"try_cast({measure_expr} AS {GOLD['fact_sales'].columns[name]})"
    overflow_expr = f"{measure_expr} IS NOT NULL AND {cast_expr} IS NULL"
    return lines.selectExpr(
        "*", f"{cast_expr} AS {name}", f"{overflow_expr} AS {name}_overflow"
    )
