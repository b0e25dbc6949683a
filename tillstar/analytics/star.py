"""Star schema query helpers shared by the reports and analyses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import key_date, key_month, key_quarter, key_year
from tillstar.operators.joins import lookup_join, packed_join
from tillstar.plans.gold import FACT_LINES, FACT_ORDERS, ORDER_SALES, fact_sales
from tillstar.schemas import GOLD
from tillstar.tables import Tables

# The result type for sums of the fact table's measures.
MONEY_TOTAL_TYPE = "decimal(25,2)"


def money_sum(amounts: Column | str) -> Column:
    """Sum non-null amounts exactly, returning the same type for individual and pre-aggregated amounts."""
    return F.sum(amounts).cast(MONEY_TOTAL_TYPE)


def join_dimension(
    facts: DataFrame,
    gold: Tables,
    dimension: str,
    how: str = "inner",
    scope: Sequence[str] = (),
    **attributes: str,
) -> DataFrame:
    """Join a dimension and add its columns as `new_name="column"`. By default, unmatched rows are dropped."""
    join_keys = [*scope, *GOLD[dimension].key]
    aliased_columns = [f"{column} AS {alias}" for alias, column in attributes.items()]
    return lookup_join(
        facts, gold[dimension].selectExpr(*join_keys, *aliased_columns), join_keys, how
    )


def order_sales(gold: Tables) -> DataFrame:
    """Return order keys with additive `lines` and `revenue` measures, for analyses that ignore products.

    The grain is one row per order if the star schema is still a lazy plan, and one per line if it is materialized.
    """
    if ORDER_SALES in gold:
        return gold[ORDER_SALES]
    return gold["fact_sales"].withColumn("lines", F.lit(1))


def dated_order_sales(gold: Tables) -> DataFrame:
    """Return the `order_sales` rows that have a date, with the same date columns as `dated_sales`."""
    return _with_date_parts(order_sales(gold))


def dated_sales(gold: Tables) -> DataFrame:
    """Return fact rows that have a date, with `full_date`, `year`, `quarter` and `month` derived from `date_key`."""
    return _with_date_parts(gold["fact_sales"])


def _with_date_parts(sales: DataFrame) -> DataFrame:
    extractors = {
        "full_date": key_date,
        "year": key_year,
        "quarter": key_quarter,
        "month": key_month,
    }
    return sales.where("date_key IS NOT NULL").withColumns(
        {name: extract("date_key") for name, extract in extractors.items()}
    )


def denormalized_sales(gold: Tables) -> DataFrame:
    """Return the sales lines that match all four dimensions, denormalized with their attributes.

    The date dimension has no gaps and covers every date key, so the date is derived from the key without a join.
    """
    sales = dated_sales({"fact_sales": _sales_with_store_and_customer(gold)})
    return join_dimension(
        sales, gold, "dim_product", product_name="title", category="category"
    ).select(
        "item_id",
        "order_id",
        "full_date",
        "customer_name",
        "customer_type",
        "store_region",
        "product_name",
        "category",
        "quantity",
        "revenue",
        "margin",
    )


def _sales_with_store_and_customer(gold: Tables) -> DataFrame:
    """Return dated fact rows that have a matching store and customer, with the attributes of both.

    Both are order-level dimensions. If the star schema is still a lazy plan, they are joined to the orders to avoid
    shuffling the much larger lines table by customer.
    """
    if FACT_ORDERS in gold:
        orders = _with_store_and_customer(gold[FACT_ORDERS].drop("customer_name"), gold)
        attributes = ["store_region", "customer_name", "customer_type"]
        lines = fact_sales(
            gold[FACT_LINES], orders, gold["dim_product"], carry=attributes
        )
        sales = GOLD["fact_sales"].conform(lines, *attributes)
    else:
        sales = _with_store_and_customer(gold["fact_sales"], gold)
    # Lines whose order was dropped by the joins have a null date key, so this filter removes them too.
    return sales.where("date_key IS NOT NULL")


def _with_store_and_customer(df: DataFrame, gold: Tables) -> DataFrame:
    customers = gold["dim_customer"].selectExpr(
        "customer_id", "name AS customer_name", "customer_type"
    )
    facts_with_region = join_dimension(df, gold, "dim_store", store_region="region")
    return packed_join(facts_with_region, customers, ["customer_id"], "inner")
