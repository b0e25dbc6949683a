"""Warehouse constraint checks that return the violating rows for any snapshot of the layers."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators import constraints
from tillstar.operators.joins import lookup_join
from tillstar.plans.gold import with_measures, with_unit_cost
from tillstar.schemas import GOLD, LAYERS, SILVER
from tillstar.session import run_concurrently
from tillstar.sources.feeds import FEEDS
from tillstar.sources.scratch import materialize
from tillstar.tables import Table, Tables, union_by_name


def ambiguous_links(silver: Tables) -> DataFrame:
    """Find orders and lines whose name matches multiple parents. `copies` is the fan-out a join would cause."""

    def find_ambiguous_rows(table: Table) -> DataFrame:
        ambiguous = silver[table.name].where("match_count > 1")
        return ambiguous.selectExpr(
            f"'silver_{table.name}' AS table_name",
            f"{table.key[0]} AS row_key",
            "match_count AS copies",
        )

    return union_by_name(
        find_ambiguous_rows(table) for table in SILVER.values() if table.matched
    )


def orphaned_foreign_keys(silver: Tables, gold: Tables) -> DataFrame:
    """Return silver and gold rows whose non-null foreign key has no parent, once per row and foreign key.

    Each foreign key is checked on its distinct values, and rows are joined only to the few orphan keys. A table is
    scanned once per foreign key, so pass materialized tables.
    """

    def check_foreign_key(
        layer: str, tables: Tables, table: Table, column: str
    ) -> DataFrame:
        child_rows = tables[table.name]
        orphan_keys = materialize(
            constraints.find_orphan_keys(
                child_rows, tables[table.links[column]], [column]
            )
        )
        return lookup_join(child_rows, orphan_keys, [column], "left_semi").selectExpr(
            f"'{layer}_{table.name}' AS table_name",
            f"'{column}' AS column_name",
            f"{table.key[0]} AS row_key",
            f"string({column}) AS missing_key",
        )

    checks = [
        partial(check_foreign_key, layer, tables, table, column)
        for layer, tables in (("silver", silver), ("gold", gold))
        for table in LAYERS[layer].values()
        for column in table.links
    ]
    return union_by_name(run_concurrently(silver["orders"].sparkSession, *checks))


def missing_required_values(gold: Tables) -> DataFrame:
    """Find nulls in the fact table's required columns, with the `row_id` of each raw source line."""
    validated = constraints.with_reasons(
        gold["fact_sales"], constraints.required_rules(GOLD["fact_sales"])
    )
    return constraints.explode_violations(validated).select(
        "item_id", "column_name", "row_id"
    )


def values_out_of_bounds(raw: Tables, silver: Tables) -> DataFrame:
    """Find "too_long" values in all raw rows, and numbers and measures that "overflow" in retained rows."""

    def find_violations(
        df: DataFrame, rules: constraints.Rules, table_name: Column
    ) -> DataFrame:
        violations = constraints.explode_violations(constraints.with_reasons(df, rules))
        return violations.select(
            table_name.alias("table_name"), "row_id", "column_name", "problem"
        )

    length_violations = [
        find_violations(raw[name], constraints.width_rules(feed), F.lit(feed.name))
        for name, feed in FEEDS.items()
    ]
    cost_overflows = find_violations(
        silver["products"],
        constraints.overflow_rules(SILVER["products"]),
        F.lit("raw_products"),
    )
    # Check line values (reported under the feed's column names) and fact measures in a single pass.
    source_rules = {
        ("qty", "overflow"): F.col("quantity_overflow"),
        ("price", "overflow"): F.col("unit_price_overflow"),
    }
    line_overflows = find_violations(
        with_measures(with_unit_cost(silver["order_items"], silver["products"])),
        source_rules | constraints.overflow_rules(GOLD["fact_sales"]),
        F.when(F.col("column_name").isin("qty", "price"), "raw_order_items").otherwise(
            "gold_fact_sales"
        ),
    )
    return union_by_name([*length_violations, cost_overflows, line_overflows])
