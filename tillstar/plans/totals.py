"""Control totals of stored layers, read back from the tables themselves."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.text import null_if_missing
from tillstar.plans.warehouse import (
    ConstraintViolation,
    Layer,
    Run,
    Warehouse,
    flagged_table_name,
)
from tillstar.schemas import BRONZE, get_id_column
from tillstar.sources.store import Snapshot
from tillstar.tables import Table, Tables, union_by_name

_MEASURES = ("revenue", "cost", "margin")


def layer_totals(*layers: Layer) -> DataFrame:
    """Return one row per table, even if empty, with stored and flagged row counts, fact totals and audit timestamp.

    `enforced` is false for tables whose flagged rows are never quarantined.
    """
    return _compute_totals(layers)


def warehouse_totals(warehouse: Warehouse) -> DataFrame:
    """Return the `layer_totals` of all fifteen tables."""
    return _compute_totals(warehouse.layers)


def _compute_totals(layers: Sequence[Layer]) -> DataFrame:
    snapshots = {layer.name: layer.read() for layer in layers}
    tables = list(
        enumerate(
            (layer.name, table) for layer in layers for table in layer.tables.values()
        )
    )

    df = union_by_name(
        _select_measures(snapshots[layer], table, index)
        for index, (layer, table) in tables
    )
    aggregates = df.groupBy("place").agg(
        F.count("*").alias("row_count"),
        *(F.sum(name).alias(name) for name in _MEASURES),
        F.max("stamp").alias("stamped_at"),
    )
    values_sql = ", ".join(
        f"({index}, '{layer}', '{table.name}', {snapshots[layer].rows_written(flagged_table_name(table.name))}L, {table.enforced})"
        for index, (layer, table) in tables
    )
    metadata = df.sparkSession.sql(
        f"VALUES {values_sql} AS declared(place, layer, table_name, violating_rows, enforced)"
    )
    totals = (
        metadata.join(aggregates, "place", "left")
        .fillna({"row_count": 0})
        .orderBy("place")
    )
    return totals.select(
        "layer",
        "table_name",
        "row_count",
        "violating_rows",
        "enforced",
        *_MEASURES,
        "stamped_at",
    )


def _select_measures(snapshot: Snapshot, table: Table, table_index: int) -> DataFrame:
    timestamp_col = "loaded_at" if "loaded_at" in table.audit else "transformed_at"
    measures = (
        _MEASURES
        if table.name == "fact_sales"
        else [f"NULL::decimal(15,2) AS {name}" for name in _MEASURES]
    )
    return snapshot[table.name].selectExpr(
        f"{table_index} AS place", f"{timestamp_col} AS stamp", *measures
    )


def reconcile_silver_rows(bronze: Tables, silver: Layer) -> DataFrame:
    """Reconcile bronze and silver row counts: every input row is missing its key, is a duplicate, or is stored."""
    ids = union_by_name(
        bronze[name].select(
            F.lit(name).alias("table_name"),
            null_if_missing(get_id_column(table)).alias("id"),
        )
        for name, table in BRONZE.items()
    )
    input_counts = ids.groupBy("table_name").agg(
        F.count("*").alias("raw_rows"), F.count("id").alias("keyed_rows")
    )
    counts = (
        layer_totals(silver)
        .join(input_counts, "table_name", "left")
        .fillna({"raw_rows": 0, "keyed_rows": 0})
    )
    return counts.selectExpr(
        "table_name",
        "raw_rows",
        "raw_rows - keyed_rows AS keyless_rows",
        "keyed_rows - row_count AS repeated_rows",
        "row_count",
        "violating_rows",
    )


def try_publish_layer(layer: Layer, tables: Tables, run: Run) -> DataFrame:
    """Try to publish `tables` as a layer and return a summary row per table with the outcome, "published" or "failed".

    Each row counts the input (`offered_rows`), duplicate keys (`repeated_keys`) and `stored_rows` after the attempt.
    """
    try:
        notes = layer.publish(tables, run).notes
        outcome, violations = "published", {}
    except ConstraintViolation as exc:
        notes = layer.rejections.published().notes
        outcome, violations = "failed", exc.counts
    snapshot = layer.store.current()

    def summarise_table(table: Table) -> DataFrame:
        return (
            snapshot[table.name]
            .agg(F.count("*").alias("stored_rows"))
            .select(
                F.lit(f"{layer.name}_{table.name}").alias("table_name"),
                F.lit(notes["offered_rows"][table.name])
                .cast("bigint")
                .alias("offered_rows"),
                F.lit(violations.get((table.name, table.key[0], "repeated"), 0))
                .cast("bigint")
                .alias("repeated_keys"),
                F.lit(outcome).alias("outcome"),
                "stored_rows",
            )
        )

    return union_by_name(map(summarise_table, layer.tables.values()))


def daily_fact_totals(gold: Tables) -> DataFrame:
    """Total lines, orders, revenue and cost per `date_key`, including null, to reconcile two fact table builds."""
    grouped_by_date = gold["fact_sales"].groupBy("date_key")
    return grouped_by_date.agg(
        F.count("*").alias("line_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("revenue").alias("revenue"),
        F.sum("cost").alias("cost"),
    )
