"""Cascading deletes of customers and all rows that reference them from a stored warehouse."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import join_on_keys
from tillstar.plans.warehouse import Layer, Warehouse, flagged_table_name
from tillstar.session import map_concurrently
from tillstar.sources.scratch import materialize_with_count, scratch_scope
from tillstar.tables import Tables

# A materialized DataFrame of keys and its row count.
_Keys = tuple[DataFrame, int]


def purge_inactive_customers(warehouse: Warehouse, cutoff: date) -> dict[str, int]:
    """Delete the customers whose last activity was before `cutoff`, along with their orders, lines and sales.

    Returns deleted row counts keyed by names such as `silver_orders`. Each layer is updated atomically. Gold goes
    first because the customers are identified from silver: if the job fails in between, a rerun completes the purge.

    Bronze is not purged, so the next refresh restores the customers unless they are also removed from the exports.
    """
    if warehouse.silver.scope:
        raise ValueError(
            "Customers can be purged only from the warehouse of a single chain."
        )
    silver = warehouse.silver.read()
    with scratch_scope():
        customers = materialize_with_count(find_inactive_customers(silver, cutoff))
        orders = materialize_with_count(
            join_on_keys(silver["orders"], *customers, "left_semi").select("order_id")
        )
        gold_counts = _delete_by_keys(
            warehouse.gold, dim_customer=customers, fact_sales=orders
        )
        return (
            _delete_by_keys(
                warehouse.silver,
                customers=customers,
                orders=customers,
                order_items=orders,
            )
            | gold_counts
        )


def find_inactive_customers(silver: Tables, cutoff: date) -> DataFrame:
    """Return the IDs of customers whose registration and orders all predate `cutoff`, excluding those with no dates."""
    registrations = silver["customers"].selectExpr(
        "customer_id", "registration_date AS day"
    )
    activity = registrations.union(
        silver["orders"].select("customer_id", "order_date")
    ).dropna()
    last_activity = activity.groupBy("customer_id").agg(F.max("day").alias("day"))
    return last_activity.where(F.col("day") < cutoff).select("customer_id")


def _delete_by_keys(layer: Layer, **keys_by_table: _Keys) -> dict[str, int]:
    """Delete matching rows from the named tables and their flagged-row tables, and publish if any were deleted."""
    draft = layer.store.draft()
    targets = keys_by_table | {
        flagged_table_name(name): keys for name, keys in keys_by_table.items()
    }
    deleted_counts = map_concurrently(
        layer.store.spark, lambda name: draft.delete(name, *targets[name]), targets
    )
    if any(deleted_counts):
        draft.publish()
    return {
        f"{layer.name}_{name}": count
        for name, count in zip(keys_by_table, deleted_counts)
    }
