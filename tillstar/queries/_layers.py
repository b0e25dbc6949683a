"""Lazy silver and gold plans over a folder of raw feeds."""

from pyspark.sql import SparkSession

from tillstar.plans import gold, silver
from tillstar.schemas import SILVER
from tillstar.session import map_concurrently
from tillstar.sources.feeds import read_feeds
from tillstar.sources.scratch import materialize
from tillstar.tables import LazyTables


def plan_silver(spark: SparkSession, data_dir: str, sift: bool = False) -> LazyTables:
    return silver.plan(read_feeds(spark, data_dir), sift=sift)


def plan_gold(spark: SparkSession, data_dir: str, sift: bool = False) -> LazyTables:
    return gold.plan(plan_silver(spark, data_dir, sift))


def plan_layers(
    spark: SparkSession, data_dir: str, *reused_tables: str
) -> tuple[LazyTables, LazyTables]:
    """Return the silver and gold plans, materializing the silver `reused_tables` so they are cleaned only once."""
    tables = plan_silver(spark, data_dir)
    map_concurrently(
        spark,
        lambda name: tables.pin(name, materialize(SILVER[name].conform(tables[name]))),
        reused_tables,
    )
    return tables, gold.plan(tables)
