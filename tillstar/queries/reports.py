"""The four dashboard reports."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.analytics import reports
from tillstar.plans.refresh import franchise_warehouse, refresh_franchises
from tillstar.plans.warehouse import OnViolation, Run, Warehouse
from tillstar.queries._layers import plan_gold, plan_silver
from tillstar.sources.deliveries import DELIVERIES
from tillstar.sources.scratch import create_scratch_folder


def report_top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products with the five highest revenues in each store region."""
    return reports.top_products_by_region(plan_gold(spark, data_dir))


def report_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top fifteen customers by spend, with their value tier."""
    return reports.customer_segments(plan_gold(spark, data_dir))


def report_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten pairs of products most often bought together."""
    return reports.product_pairs(plan_gold(spark, data_dir))


def report_retention_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of buyers who were active in more than one calendar quarter."""
    return reports.retention_rate(plan_gold(spark, data_dir))


def dashboard_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the star schema, and return all four reports from that snapshot, in display order."""
    layer = Warehouse(spark, output or create_scratch_folder(spark, "warehouse")).gold
    return reports.dashboard(
        layer.rebuild(plan_silver(spark, data_dir), Run(OnViolation.REPORT))
    )


def franchise_dashboards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh every franchise's warehouse, and return the four reports for each one published successfully."""
    output = output or create_scratch_folder(spark, "franchises")
    outcomes_df = refresh_franchises(
        spark, f"{data_dir}/{DELIVERIES.name}.parquet", output
    )
    published_folders_df = outcomes_df.where(
        "table_name = 'fact_sales' AND outcome = 'published'"
    ).select("folder")
    return reports.dashboard(
        franchise_warehouse(spark, output).gold.read(), published_folders_df
    )
