"""Ingestion of delivered CSV files into the bronze layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.analytics import feed_health
from tillstar.operators.ranking import with_position
from tillstar.plans.refresh import load_franchise_bronze
from tillstar.plans.warehouse import OnViolation, Run
from tillstar.schemas import BRONZE
from tillstar.sources import deliveries
from tillstar.sources.deliveries import DELIVERIES
from tillstar.sources.feeds import FEEDS, read_table
from tillstar.sources.scratch import create_scratch_folder
from tillstar.tables import union_by_name


def csv_ingest_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every delivered file into numbered records of untrimmed string fields."""
    return deliveries.parse_data_records(read_table(spark, data_dir, DELIVERIES))


def header_snake_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the headers of every delivered file with their normalised column names."""
    return deliveries.parse_header_cells(read_table(spark, data_dir, DELIVERIES))


def schema_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map schema columns to source headers for each folder, showing which columns would be all null."""
    return deliveries.map_columns_to_headers(read_table(spark, data_dir, DELIVERIES))


def unrecognised_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unrecognised headers whose values are dropped on load, with the likely intended column."""
    return feed_health.unrecognised_headers(read_table(spark, data_dir, DELIVERIES))


def bronze_load_directory(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load every folder into bronze, flagging over-length values, and return each row's values as an array."""
    files_df = read_table(spark, data_dir, DELIVERIES)
    bronze = load_franchise_bronze(
        files_df,
        output or create_scratch_folder(spark, "bronze"),
        Run(OnViolation.REPORT),
    )
    return union_by_name(
        bronze[name].select(
            "folder",
            F.lit(name).alias("table_name"),
            "row_id",
            F.array(*table.columns).alias("cells"),
        )
        for name, table in BRONZE.items()
    ).withColumnRenamed("row_id", "id")


def ingest_row_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each feed's rows consecutively from 1 in load order, regardless of gaps in `row_id`."""
    row_ids_df = union_by_name(
        read_table(spark, data_dir, feed).select(
            F.lit(feed.name).alias("table_name"), "row_id"
        )
        for feed in FEEDS.values()
    )
    numbered_df = with_position(row_ids_df, ["table_name"], ["row_id"])
    return numbered_df.select(
        "table_name", "row_id", F.col("position").alias("load_position")
    )
