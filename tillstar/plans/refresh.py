"""Full refreshes from CSV exports, for a single chain or many franchises at once."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.plans.warehouse import WITHHELD, Run, Warehouse
from tillstar.schemas import LAYERS
from tillstar.session import run_concurrently
from tillstar.sources import deliveries as delivered
from tillstar.sources.csv_exports import read_exports
from tillstar.sources.scratch import scratch_scope
from tillstar.sources.store import Snapshot, Store
from tillstar.tables import Table, union_by_name

log = logging.getLogger(__name__)

DELIVERY_READERS = {
    "table": delivered.read_delivery_table,
    "tree": delivered.read_delivery_tree,
}

ABSENT_FILES = Table("absent_files", {"folder": "string", "file_name": "string"})
OUTCOMES = Table(
    "outcomes",
    {
        "folder": "string",
        "layer": "string",
        "table_name": "string",
        "outcome": "string",
        "row_count": "bigint",
        "revenue": "decimal(25,2)",
    },
)

_MAX_LOGGED_ABSENT_FILES = 100


def refresh_chain(
    spark: SparkSession, csv_folder: str, output: str, run: Run | None = None
) -> Warehouse:
    """Rebuild the warehouse at `output` from the five CSV exports in `csv_folder`."""
    warehouse = Warehouse(spark, output)
    with scratch_scope():
        warehouse.refresh(read_exports(spark, csv_folder), run or Run())
    return warehouse


def refresh_franchises(
    spark: SparkSession,
    location: str,
    output: str,
    run: Run | None = None,
    layout: str = "table",
) -> DataFrame:
    """Rebuild one warehouse per export folder, and return the stored outcome of each of its fifteen tables.

    All folders are processed by the same Spark jobs, with `folder` as part of every key. If a folder violates a
    constraint, only its layers upstream of the failure are published; the rest keep their previous data. Other
    folders are unaffected.
    """
    run = run or Run()
    deliveries = DELIVERY_READERS[layout](spark, location)
    warehouse = franchise_warehouse(spark, output)
    if not warehouse.bronze.is_published_by(run):
        load_franchise_bronze(deliveries, output, run)
    warehouse.refresh_from_bronze(run)
    return _write_audit_table(output, OUTCOMES, _build_outcomes(deliveries, warehouse))[
        OUTCOMES.name
    ]


def load_franchise_bronze(deliveries: DataFrame, output: str, run: Run) -> Snapshot:
    """Rebuild only the bronze layer of every export folder, and report missing files."""
    spark = deliveries.sparkSession
    with scratch_scope():
        snapshot, _ = run_concurrently(
            spark,
            lambda: franchise_warehouse(spark, output).bronze.rebuild(
                delivered.parse_bronze_tables(deliveries), run
            ),
            lambda: _report_absent_files(deliveries, output),
        )
    return snapshot


def franchise_warehouse(spark: SparkSession, output: str) -> Warehouse:
    """Return the combined warehouse of all franchises, in which every table has a `folder` column."""
    return Warehouse(spark, output, delivered.FOLDER_SCOPE)


def franchise_audit(spark: SparkSession, output: str) -> Store:
    """Return the audit store that holds the `outcomes` and `absent_files` tables of a franchise refresh."""
    return Store(spark, f"{output}/audit", [ABSENT_FILES, OUTCOMES])


def _write_audit_table(output: str, table: Table, df: DataFrame) -> Snapshot:
    draft = franchise_audit(df.sparkSession, output).draft()
    draft.replace(table.name, df)
    return draft.publish()


def _report_absent_files(deliveries: DataFrame, output: str) -> None:
    audit = _write_audit_table(output, ABSENT_FILES, delivered.absent_files(deliveries))
    for row in audit[ABSENT_FILES.name].take(_MAX_LOGGED_ABSENT_FILES):
        log.warning(
            "%s/%s is absent, so its table stays empty.", row.folder, row.file_name
        )
    if (total := audit.rows_written(ABSENT_FILES.name)) > _MAX_LOGGED_ABSENT_FILES:
        log.warning(
            "%d files are absent in all; the table %s lists each of them.",
            total,
            ABSENT_FILES.name,
        )


def _build_outcomes(deliveries: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Build one row per folder and table, with its outcome ("published", "failed" or "skipped") and totals."""
    snapshots = [layer.store.published() for layer in warehouse.layers]
    tables = [
        (step, layer, name)
        for step, layer in enumerate(LAYERS)
        for name in LAYERS[layer]
    ]

    failures = [
        layer[WITHHELD.name].select("folder", F.lit(step).alias("step"))
        for step, layer in enumerate(snapshots)
    ]
    no_failure = deliveries.select("folder", F.lit(len(LAYERS)).alias("step"))
    folders = (
        union_by_name([no_failure, *failures])
        .groupBy("folder")
        .agg(F.min("step").alias("failed_step"))
    )
    values_sql = ", ".join(
        f"({step}, '{layer}', '{name}')" for step, layer, name in tables
    )
    expected_df = folders.selectExpr(
        "*", f"inline(array({values_sql})) AS (step, layer, table_name)"
    )

    def select_labelled_rows(step: int, name: str) -> DataFrame:
        revenue_expr = "revenue" if name == "fact_sales" else "NULL AS revenue"
        return snapshots[step][name].selectExpr(
            "folder", f"{step} AS step", f"'{name}' AS table_name", revenue_expr
        )

    key_cols = ["folder", "step", "table_name"]
    combined_df = union_by_name(
        select_labelled_rows(step, name) for step, _, name in tables
    )
    totals = combined_df.groupBy(*key_cols).agg(
        F.count("*").alias("row_count"), F.sum("revenue").alias("revenue")
    )
    return expected_df.join(totals, key_cols, "left").selectExpr(
        "folder",
        "layer",
        "table_name",
        "IF(step < failed_step, 'published', IF(step = failed_step, 'failed', 'skipped')) AS outcome",
        "IF(step < failed_step, coalesce(row_count, 0), NULL) AS row_count",
        "IF(step < failed_step, revenue, NULL) AS revenue",
    )
