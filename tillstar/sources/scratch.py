"""Intermediate tables in the shared folder named by `spark.checkpoint.dir`.

A written table outlives any executor, cuts the lineage, and gives the planner a measured size to choose
joins by. Everything is written to folders that this application creates for itself.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillstar.session import PARQUET_OPTIONS
from tillstar.sources.filesystem import TemporaryFolder

# Small row groups let multiple tasks read a single output file in parallel.
_WRITE_OPTIONS = PARQUET_OPTIONS | {"parquet.block.size": str(8 << 20)}

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scoped_folders")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder accessible to all executors. By default, it is kept until the application exits."""
    folder = create_unscoped_folder(spark, purpose)
    _scoped_folders.get([]).append(folder)
    return folder.location


def create_unscoped_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Create a scratch folder that is exempt from `scratch_scope` cleanup."""
    return TemporaryFolder(spark, _get_scratch_root(spark), f"tillstar-{purpose}")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove scratch folders created inside the block on exit, so they do not accumulate in long-running jobs."""
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    location = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if location:
        return location
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillstar-"))
    return context.getCheckpointDir()


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize `rows` for plans that read them repeatedly, or one `partition_by` partition at a time."""
    return write_table(
        rows, create_scratch_folder(rows.sparkSession, "table"), partition_by
    )


def write_table(
    rows: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    """Write `rows` to a scratch folder and return a DataFrame backed by the written files."""
    path = f"{folder}/rows"
    rows.write.options(**_WRITE_OPTIONS).parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute aggregate metrics in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and count them in the same pass."""
    materialized, metrics = materialize_with_metrics(rows, rows_written=F.count("*"))
    return materialized, metrics["rows_written"]
