"""Ingest franchise CSV files into the bronze layer as they arrive."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.schemas import BRONZE
from tillstar.session import map_concurrently
from tillstar.sources.deliveries import (
    FOLDER_SCOPE,
    lookup_bronze_table,
    parse_bronze_tables,
)
from tillstar.sources.store import Draft
from tillstar.streaming.job import StreamJob
from tillstar.tables import Table, union_by_name

_BRONZE_INGEST_TABLES = [
    replace(table, scope=FOLDER_SCOPE, audit={**table.audit, "file_id": "bigint"})
    for table in BRONZE.values()
]
LOAD_LOG = Table(
    "load_log",
    {
        "file_id": "bigint",
        "folder": "string",
        "table_name": "string",
        "row_count": "bigint",
        "null_cells": "bigint",
    },
    key=("file_id",),
)


class ExportIngest(StreamJob):
    """Appends each recognised file to its bronze table and records every file, recognised or not, in the load log."""

    tables = (*_BRONZE_INGEST_TABLES, LOAD_LOG)

    def start(
        self, deliveries: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return self._run(deliveries, _load_files, interval)

    def load_log(self) -> DataFrame:
        return self.store.current()[LOAD_LOG.name]


def _load_files(draft: Draft, files: DataFrame) -> None:
    parsed = parse_bronze_tables(files)
    loaded_at = F.lit(datetime.now(UTC))

    def append_to_bronze(table: Table) -> DataFrame:
        appended = draft.append(
            table.name, parsed[table.name].withColumn("loaded_at", loaded_at)
        )
        return appended.select(
            "file_id",
            sum(F.isnull(name).cast("int") for name in table.columns).alias("nulls"),
        )

    null_counts = union_by_name(
        map_concurrently(draft.store.spark, append_to_bronze, BRONZE.values())
    )
    file_stats = null_counts.groupBy("file_id").agg(
        F.count("*").alias("row_count"), F.sum("nulls").alias("null_cells")
    )
    file_info = files.select(
        "file_id", "folder", lookup_bronze_table().alias("table_name")
    )
    draft.append(
        LOAD_LOG.name,
        file_info.join(file_stats, "file_id", "left").fillna(
            0, ["row_count", "null_cells"]
        ),
    )
