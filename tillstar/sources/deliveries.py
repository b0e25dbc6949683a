"""Readers and parsers for CSV exports from many independent franchises, with one row per delivered file.

Each file has its own header, so Spark's CSV reader would need one job per file. This module parses all files in a
single job, whether they come from a Parquet table of file contents or from a directory tree. Each file must fit in
a single column value; use `csv_exports` for larger exports.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions import csv_text
from tillstar.functions.text import snake_case
from tillstar.operators.cleanse import parse_csv_records
from tillstar.schemas import BRONZE, get_csv_columns, file_name
from tillstar.sources.filesystem import Folder
from tillstar.sources.scratch import materialize
from tillstar.tables import Table, Tables

# `file_name` is unique within a `folder`, and a folder is one franchise's full export.
DELIVERIES = Table(
    "export_files",
    {
        "file_id": "bigint",
        "folder": "string",
        "file_name": "string",
        "file_text": "string",
        "received_at": "timestamp",
    },
    key=("file_id",),
)

FOLDER_SCOPE = ("folder",)

_BRONZE_TABLE_BY_FILE_NAME = {file_name(table): table for table in BRONZE.values()}


def read_delivery_table(spark: SparkSession, location: str) -> DataFrame:
    """Read deliveries from a Parquet table with the `DELIVERIES` schema."""
    source = Folder(spark, location)
    source.require()
    return spark.read.schema(DELIVERIES.schema).parquet(source.pattern())


def read_delivery_tree(spark: SparkSession, location: str) -> DataFrame:
    """Read deliveries from the files at `<location>/<folder>/<file name>`."""
    root = Folder(spark, location)
    if not root.last_match("*"):
        raise FileNotFoundError(f"There are no export folders in {location}")
    return spark.read.text(root.pattern("*/*"), wholetext=True).selectExpr(
        "xxhash64(_metadata.file_path) AS file_id",
        "url_decode(replace(split_part(_metadata.file_path, '/', -2), '+', '%2B')) AS folder",
        "_metadata.file_name AS file_name",
        "value AS file_text",
        "_metadata.file_modification_time AS received_at",
    )


def parse_header_cells(deliveries: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per header cell in each file, with its 1-based `position`, `header` and normalised `column_name`."""
    cells = _with_headers(deliveries).select(
        "file_id",
        *passthrough_columns,
        F.posexplode("headers").alias("position", "header"),
    )
    return cells.withColumns(
        {"position": F.col("position") + 1, "column_name": snake_case("header")}
    )


def parse_data_records(deliveries: DataFrame) -> DataFrame:
    """Return one row per data record, with a 1-based `record_no` and `cells` padded or truncated to the header width."""
    records = _explode_records(
        _with_headers(deliveries).select(
            "file_id", "file_text", F.size("headers").alias("width")
        )
    )
    resize_expr = (
        "slice(concat(cells, array_repeat('', width - size(cells))), 1, width) AS cells"
    )
    return records.withColumn("cells", csv_text.cells("record")).selectExpr(
        "file_id", "record_no", resize_expr
    )


def map_columns_to_headers(deliveries: DataFrame) -> DataFrame:
    """Map each expected column to its source header, for every folder.

    `status` is "found", "absent" if the file has no matching header, or "no_file" if the file is missing.
    """
    expected = (
        deliveries.select("folder")
        .distinct()
        .withColumn("file_name", F.explode(F.lit(list(_BRONZE_TABLE_BY_FILE_NAME))))
    )
    present = _with_headers(deliveries.where(_is_expected_file())).select(
        "folder", "file_name", "headers"
    )
    files = expected.join(present, ["folder", "file_name"], "left").withColumn(
        "column_name", lookup_expected_columns()
    )
    resolved = files.withColumn(
        "position",
        csv_text.resolve_header_positions(F.col("headers"), F.col("column_name")),
    )
    columns = resolved.select(
        "folder",
        lookup_bronze_table().alias("table_name"),
        "headers",
        F.inline(F.arrays_zip("column_name", "position")),
    )
    return columns.selectExpr(
        "folder",
        "table_name",
        "column_name",
        "CASE WHEN headers IS NULL THEN 'no_file' WHEN position IS NULL THEN 'absent' ELSE 'found' END AS status",
        "position",
        "try_element_at(headers, position) AS header",
    )


def absent_files(deliveries: DataFrame) -> DataFrame:
    """Return the expected files that are missing from each folder."""
    present = F.collect_set(F.when(_is_expected_file(), F.col("file_name")))
    folders = deliveries.groupBy("folder").agg(
        F.array_except(F.lit(list(_BRONZE_TABLE_BY_FILE_NAME)), present).alias("absent")
    )
    return folders.select("folder", F.explode("absent").alias("file_name"))


def parse_bronze_tables(deliveries: DataFrame) -> Tables:
    """Parse every folder's five expected files into bronze tables, with `folder`, `file_id` and `row_id` columns.

    Records are staged in a scratch table partitioned by file name, so deliveries are scanned once rather than once
    per table. Only record boundary detection processes a whole file. Scratch tables have small row groups, so many
    tasks can parse, validate and write the records of a very large file without a shuffle.
    """
    positions = csv_text.resolve_header_positions(
        F.col("headers"), lookup_expected_columns()
    ).alias("positions")
    expected_files = _with_headers(deliveries.where(_is_expected_file()))
    files = expected_files.select(
        "folder", "file_id", "file_name", "file_text", positions
    )
    records = materialize(_explode_records(files), partition_by="file_name").where(
        "array_max(positions) IS NOT NULL"
    )

    def parse_table(table: Table) -> DataFrame:
        parsed = parse_csv_records(
            records.where(F.col("file_name") == file_name(table)), table.columns
        )
        return parsed.select(
            "folder", "file_id", F.col("record_no").alias("row_id"), *table.columns
        )

    return {name: parse_table(table) for name, table in BRONZE.items()}


def lookup_bronze_table() -> Column:
    """Return the bronze table name for a delivery's `file_name`, or null for an unexpected file."""
    return F.when(_is_expected_file(), F.substring_index("file_name", ".", 1))


def lookup_expected_columns() -> Column:
    """Return the normalised header names expected for a delivery's `file_name`, or null for an unexpected file."""
    cases = (
        f"WHEN '{name}' THEN array{tuple(get_csv_columns(table))}"
        for name, table in _BRONZE_TABLE_BY_FILE_NAME.items()
    )
    return F.expr(f"CASE file_name {' '.join(cases)} END")


def _is_expected_file() -> Column:
    return F.col("file_name").isin(*_BRONZE_TABLE_BY_FILE_NAME)


def _with_headers(deliveries: DataFrame) -> DataFrame:
    files = deliveries.withColumn("headers", csv_text.first_record("file_text"))
    return files.withColumn(
        "headers",
        F.when(F.col("headers") != "", csv_text.cells("headers")).otherwise(F.array()),
    )


def _explode_records(files: DataFrame) -> DataFrame:
    """Explode `file_text` into one row per data `record`, with its `record_no`."""
    passthrough_columns = files.drop("file_text").columns
    records = files.select(
        *passthrough_columns,
        F.posexplode(csv_text.records("file_text")).alias("record_no", "record"),
    )
    return records.where("record_no > 0").withColumn(
        "record_no", F.col("record_no").cast("bigint")
    )
