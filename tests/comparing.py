"""Helpers for comparing Spark results with DuckDB SQL over the same Parquet tables."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.queries.definitions import SQL_FOLDER, load_statements
from tillstar.sources.deliveries import DELIVERIES
from tillstar.sources.feeds import FEEDS

SQL_STATEMENTS = load_statements(SQL_FOLDER)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in [*FEEDS.values(), DELIVERIES]:
            path = Path(data_dir, f"{table.name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table.name)
        return connection.sql(sql).to_arrow_table()


def get_expected_rows(query_name: str, data_dir: str) -> list[dict]:
    """Run the query's reference SQL and return the rows."""
    return run_sql(SQL_STATEMENTS[query_name], data_dir).to_pylist()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the SQL result, ignoring row order, and return the row count."""
    actual = _normalize_table(df.toArrow())
    expected = _normalize_table(run_sql(sql, data_dir))
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\n--- expected ---\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    if not actual.equals(expected):
        for got, wanted in zip(actual.to_pylist(), expected.to_pylist(), strict=True):
            assert all(
                _values_equal(got[name], wanted[name]) for name in got
            ), f"{got}\n--- expected ---\n{wanted}"
    return actual.num_rows


def _normalize_table(table: pa.Table) -> pa.Table:
    table = table.cast(
        pa.schema((field.name, _normalize_type(field.type)) for field in table.schema)
    )
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys])


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(data_type):
        return pa.timestamp("us")
    return pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]
