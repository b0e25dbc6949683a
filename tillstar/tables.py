"""Table definitions and helpers for collections of named DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Table:
    """The schema of a stored table, with the constraints that Parquet cannot enforce.

    Attributes:
        columns: Spark type of each business column, in order.
        key: primary key columns.
        audit: Spark type of each lineage column stored after the business columns.
        widths: maximum length of each string column, in code points.
        required: columns that must not be null.
        links: parent table of each foreign key; the parent's key has the same name.
        bounded: numeric columns that have a `<name>_overflow` flag.
        matched: the foreign key resolved by name matching, stored with a `match_count`.
        enforced: if false, quarantine reports violating rows without removing them.
        scope: string columns that identify the warehouse when one table holds several independent warehouses.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    audit: Mapping[str, str] = field(default_factory=dict)
    widths: Mapping[str, int] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    links: Mapping[str, str] = field(default_factory=dict)
    bounded: tuple[str, ...] = ()
    matched: str | None = None
    enforced: bool = True
    scope: tuple[str, ...] = ()

    @property
    def stored_columns(self) -> dict[str, str]:
        return {
            **dict.fromkeys(self.scope, "string"),
            **self.columns,
            **{f"{name}_overflow": "boolean" for name in self.bounded},
            **({"match_count": "bigint"} if self.matched else {}),
            **self.audit,
        }

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{name}` {dtype}" for name, dtype in self.stored_columns.items()
        )

    def within(self, scope: Sequence[str]) -> Table:
        return replace(self, scope=tuple(scope))

    def conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select the stored columns in schema order, cast to their declared types, followed by `extra_columns`."""
        cast_exprs = [
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.stored_columns.items()
        ]
        return df.selectExpr(*cast_exprs, *extra_columns)

    def empty(self, spark: SparkSession) -> DataFrame:
        null_exprs = ", ".join(
            f"CAST(NULL AS {dtype}) AS `{name}`"
            for name, dtype in self.stored_columns.items()
        )
        return spark.sql(f"SELECT {null_exprs} WHERE false")


def index_by_name(*tables: Table) -> dict[str, Table]:
    return {table.name: table for table in tables}


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def has_unique_keys(tables: Tables) -> bool:
    """Return whether every table's keys are known to be unique by construction."""
    return getattr(tables, "unique_keys", False)


class LazyTables(Mapping[str, DataFrame]):
    """Named tables whose plans are built on first access, so a job reads only the inputs it needs."""

    def __init__(
        self, builders: Mapping[str, Callable[[], DataFrame]], unique_keys: bool = False
    ):
        self.unique_keys = unique_keys
        self._builders = builders
        self._planned: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._planned:
            self._planned[name] = self._builders[name]()
        return self._planned[name]

    def __contains__(self, name: object) -> bool:
        return name in self._builders

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)

    def pin(self, name: str, df: DataFrame) -> None:
        """Override table `name` with `df`, usually a materialized copy, for all plans built afterwards."""
        self._planned[name] = df
