"""A persisted three-layer warehouse. Each layer is validated on write and then published atomically."""

import logging
import uuid
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from enum import StrEnum
from functools import partial
from typing import NoReturn, Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.cleanse import with_pushdown_barrier
from tillstar.operators.constraints import check_rows, explode_violations, repeated_keys
from tillstar.operators.joins import size_aware_join
from tillstar.plans import bronze, gold, silver
from tillstar.schemas import LAYERS
from tillstar.session import (
    map_concurrently,
    adaptive_broadcasts_only,
    scale_shuffle_partitions,
)
from tillstar.sources.scratch import materialize_with_count
from tillstar.sources.store import Snapshot, Store
from tillstar.tables import LazyTables, Table, Tables, has_unique_keys, union_by_name

log = logging.getLogger(__name__)

# Warehouses whose rows were not replaced in a scoped layer, with an outcome of "failed" or "skipped".
WITHHELD = Table("withheld", {"outcome": "string"})
VIOLATIONS = Table(
    "violations",
    dict.fromkeys(["table_name", "row_key", "column_name", "problem"], "string"),
)
DUPLICATE_KEYS = Table(
    "repeated_keys", {"table_name": "string", "row_key": "string", "copies": "bigint"}
)

# Above this row count, parent keys are not broadcast, so a foreign key lookup would shuffle the whole child table.
LARGE_PARENT_ROWS = 100_000
# For foreign keys to a large parent, functions that read the key values cheaply from the upstream layer.
_KEY_ORIGINS = {
    ("order_items", "order_id"): silver.referenced_orders,
    ("fact_sales", "customer_id"): gold.referenced_customers,
}

_PLANS = {
    "bronze": bronze.plan,
    "silver": partial(silver.plan, sift=True, sift_orders=True),
    "gold": gold.plan,
}


class OnViolation(StrEnum):
    """How a layer handles constraint violations. Invalid rows and their reasons are written in every mode.

    STOP publishes nothing, QUARANTINE publishes the valid rows, and REPORT publishes all rows. A duplicate key
    fails the layer in every mode, since there is no way to tell which row is correct.
    """

    STOP = "stop"
    QUARANTINE = "quarantine"
    REPORT = "report"


@dataclass(frozen=True)
class Run:
    """A refresh run. Retrying with the same `id` skips the layers that it has already published."""

    on_violation: OnViolation = OnViolation.STOP
    time: datetime = field(default_factory=lambda: datetime.now(UTC))
    id: str = field(default_factory=lambda: uuid.uuid4().hex)


class ConstraintViolation(Exception):
    """Raised when a layer is rejected. `violations` lists every invalid row and `counts` has the totals per rule."""

    def __init__(self, layer: str, violations: DataFrame):
        self.layer = layer
        self.violations = violations
        rule_counts = sorted(
            violations.groupBy("table_name", "column_name", "problem").count().collect()
        )
        self.counts = {
            (table, column, problem): count
            for table, column, problem, count in rule_counts
        }
        summary = ", ".join(
            f"{table}.{column} {problem} ({count})"
            for table, column, problem, count in rule_counts
        )
        super().__init__(f"The {layer} layer breaks its constraints: {summary}")


def flagged_table_name(name: str) -> str:
    """Return the name of the table that holds a table's invalid rows, with all columns and their `reasons`."""
    return f"{name}_flagged"


def _fallback_table_name(name: str) -> str:
    """Return the name of the table that holds the last known good rows of the `WITHHELD` warehouses."""
    return f"{name}_carried"


class LayerState(Snapshot):
    """A published snapshot of a layer. `WITHHELD` warehouses fall back to their last known good rows.

    New rows are written once for all warehouses, before it is known which of them fail validation.
    """

    unique_keys = True

    def __init__(self, snapshot: Snapshot):
        super().__init__(
            snapshot.store, snapshot.version, snapshot.segments, snapshot.notes
        )

    def __getitem__(self, name: str) -> DataFrame:
        df = self.fresh(name)
        return (
            df.unionByName(super().__getitem__(_fallback_table_name(name)))
            if self.rows_written(_fallback_table_name(name))
            else df
        )

    def fresh(self, name: str) -> DataFrame:
        """Return the rows published by the latest run, excluding withheld warehouses."""
        df = super().__getitem__(name)
        withheld_count = self.rows_written(WITHHELD.name)
        if not withheld_count or _fallback_table_name(name) not in self.store.tables:
            return df
        scope = self.store.tables[name].scope
        return size_aware_join(
            df,
            super().__getitem__(WITHHELD.name),
            scope,
            withheld_count,
            how="left_anti",
        )


class Layer:
    """A persisted layer. With a `scope`, its tables hold multiple independent warehouses keyed by those columns."""

    def __init__(
        self, spark: SparkSession, root: str, name: str, scope: Sequence[str] = ()
    ):
        self.name = name
        self.scope = tuple(scope)
        self.tables = {
            table.name: table.within(scope) for table in LAYERS[name].values()
        }
        auxiliary_tables = [
            replace(
                table,
                name=flagged_table_name(table.name),
                audit={**table.audit, "reasons": "string"},
            )
            for table in self.tables.values()
        ]
        if scope:
            auxiliary_tables += [
                replace(table, name=_fallback_table_name(table.name))
                for table in self.tables.values()
            ]
            auxiliary_tables.append(WITHHELD.within(scope))
        self.store = Store(
            spark, f"{root}/{name}", [*self.tables.values(), *auxiliary_tables]
        )
        # Holds one version per run rejected at this layer.
        self.rejections = Store(
            spark, f"{root}/rejections/{name}", [VIOLATIONS, DUPLICATE_KEYS]
        )

    def read(self, version: int | None = None) -> LayerState:
        """Read the latest published snapshot, or the given version. Later refreshes do not affect the snapshot."""
        return LayerState(
            self.store.published() if version is None else self.store.at(version)
        )

    def rebuild(
        self, upstream: Tables, run: Run, only: Collection[str] | None = None
    ) -> LayerState:
        """Rebuild all tables, or those listed in `only`, from the upstream layer.

        On a violation in STOP mode, an unscoped layer raises and keeps its previous data. In a scoped layer,
        only the warehouses listed in `WITHHELD` keep their previous data.
        """
        if only and self.scope:
            raise ValueError("A layer of several warehouses is rebuilt as a whole.")
        source, max_row_count = upstream, 0
        if isinstance(upstream, LayerState):
            source = LazyTables(
                {name: partial(upstream.fresh, name) for name in upstream},
                unique_keys=True,
            )
            max_row_count = max(map(upstream.rows_written, upstream))
        planned = _PLANS[self.name](source, run.time, self.scope)
        with scale_shuffle_partitions(self.store.spark, max_row_count):
            return _Rebuild(
                self, planned, run, list(only or self.tables), upstream
            ).carry_out()

    def publish(self, tables: Tables, run: Run) -> LayerState:
        """Validate and publish five prebuilt tables that match the layer's stored schemas, as in `rebuild`.

        The notes of the new version, or of the rejection, record each table's input row count in `offered_rows`.
        """
        input_tables = LazyTables(
            {name: partial(tables.__getitem__, name) for name in self.tables}
        )
        return _Rebuild(self, input_tables, run, list(self.tables)).carry_out()

    def is_published_by(self, run: Run, upstream: Snapshot | None = None) -> bool:
        """Return whether `run` built the entire current version, and from `upstream` if one is given."""
        metadata = self.store.current().notes
        same_input = (
            upstream is None or metadata.get("upstream_version") == upstream.version
        )
        return (
            metadata.get("run_id") == run.id and metadata["whole_layer"] and same_input
        )

    def violations(
        self, snapshot: Snapshot | None = None, only: Collection[str] | None = None
    ) -> DataFrame:
        """Return one row per constraint violation: `table_name`, `row_key`, `column_name` and `problem`."""
        snapshot = self.read() if snapshot is None else snapshot

        def select_flagged_rows(table: Table) -> DataFrame:
            return snapshot[flagged_table_name(table.name)].selectExpr(
                *self.scope,
                f"'{table.name}' AS table_name",
                f"string({table.key[0]}) AS row_key",
                "reasons",
            )

        return explode_violations(
            union_by_name(
                select_flagged_rows(self.tables[name]) for name in only or self.tables
            )
        )

    def history(self) -> DataFrame:
        """Return the run ID, run time and per-table row counts of every published version."""
        return self.store.history().selectExpr(
            f"'{self.name}' AS layer",
            "version",
            "notes['run_id'] AS run_id",
            "timestamp(notes['run_time']) AS run_time",
            "table_name",
            "rows_written",
        )


class _Rebuild:
    """A single attempt to replace tables in a layer. Changes are visible to readers only once published."""

    def __init__(
        self,
        layer: Layer,
        planned: LazyTables,
        run: Run,
        names: list[str],
        upstream: Tables | None = None,
    ):
        self.layer = layer
        self.planned = planned
        self.run = run
        self.tables = [layer.tables[name] for name in names]
        self.upstream = upstream
        self.draft = layer.store.draft()
        self.offered_rows: dict[str, int] = {}

    def carry_out(self) -> LayerState:
        if not self.layer.scope:
            return self._check_and_publish()
        # Every table grows with the number of warehouses, and dates and IDs repeat across warehouses.
        with adaptive_broadcasts_only(self.layer.store.spark):
            return self._check_and_publish()

    def _check_and_publish(self) -> LayerState:
        if not has_unique_keys(self.planned):
            self._require_unique_keys()
        for table_batch in self._parents_first():
            map_concurrently(self.layer.store.spark, self._write, table_batch)

        stop_on_violation = self.run.on_violation == OnViolation.STOP
        failed_tables = [
            table.name
            for table in self.tables
            if stop_on_violation and self._violating_rows(table)
        ]
        if self.layer.scope:
            self._withhold(failed_tables)
        elif failed_tables:
            self._reject(
                self.layer.violations(self.draft, failed_tables),
                DUPLICATE_KEYS.empty(self.layer.store.spark),
            )

        published = self.draft.publish(
            **self._run_notes(),
            whole_layer=len(self.tables) == len(self.layer.tables),
            upstream_version=(
                self.upstream.version if isinstance(self.upstream, Snapshot) else None
            ),
            scope=self.layer.scope,
        )
        for table in self.tables:
            self._log(table)
        return LayerState(published)

    def _parents_first(self) -> Iterator[list[Table]]:
        pending = {table.name: table for table in self.tables}
        while pending:
            ready = [
                name
                for name, table in pending.items()
                if pending.keys().isdisjoint(table.links.values())
            ]
            yield [pending.pop(name) for name in ready]

    def _write(self, table: Table) -> None:
        """Build, validate and write a table in a single pass, then pin the stored rows for child tables to read."""
        valid, invalid = self.draft.write_split(
            table.name, self._checked(table), F.col("reasons") == "", "reasons"
        )
        should_quarantine = (
            table.enforced and self.run.on_violation == OnViolation.QUARANTINE
        )
        self.draft.assign(
            table.name, [valid] if should_quarantine else [valid, invalid]
        )
        self.draft.assign(flagged_table_name(table.name), [invalid])
        self.planned.pin(table.name, self.draft[table.name])

    def _checked(self, table: Table) -> DataFrame:
        """Add violation `reasons` to the new rows. Keys resolved by name come from the parent and need no check."""
        parents, key_sources = {}, {}
        for column, parent in table.links.items():
            if column != table.matched and self.layer.tables[parent] in self.tables:
                parents[parent] = self.planned[parent]
                get_keys = _KEY_ORIGINS.get((table.name, column))
                if (
                    get_keys
                    and self.upstream is not None
                    and self.draft.rows_written(parent) > LARGE_PARENT_ROWS
                ):
                    key_sources[column] = get_keys(self.upstream, table.scope)
        # As a plain literal, the run timestamp is inlined in a stage's generated code, forcing a recompile every run.
        timestamp_columns = [
            name for name, data_type in table.audit.items() if data_type == "timestamp"
        ]
        return check_rows(
            with_pushdown_barrier(
                table.conform(self.planned[table.name]), *timestamp_columns
            ),
            table,
            parents,
            key_sources,
        )

    def _require_unique_keys(self) -> None:
        """Fail on duplicate keys and count `offered_rows` in one pass, computing and shuffling only key columns."""
        observations = {table.name: Observation() for table in self.tables}
        duplicates_by_table = (
            repeated_keys(self.planned[table.name], table, observations[table.name])
            for table in self.tables
        )
        duplicates_df, duplicate_count = materialize_with_count(
            union_by_name(duplicates_by_table)
        )
        self.offered_rows = {
            name: observation.get["rows"] for name, observation in observations.items()
        }
        if duplicate_count:
            key_column_map = F.create_map(
                *(
                    F.lit(name)
                    for table in self.tables
                    for name in (table.name, table.key[0])
                )
            )
            violations_df = duplicates_df.withColumns(
                {
                    "column_name": key_column_map[F.col("table_name")],
                    "problem": F.lit("repeated"),
                }
            )
            self._reject(violations_df, duplicates_df)

    def _reject(self, violations_df: DataFrame, duplicates_df: DataFrame) -> NoReturn:
        rejection = self.layer.rejections.draft()
        rejection.replace(VIOLATIONS.name, violations_df)
        rejection.replace(DUPLICATE_KEYS.name, duplicates_df)
        raise ConstraintViolation(
            self.layer.name, rejection.publish(**self._run_notes())[VIOLATIONS.name]
        )

    def _withhold(self, failed_tables: Sequence[str]) -> None:
        """Record the warehouses that failed in this layer or upstream, and carry forward their last known good rows."""
        scope = self.layer.scope
        draft = self.draft
        previous = LayerState(self.layer.store.current())
        withheld_dfs = [
            draft[flagged_table_name(name)].selectExpr(*scope, "'failed' AS outcome")
            for name in failed_tables
        ]
        if isinstance(self.upstream, LayerState) and self.upstream.rows_written(
            WITHHELD.name
        ):
            withheld_dfs.append(
                self.upstream[WITHHELD.name].selectExpr(*scope, "'skipped' AS outcome")
            )
        for name in (WITHHELD.name, *map(_fallback_table_name, self.layer.tables)):
            draft.assign(name, [])
        if not withheld_dfs:
            return
        draft.replace(WITHHELD.name, union_by_name(withheld_dfs).distinct())
        withheld_count = draft.rows_written(WITHHELD.name)
        log.warning(
            "The %s layer of %d warehouses stays as it was.",
            self.layer.name,
            withheld_count,
        )

        def write_fallback_rows(name: str) -> None:
            draft.replace(
                _fallback_table_name(name),
                size_aware_join(
                    previous[name],
                    draft[WITHHELD.name],
                    scope,
                    withheld_count,
                    how="semi",
                ),
            )

        if previous.version:
            map_concurrently(
                self.layer.store.spark, write_fallback_rows, self.layer.tables
            )

    def _violating_rows(self, table: Table) -> int:
        return self.draft.rows_written(flagged_table_name(table.name))

    def _run_notes(self) -> dict:
        return {
            "run_id": self.run.id,
            "run_time": self.run.time.isoformat(),
            "offered_rows": self.offered_rows,
        }

    def _log(self, table: Table) -> None:
        name = f"{self.layer.name}.{table.name}"
        row_count = self.draft.rows_written(table.name)
        log.info("Wrote %d rows to %s.", row_count, name)
        if invalid_count := self._violating_rows(table):
            log.warning(
                "%d rows of %s break a constraint; see %s.",
                invalid_count,
                name,
                flagged_table_name(name),
            )
        if table.name == "dim_date" and not row_count:
            log.warning("No order has a date, so the calendar is empty.")


class Warehouse:
    """The bronze, silver and gold layers under one root folder."""

    def __init__(self, spark: SparkSession, root: str, scope: Sequence[str] = ()):
        self.root = root
        self.layers = [Layer(spark, root, name, scope) for name in LAYERS]
        self.bronze, self.silver, self.gold = self.layers

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Self:
        """Open an existing warehouse using the scope that it was written with."""
        return cls(
            spark,
            root,
            Layer(spark, root, "bronze").store.current().notes.get("scope", ()),
        )

    def layer(self, name: str) -> Layer:
        return self.layers[list(LAYERS).index(name)]

    def refresh(self, source: Tables, run: Run) -> None:
        """Rebuild all fifteen tables, building each layer from its persisted upstream layer."""
        if not self.bronze.is_published_by(run):
            self.bronze.rebuild(source, run)
        self.refresh_from_bronze(run)

    def refresh_from_bronze(self, run: Run) -> None:
        """Rebuild silver and then gold, skipping layers that this run already published from the same input."""
        upstream = self.bronze.read()
        for layer in (self.silver, self.gold):
            if layer.is_published_by(run, upstream):
                log.info(
                    "Run %s has already published the %s layer.", run.id, layer.name
                )
                upstream = layer.read()
            else:
                upstream = layer.rebuild(upstream, run)

    def rebuild(self, name: str, run: Run) -> LayerState:
        """Rebuild only "silver" or "gold" from its persisted upstream layer."""
        upstream_layer = {"silver": self.bronze, "gold": self.silver}[name]
        return self.layer(name).rebuild(upstream_layer.read(), run)

    def published_layers(self) -> list[Layer]:
        """Return the layers published at least once. Raise `FileNotFoundError` if there are none."""
        published = [layer for layer in self.layers if layer.store.current().version]
        if not published:
            raise FileNotFoundError(f"Nothing has been published in {self.root}")
        return published

    def create_views(self) -> None:
        """Register the currently published tables as temp views, with names such as `gold_fact_sales`."""
        for layer in self.published_layers():
            for name, df in layer.read().items():
                df.createOrReplaceTempView(f"{layer.name}_{name}")
