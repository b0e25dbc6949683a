"""Batch upserts that keep the first row per key, and incremental maintenance of sums over the merged tables."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.dedup import first_values
from tillstar.operators.packing import pack_keys, text_keys, unpack_keys
from tillstar.sources.scratch import materialize, materialize_with_count
from tillstar.sources.store import Draft
from tillstar.tables import Table

# Takes a stored table's name and a join column, and returns the rows that the rows being merged may reference.
Lookup = Callable[[str, str], DataFrame]
Derive = Callable[[DataFrame, Lookup], DataFrame]

_MERGE_METADATA_COLUMNS = ("previous", "merge_action", "merged_in")


def define_merge_table(
    name: str, columns: Mapping[str, str], **helper_cols: str
) -> Table:
    """Define a target table for `merge`. The first column is the key; `helper_cols` are stored but never compared.

    Each row also records the store version it was `merged_in`, its `merge_action` and its `previous` values.
    """
    audit_cols = {**helper_cols, "row_id": "bigint"}
    previous_fields = ", ".join(
        f"{column}: {dtype}" for column, dtype in {**columns, **audit_cols}.items()
    )
    audit_cols |= {
        "previous": f"struct<{previous_fields}>",
        "merge_action": "string",
        "merged_in": "int",
    }
    return Table(name, columns, key=(next(iter(columns)),), audit=audit_cols)


def merge(
    draft: Draft,
    table: Table,
    source_df: DataFrame,
    derive: Derive | None = None,
    stale: Sequence[DataFrame] = (),
) -> DataFrame:
    """Upsert a batch into a `define_merge_table` table, keeping the smallest `row_id` per key, and return the changes.

    Args:
        source_df: the batch's first row per key, with `row_id` and the source columns. It may contain duplicates
            once the table has rows, as they are dropped in the same step as superseded stored rows.
        derive: adds the table's remaining columns.
        stale: DataFrames of values identifying stored rows to recompute, such as the keys of changed parent rows.
    """
    is_initial_load = not draft.rows_written(table.name)
    if is_initial_load:
        resolved_df = source_df.withColumn(
            "previous", F.lit(None).cast(table.audit["previous"])
        )
    else:
        resolved_df, count = materialize_with_count(
            _resolve_against_stored(draft, table, materialize(source_df), stale)
        )

    def lookup(name: str, join_col: str) -> DataFrame:
        # Prefiltering costs an extra scan of the table and the batch, so it only pays off if the table is larger.
        if is_initial_load or draft.rows_written(name) <= count:
            return draft[name]
        return draft.touched_by(name, resolved_df.select(join_col))

    unchanged_expr = " AND ".join(
        f"{column} <=> previous.{column}" for column in table.columns
    )
    classified_df = (derive(resolved_df, lookup) if derive else resolved_df).selectExpr(
        "*",
        f"IF(previous IS NULL, 'inserted', IF({unchanged_expr}, 'unchanged', 'updated')) AS merge_action",
        f"{draft.version} AS merged_in",
    )
    changes = classified_df.where(
        "merge_action != 'unchanged' OR row_id != previous.row_id"
    )
    return draft.upsert(
        table.name,
        changes,
        is_new=F.isnull("previous"),
        among=None if is_initial_load else resolved_df,
    )


def _resolve_against_stored(
    draft: Draft, table: Table, source_df: DataFrame, stale: Sequence[DataFrame]
) -> DataFrame:
    """Return the row with the smallest `row_id` per affected key, with the stored `previous` values and `_file`."""
    stored_values = F.struct(
        *(
            column
            for column in table.stored_columns
            if column not in _MERGE_METADATA_COLUMNS
        )
    )
    affected_df = draft.touched_by(
        table.name, source_df.select(*table.key), *stale, located=True
    )
    target_df = affected_df.select(
        *source_df.columns, stored_values.alias("previous"), "_file"
    )
    candidates = target_df.unionByName(source_df, allowMissingColumns=True)
    deduplicated_df = (
        pack_keys(candidates)
        .groupBy(*table.key)
        .agg(
            *first_values(source_df.drop(*table.key).columns, "row_id"),
            *(
                F.first(column, ignorenulls=True).alias(column)
                for column in ("previous", "_file")
            ),
        )
    )
    return unpack_keys(deduplicated_df, text_keys(candidates))


def signed_changes(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert `merge` changes to deltas: new values with `sign` 1 and previous values with `sign` -1."""
    previous_df = changes.where("previous IS NOT NULL").select("previous.*")
    return changes.selectExpr(*columns, "1 AS sign").unionByName(
        previous_df.selectExpr(*columns, "-1 AS sign")
    )


def add_to_totals(draft: Draft, table: Table, deltas: DataFrame) -> DataFrame:
    """Add signed deltas to the stored totals by key, and return the updated totals for those keys."""
    sum_aggs = [
        F.sum(column).alias(column)
        for column in table.columns
        if column not in table.key
    ]
    if draft.rows_written(table.name):
        deltas = materialize(deltas.groupBy(*table.key).agg(*sum_aggs))
        deltas = deltas.unionByName(
            draft.touched_by(table.name, deltas.select(*table.key))
        )
    return draft.upsert(table.name, deltas.groupBy(*table.key).agg(*sum_aggs))
