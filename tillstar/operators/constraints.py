"""Database-style constraint checks: string length, numeric range, NOT NULL, and primary and foreign keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillstar.operators.joins import size_aware_join, with_exists_flag
from tillstar.operators.packing import pack_keys, text_keys, unpack_keys
from tillstar.sources.scratch import materialize_with_count
from tillstar.tables import Table, Tables

# Maps (column name, violation type) to a condition that is true for violating rows.
Rules = dict[tuple[str, str], Column]


def width_rules(table: Table) -> Rules:
    return {
        (name, "too_long"): F.length(name) > width
        for name, width in table.widths.items()
    }


def overflow_rules(table: Table) -> Rules:
    return {(name, "overflow"): F.col(f"{name}_overflow") for name in table.bounded}


def required_rules(table: Table) -> Rules:
    return {(name, "null"): F.isnull(name) for name in table.required}


def ambiguity_rules(table: Table) -> Rules:
    """Flag names that match multiple parent rows, since joining to each would duplicate the row's primary key."""
    return (
        {(table.matched, "ambiguous"): F.col("match_count") > 1}
        if table.matched
        else {}
    )


def with_reasons(df: DataFrame, rules: Rules) -> DataFrame:
    """Add a `reasons` column, such as "cost:overflow,name:too_long". Valid rows get an empty string."""
    labels = [
        F.when(condition, f"{name}:{violation}")
        for (name, violation), condition in rules.items()
    ]
    return df.withColumn("reasons", F.concat_ws(",", *labels))


def check_rows(
    df: DataFrame, table: Table, parents: Tables, key_sources: Tables | None = None
) -> DataFrame:
    """Validate column constraints and foreign keys to `parents` in one pass, recording violations in `reasons`."""
    rules = (
        width_rules(table)
        | overflow_rules(table)
        | required_rules(table)
        | ambiguity_rules(table)
    )
    return check_links(df, table, parents, key_sources, rules)


def check_links(
    df: DataFrame,
    table: Table,
    parents: Tables,
    key_sources: Tables | None = None,
    extra_rules: Rules | None = None,
) -> DataFrame:
    """Add `reasons` for non-null foreign keys missing from their parent. Only tables in `parents` are checked.

    Joining to a large parent would shuffle all rows. To avoid this, `key_sources` maps a column to a much smaller
    table that contains all of its key values. Orphan keys are found there, and `df` is joined only to those.
    """
    rules, flagged = dict(extra_rules or {}), df
    for name, parent in table.links.items():
        if parent not in parents:
            continue
        key = [*table.scope, name]
        flag_col = f"_{name}_found"
        if key_sources and name in key_sources:
            orphans, count = materialize_with_count(
                find_orphan_keys(key_sources[name], parents[parent], key)
            )
            flagged = size_aware_join(
                flagged,
                orphans.withColumn(flag_col, F.lit(False)),
                key,
                count,
                how="left",
            )
        else:
            flagged = with_exists_flag(flagged, flag_col, parents[parent], key)
        rules[name, "no_parent"] = F.isnotnull(name) & ~F.col(flag_col)
    return with_reasons(flagged, rules).select(*df.columns, "reasons")


def find_orphan_keys(df: DataFrame, parent: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the distinct non-null foreign key values that are missing from `parent`."""
    values = df.select(*key).dropna()
    orphans = (
        pack_keys(values)
        .distinct()
        .join(pack_keys(parent.select(*key)), list(key), "left_anti")
    )
    return unpack_keys(orphans, text_keys(values))


def repeated_keys(
    df: DataFrame, table: Table, observation: Observation | None = None
) -> DataFrame:
    """Return each duplicated `row_key` with its `table_name` and row count (`copies`).

    If given, `observation` records the total input row count as the `rows` metric in the same pass.
    """
    key = [*table.scope, *table.key]
    key_counts = pack_keys(df).groupBy(*key).agg(F.count("*").alias("copies"))
    if observation is not None:
        key_counts = key_counts.observe(
            observation, F.zeroifnull(F.sum("copies")).alias("rows")
        )
    duplicates = unpack_keys(key_counts.where("copies > 1"), text_keys(df))
    return duplicates.select(
        F.lit(table.name).alias("table_name"),
        F.concat_ws("/", *key).alias("row_key"),
        "copies",
    )


def explode_violations(checked: DataFrame) -> DataFrame:
    """Explode `reasons` into one row per violation, with `column_name` and `problem`. Valid rows are dropped."""
    violations = checked.where("reasons != ''").withColumn(
        "_reason", F.explode(F.split("reasons", ","))
    )
    parts = {
        "column_name": F.substring_index("_reason", ":", 1),
        "problem": F.substring_index("_reason", ":", -1),
    }
    return violations.withColumns(parts).drop("reasons", "_reason")
