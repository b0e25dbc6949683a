"""Table-level data cleaning transformations.

Intermediate values that are used more than once are computed in a separate projection, so that each hash or
regex match is evaluated only once per row.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.csv_text import unquote, written_cells
from tillstar.functions.keys import as_uuid, bare_id, key_digits
from tillstar.functions.numbers import money_text, number_text, to_amount, to_quantity
from tillstar.functions.text import null_if_missing, strip


def normalise_nulls(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace empty strings and missing-value placeholders in `columns` with nulls."""
    return rows.withColumns({name: null_if_missing(name) for name in columns})


def parse_csv_records(records: DataFrame, columns: Collection[str]) -> DataFrame:
    """Parse each CSV `record` into `columns` using `positions` from `resolve_header_positions`, and normalise nulls."""
    tokenised = with_pushdown_barrier(
        records.withColumn("_cells", written_cells("record")), "_cells"
    )
    fields = {
        name: F.try_element_at("_cells", F.col("positions")[index])
        for index, name in enumerate(columns)
    }
    unquoted = tokenised.withColumns(fields).withColumns(
        {name: unquote(name) for name in columns}
    )
    return normalise_nulls(unquoted.drop("_cells"), columns)


def with_keys(rows: DataFrame, **sources: str) -> DataFrame:
    """Add a UUID key for each `target="source column"` argument. A null ID produces a null key.

    Unless the rows are deduplicated next, apply `with_pushdown_barrier` before filtering or joining on the keys.
    """
    for target, source in sources.items():
        for step in (
            strip(source),
            bare_id(target),
            key_digits(target),
            as_uuid(target),
        ):
            rows = rows.withColumn(target, step)
    return rows


def with_required_key(rows: DataFrame, key: str, source: str) -> DataFrame:
    """Drop rows with a null ID in `source` and add the derived UUID as `key`."""
    return with_pushdown_barrier(
        with_keys(rows.where(F.isnotnull(source)), **{key: source}), key
    )


def with_pushdown_barrier(rows: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on `columns` so that each is computed only once. The data is unchanged.

    Spark pushes a filter down by inlining the definition of each column it references. For a value derived in
    several steps, this repeats the early steps hundreds of times. Pushdown stops at a generator such as `explode`.
    """
    for name in columns:
        rows = rows.withColumn(name, F.explode(F.array(name)))
    return rows


def with_money(rows: DataFrame, target: str, source: str) -> DataFrame:
    """Parse `source` as a monetary amount. `<target>_overflow` distinguishes overflow from unparseable input."""
    parsed = rows.withColumn("_number", money_text(source)).withColumn(
        target, to_amount("_number")
    )
    return parsed.withColumn(
        f"{target}_overflow", F.isnotnull("_number") & F.isnull(target)
    ).drop("_number")


def with_quantity(rows: DataFrame, target: str, source: str) -> DataFrame:
    """Parse `source` as an integer, defaulting to 1 if unparseable. `<target>_overflow` flags out-of-range values."""
    parsed = rows.withColumn(target, number_text(source)).withColumn(
        target, to_quantity(target)
    )
    return parsed.withColumn(f"{target}_overflow", F.isnull(target))
