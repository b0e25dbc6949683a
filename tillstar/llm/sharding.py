"""Shards of equal bytes that each hold similar documents, as the leaves of a k-d tree over their metadata.

Every node is cut along the dimension in which its rows spread widest, at their median by bytes. A node with an odd
number of leaves below it is cut at the matching share instead. All nodes of a level are cut in the same jobs. Medians
are exact: they come from running totals over range partitions, so no task and no driver holds a node whole.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tillstar.llm.jobs import stored_result
from tillstar.operators.joins import lookup_join
from tillstar.operators.ranking import with_position, with_running_totals
from tillstar.session import PARQUET_OPTIONS
from tillstar.sources.scratch import materialize, materialize_with_metrics

# A group that is larger than any single row and than this share of a shard may be cut, so that shards stay even.
_HEAVY_HITTER_FRACTION = 0.02


def with_shards(
    rows: DataFrame,
    dimensions: Sequence[Column | str],
    size: Column | str,
    shards: int | None = None,
    target_bytes: int = 1 << 30,
    group: Column | str | None = None,
    id_column: str = "doc_id",
) -> DataFrame:
    """Add each row's `shard`, from 0. Without a number of `shards`, there are enough for `target_bytes` each.

    `size` is a row's bytes. Numbers and times among the `dimensions` are scaled by their range over all rows. Other
    values are placed by their hash, which keeps equal ones together. Rows of one `group` share a shard, unless a cut
    falls into a group that is too heavy to go to one side. A cut misses its mark by at most half a row or group.

    A null size is 0. A null or non-finite coordinate lies below all others. Rows that tie in a dimension are cut by a
    hash, so a value that most rows share still gives even shards. Rows that agree in group and ID, as repeated rows
    do, share a shard, and a null is a group or an ID like any other. Shards may stay empty if rows are very few or
    very large. An existing column `shard` is replaced, and all others pass through.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError(
            "sharding needs a dimension, and a positive number of shards or of target bytes"
        )
    keys = [
        F.xxhash64(id_column if group is None else group).alias("group"),
        F.xxhash64(id_column).alias("member"),
    ]
    named = rows.select(*keys, size, *dimensions).toDF(
        "group", "member", "size", *_axis_column_names(len(dimensions))
    )
    numbers = {
        field.name: _to_coordinate(F.col(field.name), field.dataType)
        for field in named.schema.fields[3:]
    }
    measures = named.withColumns(
        numbers | {"size": F.coalesce(F.col("size").cast("long"), F.lit(0))}
    )

    placed = _assign_leaf_shards(
        measures, _axis_column_names(len(dimensions)), shards, target_bytes
    )
    sharded = rows.select(F.struct("*").alias("row"), *keys).join(
        placed, ["group", "member"]
    )
    return sharded.select(
        F.col("row").withField("shard", F.col("shard")).alias("row")
    ).select("row.*")


def with_shard_row_numbers(sharded: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Add or replace `slot`, which numbers the rows of each `shard` from 0 in the order of their IDs, null first."""
    rows = sharded.select(
        F.struct("*").alias("row"), "shard", F.col(id_column).alias("id")
    )
    rows = materialize(rows.withColumn("serial", F.monotonically_increasing_id()))
    placed = with_position(rows, ["shard"], ["id", "serial"])
    return placed.select(
        F.col("row").withField("slot", F.col("position") - 1).alias("row")
    ).select("row.*")


def write_shards(sharded: DataFrame, path: str, id_column: str = "doc_id") -> None:
    """Write a Parquet folder per `shard`, whose files hold its rows in the order of their IDs."""
    ranged = sharded.repartitionByRange("shard", id_column).sortWithinPartitions(
        "shard", id_column
    )
    ranged.write.options(**PARQUET_OPTIONS).parquet(path, partitionBy="shard")


def _axis_column_names(count: int) -> list[str]:
    return [f"axis_{number}" for number in range(count)]


def _to_coordinate(value: Column, kind: DataType) -> Column:
    if isinstance(kind, DateType | TimestampType | TimestampNTZType):
        return value.cast("timestamp").cast("double")
    if isinstance(kind, NumericType):
        return F.when(F.abs(value.cast("double")) < math.inf, value.cast("double"))
    return F.when(value.isNotNull(), F.xxhash64(value).cast("double"))


@stored_result
def _assign_leaf_shards(
    measures: DataFrame, axes: list[str], shards: int | None, target_bytes: int
) -> DataFrame:
    """The `shard` of each `group` and `member`."""
    ends = {
        f"{end.__name__}_{axis}": end(axis) for axis in axes for end in (F.min, F.max)
    }
    measures, whole = materialize_with_metrics(
        measures, size=F.sum("size"), largest=F.max("size"), **ends
    )
    shards = shards or max(math.ceil((whole["size"] or 0) / target_bytes), 1)
    heavy = max(
        whole["largest"] or 0, _HEAVY_HITTER_FRACTION * (whole["size"] or 0) / shards
    )

    # A group is one point. The members of a heavy one are points of their own in the same place.
    place = F.array(
        *(
            _min_max_scale(F.min(axis), whole[f"min_{axis}"], whole[f"max_{axis}"])
            for axis in axes
        )
    )
    groups = measures.groupBy("group").agg(
        F.sum("size").alias("total"), place.alias("place")
    )
    point = F.struct(
        "group", F.when(F.col("total") > heavy, F.col("member")).alias("member")
    )
    members = materialize(
        lookup_join(measures.drop(*axes), groups, ["group"], "inner").withColumn(
            "point", point
        )
    )
    points = members.groupBy("point", "place").agg(F.sum("size").alias("size"))

    points = materialize(
        points.withColumns({"shard": F.lit(0), "leaves": F.lit(shards)})
    )
    for _ in range((shards - 1).bit_length()):
        points = _split_nodes(points, len(axes))
    placed = members.select("group", "member", "point").distinct()
    return lookup_join(
        placed, points.select("point", "shard"), ["point"], "inner"
    ).drop("point")


def _min_max_scale(value: Column, low: float | None, high: float | None) -> Column:
    """From 0 to 1, and just under 0 for null."""
    return F.coalesce(
        (value - (low or 0)) / (((high or 0) - (low or 0)) or 1), F.lit(-1e-9)
    )


@stored_result
def _split_nodes(points: DataFrame, dimensions: int) -> DataFrame:
    """Move each point down one level. A node is known by its first `shard`, and has that many `leaves`."""
    widths = F.array(
        *(
            F.max(F.col("place")[axis]) - F.min(F.col("place")[axis])
            for axis in range(dimensions)
        )
    )
    widest = points.groupBy("shard").agg(
        F.array_position(widths, F.array_max(widths)).cast("int").alias("axis")
    )
    along = lookup_join(points, materialize(widest), ["shard"], "inner")
    along = along.withColumn("value", F.element_at("place", F.col("axis")))
    summed = with_running_totals(
        along, ["shard"], ["value", "point"], so_far=F.col("size")
    )

    left = F.shiftright("leaves", 1)
    goes_left = F.col("so_far") - F.col("size") / 2 < F.col("so_far_total") * (
        left / F.col("leaves")
    )
    return summed.select(
        "point",
        "size",
        "place",
        F.when(goes_left, F.col("shard"))
        .otherwise(F.col("shard") + left)
        .alias("shard"),
        F.when(goes_left, left).otherwise(F.col("leaves") - left).alias("leaves"),
    )
