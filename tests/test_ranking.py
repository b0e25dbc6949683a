"""Test the partitioned ranking operators against plain Python on data skewed by group and value."""

import math
import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.comparing import create_df, collect_tuples
from tillstar.operators import ranking

GROUPS = ["hot", None, "", "solo"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    values = [7] * 40 + [None] * 3 + list(range(-20, 40))
    skewed_rows = [
        (rng.choices(GROUPS[:3], [8, 1, 1])[0], row_id, rng.choice(values))
        for row_id in range(2_000)
    ]
    return [*skewed_rows, ("solo", -1, 1)]


@pytest.fixture(params=["1", "23"], ids=["one slice", "many slices"])
def table(request, spark, rows, configured):
    conf = {
        "spark.sql.shuffle.partitions": request.param,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(conf):
        yield create_df(spark, rows, "label string, id int, value int")


def test_running_totals(table, rows):
    expected = set()
    for group in GROUPS:
        ids = sorted(
            (row_id for label, row_id, _ in rows if label == group), reverse=True
        )
        for position, (row_id, running_total) in enumerate(
            zip(ids, accumulate(ids)), 1
        ):
            expected.add((row_id, position, len(ids), running_total, sum(ids)))
    result_df = ranking.with_running_totals(
        table, ["label"], [F.desc("id")], place=F.lit(1), held=F.col("id")
    )
    assert sorted(
        collect_tuples(
            result_df.select("id", "place", "place_total", "held", "held_total")
        )
    ) == sorted(expected)


def test_positions_lag_lead_and_top_rows(table, rows):
    expected = set()
    for group in GROUPS:
        ids = sorted(
            (row_id for label, row_id, _ in rows if label == group), reverse=True
        )
        expected |= set(
            zip(
                ids,
                range(1, len(ids) + 1),
                [len(ids)] * len(ids),
                [None, *ids],
                [*ids[1:], None],
            )
        )

    result_df = ranking.with_position(table, ["label"], [F.desc("id")])
    result_df = ranking.with_offset_values(
        ranking.with_offset_values(result_df, ["label"], -1, above="id"),
        ["label"],
        1,
        below="id",
    )
    assert sorted(
        collect_tuples(
            result_df.select("id", "position", "position_total", "above", "below")
        )
    ) == sorted(expected)

    top_df = ranking.top_rows(table, ["label"], [F.desc("id")], 2).select(
        "id", "position"
    )
    assert sorted(collect_tuples(top_df)) == sorted(
        row[:2] for row in expected if row[1] <= 2
    )


def descending_null_first(value: int | None) -> float:
    return -math.inf if value is None else -value


def test_dense_rank_orders_nulls_first_without_gaps(table, rows):
    distinct_values = {
        group: sorted(
            {value for label, _, value in rows if label == group},
            key=descending_null_first,
        )
        for group in GROUPS
    }
    expected = sorted(
        (row_id, distinct_values[label].index(value) + 1)
        for label, row_id, value in rows
    )
    assert (
        sorted(
            collect_tuples(
                ranking.with_dense_rank(table, ["label"], "value", "rank").select(
                    "id", "rank"
                )
            )
        )
        == expected
    )
    top_df = ranking.top_ranks(table, ["label"], "value", "rank", 3).select(
        "id", "rank"
    )
    assert sorted(collect_tuples(top_df)) == [
        (row_id, rank) for row_id, rank in expected if rank <= 3
    ]


def test_exact_percentiles(table, rows):
    histogram_df = table.where("value IS NOT NULL").groupBy("label", "value").count()
    expected = set()
    for group in GROUPS:
        values = sorted(
            value for label, _, value in rows if label == group and value is not None
        )
        percentiles = [
            values[math.ceil(len(values) * percent / 100) - 1]
            for percent in (1, 50, 95, 100)
        ]
        expected.add((group, len(values), *percentiles))
    result_df = ranking.exact_percentiles(
        histogram_df, ["label"], "value", {"a": 1, "b": 50, "c": 95, "d": 100}
    )
    assert set(collect_tuples(result_df)) == expected


@pytest.mark.parametrize("tiers", [1, 3, 4])
def test_tier_matches_ntile_across_group_sizes(spark, tiers):
    positions_df = spark.range(1, 30).selectExpr(
        "id AS size", "explode(sequence(1, id)) AS position"
    )
    comparison_df = positions_df.select(
        ranking.tier(F.col("position"), F.col("size"), tiers),
        F.expr(f"ntile({tiers}) OVER (PARTITION BY size ORDER BY position)"),
    )
    assert all(actual == expected for actual, expected in collect_tuples(comparison_df))
