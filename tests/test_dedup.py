"""Test that both keep-first deduplication strategies return the same rows and avoid shuffle skew on hot keys."""

import re

import pytest

from tests.comparing import create_df, collect_tuples
from tillstar.operators.dedup import keep_first, keep_first_by_rank


@pytest.mark.parametrize("keep", [keep_first, keep_first_by_rank])
def test_nulls_in_first_row_are_not_filled_from_duplicates(spark, keep):
    rows = [("a", 5, "late"), ("a", 2, None), (None, 3, "x"), ("a", 9, "later")]
    df = create_df(spark, rows, "key string, row_id long, value string")
    assert set(collect_tuples(keep(df.repartition(3), ["key"]))) == {
        ("a", 2, None),
        (None, 3, "x"),
    }


@pytest.mark.parametrize(
    "keep, shedding",
    [(keep_first, "partial_min_by"), (keep_first_by_rank, "1, Partial")],
)
def test_deduplicates_map_side_before_shuffle(spark, capsys, keep, shedding):
    df = spark.range(0, 9_000, 1, 4).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id AS row_id", "string(id) AS value"
    )
    deduped_df = keep(df, ["key"]).where("value != '1'")
    deduped_df.explain()
    assert re.search(
        rf"Exchange hashpartitioning\(key.*\n.*{shedding}", capsys.readouterr().out
    )
    assert deduped_df.count() == 6_000
