"""Test that approximate queries match the exact results within their documented error bounds."""

import pytest

from tests.comparing import get_expected_rows, run_sql, collect_tuples
from tillstar.functions.text import NULL_MARKERS
from tillstar.queries import quality
from tillstar.sources.feeds import FEEDS


@pytest.fixture(scope="module", params=["generated_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def facts(data_dir):
    return get_expected_rows("gold_fact_sales", data_dir)


def approx_count(distinct_values: set):
    return pytest.approx(len(distinct_values), rel=0.05, abs=2)


def test_column_profile(spark, data_dir):
    expected = []
    for feed in FEEDS.values():
        for column in feed.columns:
            values = run_sql(f"SELECT {column} FROM {feed.name}", data_dir)[
                column
            ].to_pylist()
            non_null_values = [
                value for value in values if value and value not in NULL_MARKERS
            ]
            padded_count = sum(value != value.strip() for value in non_null_values)
            max_length = max(map(len, non_null_values), default=None)
            missing_count = len(values) - len(non_null_values)
            expected.append(
                (
                    feed.name,
                    column,
                    len(values),
                    missing_count,
                    padded_count,
                    max_length,
                    approx_count(set(non_null_values)),
                )
            )
    assert sorted(
        collect_tuples(quality.raw_column_profile(spark, data_dir))
    ) == sorted(expected)
