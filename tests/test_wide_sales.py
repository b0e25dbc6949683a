"""Test that denormalization looks up stores and customers once per order and matches a direct fact table join."""

from collections import Counter
from functools import partial

import pytest

from tests.comparing import collect_tuples
from tests.exchanges import capture_exchanges
from tillstar.analytics.star import denormalized_sales
from tillstar.plans import gold
from tillstar.plans.warehouse import OnViolation, Run, Warehouse
from tillstar.queries.star import star_join
from tillstar.schemas import GOLD, SILVER
from tillstar.sources.feeds import read_feeds


@pytest.fixture(scope="module")
def silver(spark, awkward_dir, tmp_path_factory):
    layer = Warehouse(spark, str(tmp_path_factory.mktemp("wide"))).silver
    return layer.rebuild(read_feeds(spark, awkward_dir), Run(OnViolation.REPORT))


def test_order_lines_are_not_shuffled_by_customer_or_store(
    spark, configured, single_sale_dir
):
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        exchanges = capture_exchanges(partial(star_join, spark, single_sale_dir))
    shuffle_prefixes = (
        "Exchange hashpartitioning(customer_id",
        "Exchange hashpartitioning(store_id",
    )
    shuffled_columns = [
        exchange.columns
        for exchange in exchanges
        if exchange.plan.startswith(shuffle_prefixes)
    ]
    assert shuffled_columns and not any(
        "item_id" in columns for columns in shuffled_columns
    )
    assert not any(exchange.is_broadcast for exchange in exchanges)


def test_matches_fact_join_for_null_unmatched_and_duplicate_keys(silver):
    gold_plan = gold.plan(
        {
            name: silver[name].union(silver[name].where("row_id % 3 = 0"))
            for name in SILVER
        }
    )
    expected = Counter(
        collect_tuples(denormalized_sales({name: gold_plan[name] for name in GOLD}))
    )
    assert max(expected.values()) > 1
    assert Counter(collect_tuples(denormalized_sales(gold_plan))) == expected
