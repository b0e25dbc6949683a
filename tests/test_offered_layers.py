"""Test that a candidate layer's rows are counted during key validation, whether or not it is published."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_tuples
from tillstar.plans.totals import try_publish_layer
from tillstar.plans.warehouse import OnViolation, Run, Warehouse
from tillstar.schemas import SILVER
from tillstar.sources.feeds import read_feeds


@pytest.fixture(scope="module")
def sound(spark, awkward_dir, tmp_path_factory):
    layer = Warehouse(spark, str(tmp_path_factory.mktemp("elsewhere"))).silver
    snapshot = layer.rebuild(read_feeds(spark, awkward_dir), Run(OnViolation.REPORT))
    return {name: snapshot[name] for name in SILVER}


@pytest.mark.parametrize(
    "on_violation, outcome",
    [(OnViolation.STOP, "failed"), (OnViolation.QUARANTINE, "published")],
)
def test_publish_summary_does_not_rescan_candidate_tables(
    spark, tmp_path, capsys, sound, on_violation, outcome
):
    summary_df = try_publish_layer(
        Warehouse(spark, str(tmp_path)).silver, sound, Run(on_violation)
    )
    summary_df.explain("formatted")
    assert "elsewhere" not in capsys.readouterr().out
    expected = {
        (f"silver_{name}", df.count(), 0, outcome) for name, df in sound.items()
    }
    assert set(collect_tuples(summary_df.drop("stored_rows"))) == expected


def test_publish_summary_counts_null_keys_duplicates_and_empty_tables(
    spark, tmp_path, sound
):
    candidate_tables = sound | {
        "customers": sound["customers"].withColumn(
            "customer_id", F.lit(None).cast("string")
        ),
        "stores": SILVER["stores"].empty(spark),
        "products": sound["products"].where("title = 'no such title'"),
        "orders": sound["orders"].union(sound["orders"].where("row_id % 2 = 0")),
    }
    key_counts = {
        name: Counter(collect_tuples(df.select(*SILVER[name].key)))
        for name, df in candidate_tables.items()
    }
    summary_df = try_publish_layer(
        Warehouse(spark, str(tmp_path)).silver,
        candidate_tables,
        Run(OnViolation.REPORT),
    )
    assert set(collect_tuples(summary_df)) == {
        (
            f"silver_{name}",
            counts.total(),
            sum(count > 1 for count in counts.values()),
            "failed",
            0,
        )
        for name, counts in key_counts.items()
    }
