"""End-to-end refresh tests on a small synthetic dataset with hand-calculated expected results."""

import logging
from collections import Counter
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_tuples
from tests.made_up_feeds import (
    VIOLATION_CASES,
    SAMPLE_EXPORT,
    build_franchise_exports,
    write_exports,
)
from tillstar.analytics import reports
from tillstar.plans import gold, silver
from tillstar.plans.purge import purge_inactive_customers
from tillstar.plans.refresh import franchise_audit, refresh_chain, refresh_franchises
from tillstar.plans.totals import warehouse_totals
from tillstar.plans.warehouse import ConstraintViolation, OnViolation, Run, Warehouse
from tillstar.queries import layers
from tillstar.schemas import LAYERS
from tillstar.sources.csv_exports import read_exports
from tillstar.sources.deliveries import FOLDER_SCOPE
from tillstar.tables import union_by_name

RUN_TIME = datetime(2025, 5, 1, 12, tzinfo=UTC)


def build_export_with_lines(**extra_lines: str) -> dict[str, str]:
    return {
        name: text + extra_lines.get(name.removesuffix(".csv"), "")
        for name, text in SAMPLE_EXPORT.items()
    }


def get_layer_versions(warehouse: Warehouse) -> list[int]:
    return [layer.store.current().version for layer in warehouse.layers]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> Warehouse:
    base_dir = tmp_path_factory.mktemp("shop")
    return refresh_chain(
        spark,
        write_exports(base_dir / "in", SAMPLE_EXPORT),
        str(base_dir / "out"),
        Run(time=RUN_TIME),
    )


def test_refresh_writes_all_tables_with_row_counts_and_timestamps(shop):
    totals = (
        warehouse_totals(shop)
        .withColumn("stamped_at", F.unix_seconds("stamped_at"))
        .collect()
    )
    written_counts = [
        layer.read().rows_written(name)
        for layer in shop.layers
        for name in layer.tables
    ]
    assert (
        [row.row_count for row in totals]
        == written_counts
        == [5, 2, 4, 4, 9, 3, 2, 4, 4, 8, 79, 3, 4, 2, 8]
    )
    assert {row.stamped_at for row in totals} == {RUN_TIME.timestamp()}
    assert (totals[-1].revenue, totals[-1].cost, totals[-1].margin) == (
        Decimal("2465.36"),
        2070,
        385,
    )


def test_reports_return_expected_rows_in_display_order(shop):
    gold_tables = shop.gold.read()
    assert collect_tuples(reports.top_products_by_region(gold_tables)) == [
        ("East", "Office Chair", 2300.0),
        ("East", "Desk Lamp", 155.0),
        ("North-West", "Gift Card", None),
        ("North-West", "USB Cable", 5.36),
    ]
    assert collect_tuples(reports.customer_segments(gold_tables)) == [
        ("Anna Weber", 1280.36, "High Value"),
        ("Ben Ito", 85.0, "Low Value"),
    ]
    assert collect_tuples(reports.product_pairs(gold_tables)) == [
        ("Office Chair", "Desk Lamp", 2),
        ("USB Cable", "Gift Card", 1),
    ]
    assert collect_tuples(reports.retention_rate(gold_tables)) == [(3, 1, "33.3%")]


@pytest.mark.parametrize(
    "changed, rate",
    [
        (
            {"orders.csv": SAMPLE_EXPORT["orders.csv"].replace("29/02/2024", "soon")},
            "50.0%",
        ),
        ({"order_items.csv": ""}, "0.0%"),
        ({"customers.csv": ""}, "100.0%"),
    ],
    ids=["undated order", "no lines", "no customers"],
)
def test_retention_with_incomplete_data(spark, tmp_path, changed, rate):
    gold_tables = gold.plan(
        silver.plan(
            read_exports(spark, write_exports(tmp_path / "in", SAMPLE_EXPORT | changed))
        )
    )
    assert reports.retention_rate(gold_tables).first().retention_rate == rate


def test_retention_rounds_half_to_even(spark):
    fact_df = spark.range(17).selectExpr(
        "string(id % 16) AS customer_id", "IF(id = 16, 20240701, 20240101) AS date_key"
    )
    assert collect_tuples(reports.retention_rate({"fact_sales": fact_df})) == [
        (16, 1, "6.2%")
    ]


def test_violation_is_reported_and_leaves_failed_and_downstream_layers_unchanged(
    spark, tmp_path
):
    output_dir = str(tmp_path / "out")
    warehouse = refresh_chain(
        spark, write_exports(tmp_path / "sound", SAMPLE_EXPORT), output_dir
    )
    with pytest.raises(ConstraintViolation, match="silver") as exc_info:
        refresh_chain(
            spark,
            write_exports(
                tmp_path / "broken",
                build_export_with_lines(customers="9,Weber Anna,,,"),
            ),
            output_dir,
        )
    assert exc_info.value.counts == {("orders", "customer_id", "ambiguous"): 2}
    assert get_layer_versions(warehouse) == [2, 1, 1]
    assert warehouse.silver.read()["customers"].count() == 3
    assert warehouse.silver.rejections.published()["violations"].count() == 2


def test_title_too_long_after_case_conversion_fails_gold_but_is_not_quarantined(
    spark, tmp_path
):
    input_dir = write_exports(tmp_path / "in", build_franchise_exports()["grown title"])
    with pytest.raises(ConstraintViolation, match="gold"):
        refresh_chain(spark, input_dir, str(tmp_path / "out"))
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    assert (
        warehouse.rebuild("gold", Run(OnViolation.QUARANTINE))["dim_store"].count() == 3
    )
    assert collect_tuples(warehouse.gold.violations().drop("row_key")) == [
        ("dim_store", "title", "too_long")
    ]


@pytest.mark.parametrize("on_violation", [OnViolation.STOP, OnViolation.REPORT])
def test_duplicate_keys_are_reported_and_never_published(
    spark, tmp_path, shop, on_violation
):
    gold_layer = Warehouse(spark, str(tmp_path)).gold
    silver_tables = shop.silver.read()
    gold_layer.publish(shop.gold.read(), Run(on_violation))
    orders_df = silver_tables["orders"].union(
        silver_tables["orders"].where("customer_name = 'Ben Ito'")
    )
    with pytest.raises(ConstraintViolation) as exc_info:
        gold_layer.rebuild({**silver_tables, "orders": orders_df}, Run(on_violation))
    assert exc_info.value.counts == {("fact_sales", "item_id", "repeated"): 2}
    assert (
        collect_tuples(
            gold_layer.rejections.published()["repeated_keys"].drop("row_key")
        )
        == [("fact_sales", 2)] * 2
    )
    assert (gold_layer.read().version, gold_layer.read()["fact_sales"].count()) == (
        1,
        8,
    )


def test_purge_cascades_to_orders_and_lines_and_is_idempotent(spark, tmp_path, shop):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.gold.rebuild(warehouse.silver.publish(shop.silver.read(), Run()), Run())
    # Anna ordered on the cutoff date. Ben's only order (two lines) predates it, and Cara has no orders.
    assert purge_inactive_customers(warehouse, date(2024, 4, 2)) == {
        "silver_customers": 2,
        "silver_orders": 1,
        "silver_order_items": 2,
        "gold_dim_customer": 2,
        "gold_fact_sales": 2,
    }
    assert collect_tuples(
        warehouse.gold.read()["fact_sales"].agg(F.sum("revenue"))
    ) == [(Decimal("2380.36"),)]
    assert not any(purge_inactive_customers(warehouse, date(2024, 4, 2)).values())
    assert get_layer_versions(warehouse) == [0, 2, 2]


@pytest.mark.parametrize("large_parent_rows", [0, 50_000])
def test_fact_foreign_key_is_validated_against_small_and_large_customer_tables(
    spark, tmp_path, shop, monkeypatch, large_parent_rows
):
    monkeypatch.setattr("tillstar.plans.warehouse.LARGE_PARENT_ROWS", large_parent_rows)
    gold_layer = Warehouse(spark, str(tmp_path)).gold
    silver_tables = shop.silver.read()
    gold_layer.rebuild(silver_tables, Run())
    with pytest.raises(ConstraintViolation) as exc_info:
        gold_layer.rebuild(
            {
                **silver_tables,
                "customers": silver_tables["customers"].where("name != 'Ben Ito'"),
            },
            Run(),
        )
    assert exc_info.value.counts == {("fact_sales", "customer_id", "no_parent"): 2}


def test_quarantine_cascades_and_records_violation_reasons(spark, tmp_path):
    exports = build_export_with_lines(
        stores=f"S3,{'x' * 101},,",
        orders="O5,Ben Ito,S3,2030-01-01,open",
        products="P5,lamp DESK,,1e9",
        order_items="I9,O5,Desk Lamp,1e10,1\nI10,,Desk Lamp,1,1",
    )
    run = Run(OnViolation.QUARANTINE)
    warehouse = refresh_chain(
        spark, write_exports(tmp_path / "in", exports), str(tmp_path / "out"), run
    )
    assert [
        sorted(collect_tuples(layer.violations().drop("row_key")))
        for layer in warehouse.layers
    ] == [
        [("stores", "title", "too_long")],
        [
            ("order_items", "order_id", "no_parent"),
            ("order_items", "quantity", "overflow"),
            ("orders", "store_id", "no_parent"),
            ("products", "cost", "overflow"),
        ],
        [("fact_sales", "order_id", "null")],
    ]
    gold_tables = warehouse.gold.read()
    assert gold_tables["dim_date"].count() == 79
    assert collect_tuples(
        gold_tables["fact_sales"].selectExpr("count(*)", "count(product_id)")
    ) == [(8, 7)]


def test_run_resumes_from_failed_gold_layer(spark, tmp_path, monkeypatch):
    output_dir, run = str(tmp_path / "out"), Run()
    warehouse = refresh_chain(
        spark, write_exports(tmp_path / "old", SAMPLE_EXPORT), output_dir
    )
    new_input_dir = write_exports(
        tmp_path / "new",
        build_export_with_lines(stores="S3,,,", order_items="I9,O1,Desk Lamp,1,1"),
    )

    def get_row_counts() -> list[int]:
        return [
            warehouse.gold.read()[name].count() for name in ("dim_store", "fact_sales")
        ]

    with_measures = gold.with_measures
    error_expr = F.raise_error("lost the cluster")
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="lost the cluster"
    ):
        patch.setattr(
            gold,
            "with_measures",
            lambda df: with_measures(df).withColumn("margin", error_expr),
        )
        refresh_chain(spark, new_input_dir, output_dir, run)
    assert (get_layer_versions(warehouse), get_row_counts()) == ([2, 2, 1], [2, 8])

    refresh_chain(spark, new_input_dir, output_dir, run)
    assert (get_layer_versions(warehouse), get_row_counts()) == ([2, 2, 2], [3, 9])


def test_resumed_run_rebuilds_layers_with_changed_input(spark, tmp_path, shop):
    warehouse = Warehouse(spark, str(tmp_path))
    run = Run()
    bronze_tables = shop.bronze.read()
    for _ in range(2):
        warehouse.refresh(bronze_tables, run)
    assert get_layer_versions(warehouse) == [1, 1, 1]

    warehouse.bronze.rebuild(
        {
            **bronze_tables,
            "order_items": bronze_tables["order_items"].where("item != 'I8'"),
        },
        run,
    )
    warehouse.refresh(bronze_tables, run)
    assert (
        get_layer_versions(warehouse),
        warehouse.gold.read()["fact_sales"].count(),
    ) == ([2, 2, 2], 7)


def test_each_franchise_stops_at_its_first_failed_layer(spark, tmp_path, caplog):
    for folder, exports in build_franchise_exports().items():
        write_exports(tmp_path / "in" / folder, exports)
    output_dir = str(tmp_path / "out")
    with caplog.at_level(logging.WARNING, "tillstar"):
        outcomes = refresh_franchises(
            spark, str(tmp_path / "in"), output_dir, layout="tree"
        ).collect()

    assert len(outcomes) == 15 * len(build_franchise_exports())
    failed_layers = {
        row.folder: row.layer for row in outcomes if row.outcome == "failed"
    }
    assert failed_layers == {
        folder: case.layer for folder, case in VIOLATION_CASES.items()
    }

    warehouse = Warehouse(spark, output_dir, FOLDER_SCOPE)
    violations = {
        row
        for layer in warehouse.layers
        for row in collect_tuples(layer.violations().drop("row_key"))
    }
    assert violations == {
        (folder, *case.finding.split()) for folder, case in VIOLATION_CASES.items()
    }
    fact_counts = dict(
        collect_tuples(warehouse.gold.read()["fact_sales"].groupBy("folder").count())
    )
    assert fact_counts == {"sound": 8, "unused namesake": 8, "no customers": 8}

    assert "no customers/customers.csv is absent" in caplog.text
    assert ("strays + 100%", "orders.csv") in collect_tuples(
        franchise_audit(spark, output_dir).published()["absent_files"]
    )


def test_failed_franchises_keep_last_valid_tables_and_publish_once_fixed(
    spark, tmp_path
):
    output_dir = tmp_path / "out"
    valid = SAMPLE_EXPORT
    invalid = build_franchise_exports()["namesake"]
    row_counts = [5, 2, 4, 4, 9, 3, 2, 4, 4, 8, 79, 3, 4, 2, 8]
    tables = [(layer, name) for layer in LAYERS for name in LAYERS[layer]]
    published = [("published", count, None) for count in row_counts[:-1]] + [
        ("published", 8, Decimal("2465.36"))
    ]
    failed = [
        ("published", 6, None),
        *published[1:5],
        *[("failed", None, None)] * 5,
        *[("skipped", None, None)] * 5,
    ]

    for run_number, (north, south) in enumerate(
        [(invalid, valid), (valid, invalid), (invalid, invalid)], 1
    ):
        for folder, exports in (("north", north), ("south", south)):
            write_exports(tmp_path / str(run_number) / folder, exports)
        outcomes = collect_tuples(
            refresh_franchises(
                spark, str(tmp_path / str(run_number)), str(output_dir), layout="tree"
            )
        )
        snapshots = {
            layer.name: layer.read()
            for layer in Warehouse.open(spark, str(output_dir)).layers
        }
        folder_dfs = [snapshots[layer][name].select("folder") for layer, name in tables]
        combined_df = union_by_name(
            df.withColumn("place", F.lit(index)) for index, df in enumerate(folder_dfs)
        )
        actual_counts = Counter(collect_tuples(combined_df))

        for folder, exports in (("north", north), ("south", south)):
            franchise_outcomes = {
                row[1:3]: row[3:] for row in outcomes if row[0] == folder
            }
            assert franchise_outcomes == dict(
                zip(tables, published if exports is valid else failed, strict=True)
            )
            expected_counts = (
                [0] * 10 if (run_number, folder) == (1, "north") else row_counts[5:]
            )
            assert [
                actual_counts[folder, index] for index in range(5, 15)
            ] == expected_counts
        assert {
            len(list((output_dir / layer / name).iterdir())) for layer, name in tables
        } == {run_number}


@pytest.mark.parametrize("refresh", [refresh_chain, refresh_franchises])
def test_missing_input_path_raises(spark, tmp_path, refresh):
    with pytest.raises(FileNotFoundError):
        refresh(spark, str(tmp_path / "nowhere"), str(tmp_path / "out"))
