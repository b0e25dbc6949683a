"""End-to-end CLI tests, from a small synthetic CSV export to reports."""

from pathlib import Path

import pytest
from tests.made_up_feeds import SAMPLE_EXPORT, build_franchise_exports, write_exports
from tillstar import cli
from tillstar.queries.catalogue import QUERIES


@pytest.fixture
def tillstar(spark, capsys):
    """Return a helper that runs a CLI command, asserts its exit status and returns its stdout."""

    def run(*args, status: int = 0) -> str:
        assert cli.main([str(arg) for arg in args]) == status
        return capsys.readouterr().out

    return run


def test_failed_refresh_can_be_inspected_and_rebuilt_with_quarantine(
    tillstar, tmp_path
):
    exports = SAMPLE_EXPORT | {
        "orders.csv": SAMPLE_EXPORT["orders.csv"] + "O5,Ben Ito,S9,,"
    }
    # Both directory names contain glob characters, which must be treated literally.
    warehouse = tmp_path / "out [2024]"
    assert "no_parent" in tillstar(
        "refresh", write_exports(tmp_path / "in {new}", exports), warehouse, status=1
    )
    assert "no_parent" in tillstar("violations", warehouse, "silver", "--rejected")
    tillstar("report", warehouse, status=1)

    tillstar("rebuild", warehouse, "silver", "--on-violation", "quarantine")
    tillstar("rebuild", warehouse, "gold", "--run-id", "first-star")
    assert "no_parent" in tillstar("violations", warehouse, "silver")
    assert "33.3%" in tillstar("report", warehouse, "--only", "retention_rate")
    assert "2465.36" in tillstar(
        "sql", warehouse, "SELECT sum(revenue) FROM gold_fact_sales"
    )
    tillstar("sql", warehouse, "SELECT profit FROM gold_fact_sales", status=1)

    tillstar("rebuild", warehouse, "gold")
    assert "first-star" in tillstar("history", warehouse)
    assert "33.3%" in tillstar(
        "report", warehouse, "--only", "retention_rate", "--version", 1
    )
    tillstar("report", warehouse, "--version", 3, status=1)
    unused_layers = [
        Path(folder).parts[-3]
        for folder in tillstar("unused", warehouse, "--keep", 1).splitlines()
    ]
    assert unused_layers == ["silver"] * 5 + ["gold"] * 5
    assert "gold_dim_customer: 1 rows deleted" in tillstar(
        "purge", warehouse, "2024-01-01"
    )


def test_report_filters_by_franchise(tillstar, tmp_path):
    tillstar("refresh-franchises", tmp_path, tmp_path / "out", status=1)
    for folder in ("sound", "no customers"):
        write_exports(tmp_path / "in" / folder, build_franchise_exports()[folder])
    warehouse = tmp_path / "out"
    assert "published" in tillstar("refresh-franchises", tmp_path / "in", warehouse)
    assert "33.3%" in tillstar("report", warehouse, "--franchise", "sound")
    assert "100.0%" in tillstar(
        "report", warehouse, "--franchise", "no customers", "--only", "retention_rate"
    )
    tillstar("report", warehouse, status=1)


def test_merge_inserts_batch_and_fails_on_missing_input(
    tillstar, tmp_path, awkward_dir
):
    assert "inserted" in tillstar("merge", awkward_dir, tmp_path / "store")
    tillstar("merge", tmp_path / "nowhere", tmp_path / "store", status=1)
