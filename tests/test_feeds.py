"""Tests for reading the raw Parquet feeds."""

import logging

import pytest

from tillstar.sources.feeds import FEEDS, REPARTITION_FEEDS_KEY, read_feed, read_feeds


def write_orders(spark, data_dir, rows: int, files: int) -> str:
    orders_df = spark.range(0, rows, 1, files).selectExpr(
        "id AS row_id", "string(id) AS order_no"
    )
    orders_df.write.parquet(str(data_dir / "raw_orders.parquet"))
    return str(data_dir)


def test_missing_feed_is_empty_and_logs_warning(spark, tmp_path, caplog):
    feeds = read_feeds(spark, write_orders(spark, tmp_path, rows=3, files=1))
    with caplog.at_level(logging.WARNING, "tillstar"):
        assert [df.count() for df in feeds.values()] == [0, 0, 0, 3, 0]
    assert feeds["stores"].columns == list(FEEDS["stores"].stored_columns)
    assert "raw_stores.parquet is absent" in caplog.text


def test_raises_when_directory_has_no_feeds(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_feeds(spark, str(tmp_path))


@pytest.mark.parametrize(
    "listed, spread", [("", False), ("order_items", False), ("stores,orders", True)]
)
def test_feed_is_repartitioned_only_when_configured(
    spark, tmp_path, capsys, configured, listed, spread
):
    with configured({REPARTITION_FEEDS_KEY: listed}):
        read_feed(
            spark, write_orders(spark, tmp_path, rows=200_000, files=1), "orders"
        ).explain()
    assert ("Exchange" in capsys.readouterr().out) == spread
