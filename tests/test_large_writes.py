"""Test that writes to large tables avoid unnecessary shuffling and sorting."""

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.comparing import collect_tuples
from tests.exchanges import capture_exchanges
from tillstar.operators.joins import MAX_BROADCAST_ROWS
from tillstar.plans.warehouse import OnViolation, Run, Warehouse
from tillstar.session import unsorted_writes
from tillstar.sources.feeds import read_feeds
from tillstar.sources.store import Store
from tillstar.tables import Table

MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
LINES_TABLE = Table("lines", {"line": "bigint", "order_id": "string"}, key=("line",))


def test_delete_with_large_key_set_shuffles_only_prefiltered_rows(
    spark, configured, tmp_path
):
    draft = Store(spark, str(tmp_path), [LINES_TABLE]).draft()
    num_keys = MAX_BROADCAST_ROWS + 1
    draft.replace(
        "lines",
        spark.range(1_000).selectExpr(
            "id AS line", "string(nullif(id div 4, 0)) AS order_id"
        ),
    )
    keys_df = spark.range(200, 200 + num_keys).selectExpr("string(id) AS order_id")

    def run_delete():
        assert draft.delete("lines", keys_df, num_keys) == 200
        return draft["lines"]

    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        line_plans = [
            exchange.plan
            for exchange in capture_exchanges(run_delete)
            if {"line", "_file"} & exchange.columns.keys()
        ]
    assert line_plans and all("_bits" in plan for plan in line_plans)
    assert sorted(collect_tuples(draft["lines"])) == [
        (line, str(line // 4) if line >= 4 else None) for line in range(800)
    ]


def capture_conf_on_write(monkeypatch, conf_key: str) -> list[str | None]:
    """Patch the Parquet writer and return a list that records the value of `conf_key` on each subsequent write."""
    conf_values = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, *args, **kwargs) -> None:
        conf_values.append(writer._df.sparkSession.conf.get(conf_key, None))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return conf_values


def test_default_session_writes_valid_and_flagged_rows_without_sorting(
    spark, monkeypatch, tmp_path
):
    session = spark.newSession()
    session.conf.unset(MAX_FILE_WRITERS_CONF)
    writer_limits = capture_conf_on_write(monkeypatch, MAX_FILE_WRITERS_CONF)
    df = session.range(100).selectExpr("id AS line", "'1' AS order_id")
    parts = (
        Store(session, str(tmp_path), [LINES_TABLE])
        .draft()
        .write_split("lines", df, F.col("line") % 10 > 0)
    )
    assert [part.rows for part in parts] == [90, 10]
    assert (
        writer_limits == ["8"] and session.conf.get(MAX_FILE_WRITERS_CONF, None) is None
    )


def test_conf_is_restored_only_after_last_overlapping_write(spark):
    session = spark.newSession()
    session.conf.unset(MAX_FILE_WRITERS_CONF)
    second_context = unsorted_writes(session)
    with unsorted_writes(session):
        second_context.__enter__()
    assert session.conf.get(MAX_FILE_WRITERS_CONF) == "8"
    second_context.__exit__(None, None, None)
    assert session.conf.get(MAX_FILE_WRITERS_CONF, None) is None


def test_user_configured_max_file_writers_is_not_overridden(spark, configured):
    with configured({MAX_FILE_WRITERS_CONF: "0"}), unsorted_writes(spark):
        assert spark.conf.get(MAX_FILE_WRITERS_CONF) == "0"


def test_layer_shuffle_partitions_scale_with_stored_row_count(
    spark, configured, monkeypatch, awkward_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    run = Run(OnViolation.REPORT)
    silver = warehouse.silver.rebuild(read_feeds(spark, awkward_dir), run)
    monkeypatch.setattr("tillstar.session.ROWS_PER_PARTITION", 1)
    partition_counts = capture_conf_on_write(monkeypatch, INITIAL_PARTITIONS_CONF)
    with configured({"spark.sql.shuffle.partitions": "2"}):
        gold = warehouse.gold.rebuild(silver, run, only=["fact_sales"])
    assert set(partition_counts) == {str(max(map(silver.rows_written, silver)))}
    assert gold["fact_sales"].count() == silver.rows_written("order_items")
    assert spark.conf.get(INITIAL_PARTITIONS_CONF, None) is None
