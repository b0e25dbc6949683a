"""Test that incremental merges match a full rebuild regardless of how the input is batched."""

from tests.comparing import SQL_STATEMENTS, assert_matches_sql
from tillstar.plans.incremental import FACT_SALES, ORDERS, IncrementalSales
from tillstar.plans.merging import merge, define_merge_table
from tillstar.sources.store import Store


def assert_equals_full_rebuild(sales: IncrementalSales, data_dir: str) -> None:
    assert_matches_sql(
        sales.read(ORDERS).drop("merge_action"),
        SQL_STATEMENTS["silver_orders"],
        data_dir,
    )
    assert_matches_sql(
        sales.read(FACT_SALES).drop("merge_action"),
        SQL_STATEMENTS["gold_fact_sales"],
        data_dir,
    )
    for name, df in sales.star().items():
        assert_matches_sql(df, SQL_STATEMENTS[f"gold_{name}"], data_dir)


def get_shuffle_write_bytes(spark) -> int:
    """Return the cumulative shuffle bytes written by the session's tasks."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_shuffle_bytes_per_batch_do_not_grow_with_table_size(spark, tmp_path):
    table = define_merge_table("notes", {"note_id": "string", "note": "string"})
    store = Store(spark, str(tmp_path), [table])
    shuffle_bytes = []
    for batch_id in range(20):
        # 1,000 new rows, plus the previous batch's last key with a lower row_id.
        ids_df = spark.range(batch_id * 1_000 - 1, batch_id * 1_000 + 1_000)
        select_exprs = [
            "sha1(string(id)) AS note_id",
            f"md5(id || {batch_id}) AS note",
            f"-{batch_id}L AS row_id",
        ]
        batch_df = ids_df.selectExpr(*select_exprs)
        bytes_before = get_shuffle_write_bytes(spark)
        draft = store.draft()
        merge(draft, table, batch_df)
        draft.publish()
        shuffle_bytes.append(get_shuffle_write_bytes(spark) - bytes_before)
    assert store.current().rows_written("notes") == 20_001
    assert store.current()["notes"].where("merge_action = 'updated'").count() == 19
    assert 0 < max(shuffle_bytes[-3:]) < 1.2 * min(shuffle_bytes[1:4])
