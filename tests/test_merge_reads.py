"""Test that merges avoid redundant scans of the source batch and target tables."""

import pytest

from tests.comparing import create_df, collect_tuples
from tillstar.plans.merging import merge, define_merge_table
from tillstar.sources.store import Store

NOTES_TABLE = define_merge_table("notes", {"note_id": "string", "note": "string"})
UPDATES_SCHEMA = "note_id string, note string, row_id bigint"


def count_rows_read(spark, job_group: str) -> int:
    """Return the total number of input records read by a job group's tasks."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def test_update_does_not_rescan_target_to_find_affected_files(spark, tmp_path):
    draft = Store(spark, str(tmp_path / "a b%"), [NOTES_TABLE]).draft()
    num_target_rows = 4_000
    merge(
        draft,
        NOTES_TABLE,
        spark.range(0, num_target_rows, 1, 2).selectExpr(
            "string(id) AS note_id", "'old' AS note", "id row_id"
        ),
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "update")
    try:
        merge(draft, NOTES_TABLE, create_df(spark, [("7", "new", -1)], UPDATES_SCHEMA))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # Allow three scans: one to match keys, one to fetch matching rows, and one to count or rewrite each file.
    assert num_target_rows < count_rows_read(spark, "update") < 3.1 * num_target_rows
    assert draft.rows_written("notes") == num_target_rows
    assert dict(collect_tuples(draft["notes"].groupBy("note").count())) == {
        "old": num_target_rows - 1,
        "new": 1,
    }


@pytest.mark.parametrize("most_broadcast", [0, 2, 100])
def test_merge_handles_null_and_duplicate_keys_in_later_batch(
    spark, tmp_path, monkeypatch, most_broadcast
):
    for module in ("operators.joins", "sources.store"):
        monkeypatch.setattr(f"tillstar.{module}.MAX_BROADCAST_ROWS", most_broadcast)
    draft = Store(spark, str(tmp_path), [NOTES_TABLE]).draft()
    merge(
        draft,
        NOTES_TABLE,
        create_df(
            spark, [(None, "old", 5), ("a", "old", 6), ("b", "old", 7)], UPDATES_SCHEMA
        ),
    )
    updates = [
        (None, "new", 1),
        (None, "newer", 2),
        ("a", "new", 8),
        ("c", None, 3),
        ("c", None, 3),
        ("c", "newer", 4),
    ]
    merge(draft, NOTES_TABLE, create_df(spark, updates, UPDATES_SCHEMA))
    assert merge(draft, NOTES_TABLE, create_df(spark, [], UPDATES_SCHEMA)).isEmpty()
    merged_df = draft["notes"].select(*NOTES_TABLE.columns).orderBy("note_id")
    assert collect_tuples(merged_df) == [
        (None, "new"),
        ("a", "old"),
        ("b", "old"),
        ("c", None),
    ]


def filter_catalogue_exchanges(exchanges):
    return [
        exchange
        for exchange in exchanges
        if {"match_key", "unit_cost"} <= exchange.columns.keys()
    ]
