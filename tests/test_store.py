"""Tests for table publishing, upserts, deletes and scratch directories."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.comparing import create_df, collect_tuples
from tillstar.sources.scratch import materialize, create_scratch_folder, scratch_scope
from tillstar.sources.store import Store
from tillstar.tables import Table

STOCK_TABLE = Table("stock", {"article": "string", "units": "bigint"}, key=("article",))
NOTES_TABLE = Table("notes", {"article": "string", "units": "bigint"})


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"), [STOCK_TABLE, NOTES_TABLE])


def create_stock_df(spark, rows):
    return create_df(spark, rows, STOCK_TABLE.schema)


def test_new_store_is_empty_and_unpublished(store):
    assert store.current()["stock"].dtypes == [
        ("article", "string"),
        ("units", "bigint"),
    ]
    assert store.current()["stock"].count() == 0
    with pytest.raises(FileNotFoundError):
        store.published()


def test_publish_is_atomic_and_old_snapshots_stay_readable(spark, store):
    first_draft = store.draft()
    first_draft.replace("stock", create_stock_df(spark, [("a", 1)]))
    first_snapshot = first_draft.publish(origin="first")

    second_draft = store.draft()
    second_draft.replace("stock", create_stock_df(spark, []))
    second_draft.append("notes", create_stock_df(spark, [("b", 2)]))
    assert [collect_tuples(df) for df in store.current().values()] == [[("a", 1)], []]
    second_draft.publish()

    assert [collect_tuples(df) for df in store.current().values()] == [[], [("b", 2)]]
    assert collect_tuples(first_snapshot["stock"]) == [("a", 1)]
    current = store.current()
    assert (current.version, current.notes, current.rows_written("notes")) == (
        2,
        {"origin": "first"},
        1,
    )
    assert collect_tuples(store.at(1)["stock"]) == [("a", 1)]
    assert sorted(collect_tuples(store.history().drop("notes"))) == [
        (1, "stock", 1),
        (2, "notes", 1),
        (2, "stock", 0),
    ]


def test_unused_folders_lists_expired_versions_and_aborted_writes(spark, store):
    def write_segment(publish: bool) -> str:
        draft = store.draft()
        draft.replace("stock", create_stock_df(spark, [("a", draft.version)]))
        if publish:
            draft.publish()
        return store.folder / draft.segments["stock"][0].path

    old = write_segment(True)
    aborted = write_segment(False)
    _ = write_segment(True)
    in_progress = write_segment(False)
    assert store.unused_folders(versions_kept=2) == [aborted]
    assert store.unused_folders(versions_kept=1) == [old, aborted]
    assert all(Path(folder).exists() for folder in (old, aborted, in_progress))


@pytest.mark.parametrize("max_broadcast_rows", [0, 1_000_000])
def test_touched_by_matches_on_current_values(
    spark, store, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(
        "tillstar.operators.joins.MAX_BROADCAST_ROWS", max_broadcast_rows
    )
    draft = store.draft()
    draft.replace(
        "stock",
        create_stock_df(
            spark,
            [("was one", 1), ("now one", 2), ("named", 3), ("other", 4), (None, 5)],
        ),
    )
    draft.upsert("stock", create_stock_df(spark, [("was one", 7), ("now one", 1)]))
    lookup_dfs = [
        create_df(spark, [(1,)], "units bigint"),
        create_df(spark, [("named",), (None,)], "article string"),
    ]
    assert set(collect_tuples(draft.touched_by("stock", *lookup_dfs))) == {
        ("now one", 1),
        ("named", 3),
        (None, 5),
    }


def test_second_concurrent_writer_fails_to_publish(store):
    first_draft = store.draft()
    second_draft = store.draft()
    first_draft.publish(writer="one")
    with pytest.raises(FileExistsError):
        second_draft.publish(writer="other")
    assert store.current().notes == {"writer": "one"}


def test_repeated_upserts_rewrite_only_affected_files(spark, store):
    rng = random.Random(12)
    expected = {str(article): 0 for article in range(500)}
    draft = store.draft()
    draft.replace(
        "stock",
        create_stock_df(spark, expected.items()).repartitionByRange(
            3, F.col("article").cast("int")
        ),
    )
    unaffected_files = set(sorted(draft["stock"].inputFiles())[1:])

    for step in range(1, 16):
        articles = {
            None,
            f"new {step}",
            f"new {rng.randrange(step)}",
            str(rng.randrange(5)),
        }
        changes = [(article, step, article not in expected) for article in articles]
        changes_df = create_df(spark, changes, f"{STOCK_TABLE.schema}, fresh boolean")
        draft.upsert("stock", changes_df, is_new=F.col("fresh") if step % 3 else None)
        expected |= dict.fromkeys(articles, step)

    snapshot = draft.publish()
    assert sorted(collect_tuples(snapshot["stock"]), key=str) == sorted(
        expected.items(), key=str
    )
    assert snapshot.rows_written("stock") == len(expected)
    assert len(unaffected_files) == 2 and unaffected_files < set(
        snapshot["stock"].inputFiles()
    )


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    (path,) = materialize(spark.range(3).coalesce(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(urlparse(path).path).is_relative_to(urlparse(checkpoint_dir).path)


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, name, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(spark, "anything")


def test_scratch_scope_removes_only_folders_created_within_it(spark):
    unscoped_dir = Path(urlparse(create_scratch_folder(spark, "outside")).path)
    with scratch_scope():
        scoped_dir = Path(urlparse(create_scratch_folder(spark, "inside")).path)
        assert scoped_dir.exists()
    assert unscoped_dir.exists() and not scoped_dir.exists()
