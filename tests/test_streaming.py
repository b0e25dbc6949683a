"""Test that streaming results are independent of batch boundaries, read order, restarts and replays."""

import shutil

import pytest
from tests.made_up_feeds import (
    generate_edge_case_feeds,
    split_into_batches,
    write_feeds,
)
from tillstar.queries import streams
from tillstar.sources.store import Draft
from tillstar.streaming.job import CheckpointMismatch

# Maps each job to the tables that must be fully loaded up front. All other tables arrive incrementally.
STREAMING_JOBS = {
    streams.stream_export_ingest: (),
    streams.stream_fact_sales: (),
    streams.stream_top_products_by_region: ("stores", "products", "orders"),
    streams.stream_customer_activity: (),
    streams.stream_feed_quality: ("products",),
    streams.stream_orphan_lines: (),
}


def make_crash_stub(after_publishing: bool):
    original_publish = Draft.publish

    def simulate_crash(draft: Draft, **notes):
        if after_publishing:
            original_publish(draft, **notes)
        raise RuntimeError("lost the cluster")

    return simulate_crash


def test_raises_when_checkpoint_is_missing_mismatched_or_ahead_of_tables(
    spark, tmp_path
):
    def run_stream(store: str) -> None:
        streams.stream_orphan_lines(spark, str(tmp_path / "in"), str(tmp_path / store))

    def copy_state(store: str, checkpoint_source: str | None = None) -> None:
        if checkpoint_source:
            shutil.copytree(
                tmp_path / checkpoint_source / "_checkpoint",
                tmp_path / store / "_checkpoint",
            )
        else:
            shutil.copytree(
                tmp_path / "own",
                tmp_path / store,
                ignore=shutil.ignore_patterns("_checkpoint"),
            )

    first_batch, second_batch, third_batch = split_into_batches(
        generate_edge_case_feeds(), 3
    )
    write_feeds(tmp_path / "in", first_batch, "first")
    run_stream("own")
    run_stream("other")
    for store in ("lost", "foreign", "advanced"):
        copy_state(store)
    write_feeds(tmp_path / "in", second_batch, "second")
    run_stream("own")
    copy_state("foreign", checkpoint_source="other")
    copy_state("advanced", checkpoint_source="own")
    write_feeds(tmp_path / "in", third_batch, "third")

    for store in ("lost", "foreign"):
        with pytest.raises(CheckpointMismatch):
            run_stream(store)
    with pytest.raises(Exception, match="is at batch 2, but its tables at 0"):
        run_stream("advanced")
