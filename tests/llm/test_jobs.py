"""Test that a stage's Python tasks keep executor memory usage low."""

import pyarrow as pa

import corpus_pipeline
from tillstar.llm.jobs import BATCH_BYTES, map_batches, map_column, short_lived_files

ROWS, TEXT_BYTES = 2_000, 10_000


def create_long_texts_df(spark):
    return spark.range(0, ROWS, 1, 1).selectExpr(
        f"rpad(string(id), {TEXT_BYTES}, 'x') AS text"
    )


def test_map_column_limits_batch_bytes_for_long_texts(spark):
    batch_size_col = map_column(
        "text", lambda texts: pa.array([len(texts)] * len(texts)), "long"
    )
    with short_lived_files(spark):
        batch_sizes = [
            size
            for (size,) in create_long_texts_df(spark).select(batch_size_col).collect()
        ]
    assert len(batch_sizes) == ROWS and max(batch_sizes) * TEXT_BYTES <= BATCH_BYTES


def test_map_batches_limits_batch_bytes_for_long_texts(spark):
    def count_batch_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    with short_lived_files(spark):
        batch_sizes = [
            size
            for (size,) in map_batches(
                create_long_texts_df(spark), count_batch_rows, "rows long"
            ).collect()
        ]
    assert sum(batch_sizes) == ROWS and max(batch_sizes) * TEXT_BYTES <= BATCH_BYTES


def test_tokenize_limits_batch_bytes_when_run_outside_pipeline(spark):
    session = spark.newSession()
    tokenized_df = corpus_pipeline.tokenize(session, create_long_texts_df(session), "")
    batch_size_col = map_column(
        "text", lambda texts: pa.array([len(texts)] * len(texts)), "long"
    )
    assert (
        max(size for (size,) in tokenized_df.select(batch_size_col).collect())
        * TEXT_BYTES
        <= BATCH_BYTES
    )


def test_arrow_shares_system_allocator_with_numpy_in_tasks(spark):
    allocator_col = map_column(
        "id",
        lambda ids: pa.array([pa.default_memory_pool().backend_name] * len(ids)),
        "string",
    )
    assert spark.range(1).select(allocator_col).first()[0] == "system"
