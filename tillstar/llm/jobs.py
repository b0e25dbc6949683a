"""Shared helpers for corpus operators: size-bounded Arrow batches, materialized results and row keys."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache, wraps
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import tillstar
from tillstar.llm.kernels.ragged import bounded_slices
from tillstar.operators.joins import size_aware_join
from tillstar.session import SKEW_SETTINGS, configured
from tillstar.sources.scratch import (
    create_unscoped_folder,
    materialize_with_count,
    create_scratch_folder,
    scratch_scope,
    write_table,
)

Batches = Iterable[pa.RecordBatch]

BATCH_BYTES = 4 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_STEP_SETTINGS = SKEW_SETTINGS | {
    # Spark would otherwise keep the shuffle files of a finished step until its plan happens to be garbage collected.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each batch and its result are held both off-heap and in Python, where a task needs many times their size.
    _ARROW_BATCH_BYTES_CONF: str(BATCH_BYTES // 2),
}


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, shipping this package so that it need not be installed on the executors."""

    def partition_function(batches: Batches) -> Batches:
        with _release_memory_on_exit():
            yield from func(batches)

    _ship_package(df.sparkSession)
    return df.mapInArrow(partition_function, schema)


def map_column(
    column: Column | str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Like `map_batches`, but apply `func` to a column as a scalar Arrow UDF, with one output per input value."""

    def batch_function(values: pa.Array) -> pa.Array:
        with _release_memory_on_exit():
            return func(values)

    _ship_package(SparkSession.active())
    return F.arrow_udf(batch_function, result_type)(column)


def use_small_batches(spark: SparkSession) -> None:
    """Set the Arrow batch size of `short_lived_files` for plans that run later, unless the session already sets one."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _STEP_SETTINGS[_ARROW_BATCH_BYTES_CONF])


@contextmanager
def _release_memory_on_exit() -> Iterator[None]:
    """Switch Arrow to the system allocator that NumPy uses, and release unused memory on exit.

    Workers are reused, so each allocator would otherwise retain its peak allocation.
    """
    previous_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(previous_pool)
        previous_pool.release_unused()
        system_pool.release_unused()


@cache
def _ship_package(spark: SparkSession) -> None:
    """Send the library's source to the executors, unless it was itself submitted as an archive."""
    package = Path(tillstar.__file__).parent
    if not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package.parent)), source.read_bytes()
            )
    folder = create_unscoped_folder(spark, "code")
    name = f"{folder.location.rpartition('/')[2]}.zip"
    folder.add_bytes(name, buffer.getvalue())
    spark.sparkContext.addPyFile(folder / name)


@contextmanager
def short_lived_files(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files after each step in the block, and scratch tables on exit.

    Inside the block, Python tasks receive small Arrow batches regardless of text length.
    """
    with scratch_scope(), configured(spark, _STEP_SETTINGS):
        yield


def stored_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step job to run eagerly, write its result to the shared folder and delete intermediate files."""

    @wraps(job)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        folder = create_scratch_folder(spark, "result")
        with short_lived_files(spark):
            return write_table(job(df, *args, **kwargs), folder)

    return wrapper


def bounded(
    batches: Batches, column: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to hold about `max_bytes` of a text or binary column each. An oversized row gets its own batch."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from (batch[row_slice] for row_slice in bounded_slices(sizes, max_bytes))


def rebatch_by_key(
    batches: Batches, key: str, column: str, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by `key` into batches of about `min_bytes` of `column`, without splitting any key."""
    buffered, buffered_bytes = [], 0
    for batch in bounded(batches, column, max(min_bytes // 4, 1)):
        if buffered_bytes >= min_bytes:
            split_index = int(
                np.searchsorted(
                    batch[key].to_numpy(), buffered[-1][key][-1].as_py(), "right"
                )
            )
            if split_index < len(batch):
                yield pa.concat_batches([*buffered, batch[:split_index]])
                buffered = []
                buffered_bytes = 0
                batch = batch[split_index:]
        buffered.append(batch)
        buffered_bytes += batch[column].nbytes
    if buffered:
        yield pa.concat_batches(buffered)


def select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select `doc_id`, `text_hash` and `text`. The hash distinguishes rows with null or duplicate IDs."""
    text = F.col(text_column).cast("string")
    return docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )


def row_key(id_column: str = "doc_id", text_hash: Column | str = "text_hash") -> Column:
    """Combine the two key columns of `select_keyed_texts` into a struct, which makes ID comparisons null-safe."""
    text_hash = F.col(text_hash) if isinstance(text_hash, str) else text_hash
    return F.struct(
        F.col(id_column).cast("long").alias("doc_id"), text_hash.alias("text_hash")
    ).alias("key")


def pack_rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Pack each record into a `row` struct to avoid column name collisions, and add its `key`."""
    return docs.select(
        F.struct("*").alias("row"),
        row_key(id_column, F.xxhash64(F.col(text_column).cast("string"))),
    )


def drop_rejected(
    docs: DataFrame, rejected: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Anti-join `docs` with `rejected` on `doc_id` and `text_hash`. Up to a million keys, texts are not shuffled."""
    keys, count = materialize_with_count(rejected.select(row_key()).distinct())
    rows = pack_rows(docs, id_column, text_column)
    return size_aware_join(rows, keys, ["key"], count, how="left_anti").select("row.*")
