"""Readers for the retail chain's feeds: one `raw_<name>.parquet` table per bronze table, parsed but not cleaned."""

import logging
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.schemas import BRONZE
from tillstar.sources.filesystem import Folder
from tillstar.tables import LazyTables, Table, Tables

log = logging.getLogger(__name__)

# `row_id` is the row's position in the feed, and `received_at` is its arrival time.
FEEDS = {
    name: replace(
        table,
        name=f"raw_{name}",
        audit={"row_id": "bigint", "received_at": "timestamp"},
    )
    for name, table in BRONZE.items()
}

DEFAULT_BATCH_BYTES = 64 << 30

# Session config key for a comma-separated list of feeds to repartition across all cores before cleaning.
REPARTITION_FEEDS_KEY = "spark.tillstar.spreadFeeds"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read `<folder>/<table name>.parquet`, a file or a folder of files, with its declared schema."""
    source = _require_table_folder(spark, folder, table)
    return spark.read.schema(table.schema).parquet(source.pattern(_file_name(table)))


def stream_table(
    spark: SparkSession,
    folder: str,
    table: Table,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read `<folder>/<table name>.parquet` as a stream, with about `batch_bytes` of new files per micro-batch."""
    source = _require_table_folder(spark, folder, table)
    reader = spark.readStream.schema(table.schema).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # A literal streaming source path must be a folder, whereas a glob can also match a single file.
    return reader.parquet(source.pattern(f"{{{_file_name(table)}}}"))


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a feed by its bronze table name. As with CSV exports, a missing feed yields an empty DataFrame."""
    feed = FEEDS[name]
    if not Folder(spark, folder).exists(_file_name(feed)):
        log.warning(
            "%s/%s is absent, so %s has no rows.", folder, _file_name(feed), name
        )
        return feed.empty(spark)
    return _repartition_if_enabled(read_table(spark, folder, feed), name)


def stream_feed(
    spark: SparkSession, folder: str, name: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Read a feed as a stream, given its bronze table name."""
    return _repartition_if_enabled(
        stream_table(spark, folder, FEEDS[name], batch_bytes), name
    )


def read_feeds(spark: SparkSession, folder: str) -> LazyTables:
    """Read all five feeds, keyed by bronze table name. The result can be used wherever a bronze layer is expected."""
    if not Folder(spark, folder).last_match("raw_*.parquet"):
        raise FileNotFoundError(f"There are no feeds in {folder}")
    return LazyTables({name: partial(read_feed, spark, folder, name) for name in FEEDS})


def filter_received_before(feeds: Tables, cutoff: datetime) -> LazyTables:
    """Filter each feed to rows received before `cutoff`."""
    return _filter_feeds(feeds, F.col("received_at") < F.lit(cutoff))


def filter_received_since(feeds: Tables, cutoff: datetime) -> LazyTables:
    """Filter each feed to rows received at or after `cutoff`."""
    return _filter_feeds(feeds, F.col("received_at") >= F.lit(cutoff))


def _filter_feeds(feeds: Tables, condition: Column) -> LazyTables:
    return LazyTables(
        {name: lambda name=name: feeds[name].where(condition) for name in feeds}
    )


def _file_name(table: Table) -> str:
    return f"{table.name}.parquet"


def _require_table_folder(spark: SparkSession, folder: str, table: Table) -> Folder:
    """Return the folder that contains the table, or raise `FileNotFoundError` if the table is missing."""
    source = Folder(spark, folder)
    source.require(_file_name(table))
    return source


def _repartition_if_enabled(df: DataFrame, name: str) -> DataFrame:
    """Repartition the feed across all cores if it is listed in the `REPARTITION_FEEDS_KEY` setting.

    Parquet splits only at row group boundaries, so a shuffle speeds up cleaning a feed with fewer row groups than cores.
    """
    spark = df.sparkSession
    if name in spark.conf.get(REPARTITION_FEEDS_KEY, "").split(","):
        return df.repartition(spark.sparkContext.defaultParallelism, "row_id")
    return df
