"""Write and read web pages as WARC archives that are byte-identical across clusters, partitionings and runs.

The first scan extracts lightweight metadata for each page. It is used to find duplicate payloads and to compute exact
key boundaries that split the sorted pages into ranges of equal byte size. Spark's range partitioner is unsuitable
because it relies on sampling. The second scan repartitions pages by range, which is the only time payloads are
shuffled. Each task writes its range in order and rolls over to a new file at the target compressed size.
"""

import hashlib
import io
import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillstar.llm import warc_format
from tillstar.llm.file_sets import FileSet
from tillstar.llm.jobs import (
    BATCH_BYTES,
    Batches,
    bounded,
    map_batches,
    map_column,
    stored_result,
)
from tillstar.operators.joins import lookup_join, repartition_for_fanout
from tillstar.operators.ranking import with_running_totals
from tillstar.sources.scratch import materialize, materialize_with_metrics

# These limits bound driver memory: the driver collects the first key of each range, and each key has a URL prefix.
MAX_RANGES = 100_000
_SORT_PREFIX_CHARS = 200

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "n_pages": pa.int64(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class Layout:
    """WARC output settings. Every record uses `date` instead of the current time to keep output reproducible.

    Given enough pages, there are at least `min_ranges` ranges, with more added to target at most `range_bytes` of
    payload each. Files roll over after the record that brings their size to `file_bytes`.
    """

    date: datetime = datetime(1970, 1, 1, tzinfo=UTC)
    file_bytes: int = 1 << 30
    range_bytes: int = 4 << 30
    min_ranges: int = 32
    min_revisit_bytes: int = 100
    gzip_level: int = 6


def write_warc(
    pages: DataFrame,
    folder: str,
    layout: Layout = Layout(),
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one WARC record per page, sorted by URL and ID, and return the file manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated. The page with the smallest ID is written as a
    `response`, and its duplicates as `revisit` records that refer to it and omit the payload.

    Null HTML becomes an empty payload and a null URL becomes `about:blank`. A null ID is omitted from the headers and
    ranks last for deduplication, with ID ties broken by URL. Each duplicate row gets its own record and record ID.
    Payloads are never truncated. Empty input produces an empty manifest. Other columns are ignored.
    """
    files = FileSet.create(pages.sparkSession, folder)
    normalised_pages = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        F.make_valid_utf8(F.col(url_column).cast("string")).alias("url"),
        F.coalesce(F.col(html_column).cast("binary"), F.lit(b"")).alias("payload"),
    )
    return files.commit(_write_pages(normalised_pages, files, layout))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records except `warcinfo` from a WARC file set, verifying their digests.

    The columns are `file`, `offset`, `record_type`, `record_id`, `refers_to`, `page_id`, `url`, `payload_digest`
    and `payload`, which is empty for revisit records.
    """
    files = FileSet.existing(spark, folder)
    manifest = repartition_for_fanout(files.manifest(spark).select("file"), "file")
    return map_batches(
        manifest,
        partial(_read_files, files=files),
        from_arrow_schema(_RECORD_SCHEMA).toDDL(),
    )


def with_originals(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with `columns` from the response that stores each record's payload."""
    records = materialize(records)
    responses = records.where("record_type != 'revisit'").withColumn(
        "original", F.struct(*columns)
    )
    originals = responses.select(F.col("record_id").alias("refers_to"), "original")
    return responses.unionByName(
        lookup_join(records.where("record_type = 'revisit'"), originals, ["refers_to"])
    )


@stored_result
def _write_pages(pages: DataFrame, files: FileSet, layout: Layout) -> DataFrame:
    unsigned_id = F.lpad(F.hex(F.col("page_id").bitwiseXOR(-(1 << 63))), 16, "0")
    key_parts = (
        F.left("url", F.lit(_SORT_PREFIX_CHARS)),
        unsigned_id,
        F.hex(F.xxhash64(F.isnull("url"), "url", "payload")),
    )
    pages = pages.withColumn(
        "key", F.array_join(F.array(*key_parts), "\0", "").cast("binary")
    )

    metadata = pages.select(
        "key",
        "page_id",
        "url",
        F.length("payload").alias("size"),
        F.sha2("payload", 256),
    )
    metadata, metrics = materialize_with_metrics(
        metadata.toDF("key", "page_id", "url", "size", "sha"), size=F.sum("size")
    )
    n_ranges = min(
        max(math.ceil((metrics["size"] or 0) / layout.range_bytes), layout.min_ranges),
        MAX_RANGES,
    )
    bounds = pages.sparkSession.sparkContext.broadcast(
        _compute_range_bounds(metadata, n_ranges)[1:]
    )
    range_id = map_column("key", partial(_assign_ranges, bounds=bounds), "int")

    # Attach duplicate markers with a union and a window, since a join would shuffle the payloads again.
    combined = pages.unionByName(
        _find_duplicate_payloads(metadata, layout), allowMissingColumns=True
    ).withColumn("range", range_id)
    original = F.first("original", ignorenulls=True).over(
        Window.partitionBy("range", "key")
    )
    annotated = (
        combined.repartitionById(n_ranges, "range")
        .withColumn("original", original)
        .where("payload IS NOT NULL")
    )
    write_partition = partial(_write_ranges, files=files, layout=layout)
    return map_batches(
        annotated.sortWithinPartitions("range", "key"),
        write_partition,
        from_arrow_schema(_MANIFEST_SCHEMA).toDDL(),
    )


def _compute_range_bounds(metadata: DataFrame, n_ranges: int) -> list[bytes]:
    """Return the first key of each range. Adds an estimated 1 KiB of headers per page to balance empty pages too."""
    weights = metadata.groupBy("key").agg(F.sum(F.col("size") + 1024).alias("weight"))
    cumulative_weights = with_running_totals(
        weights, [], ["key"], so_far=F.col("weight")
    )
    range_id = F.floor(
        (F.col("so_far") - F.col("weight")) / F.col("so_far_total") * n_ranges
    )
    return sorted(
        bytes(key)
        for _, key in cumulative_weights.groupBy(range_id).agg(F.min("key")).collect()
    )


def _assign_ranges(keys: pa.Array, bounds: Broadcast) -> pa.Array:
    return pa.array(
        map(partial(bisect_right, bounds.value), keys.to_pylist()), pa.int32()
    )


def _find_duplicate_payloads(metadata: DataFrame, layout: Layout) -> DataFrame:
    """Map each `key` with a duplicated payload to its `original` page, which may be the page itself."""
    eligible = metadata.where(F.col("size") >= layout.min_revisit_bytes)
    original = F.min(
        F.struct(F.isnull("page_id").alias("has_no_id"), "page_id", "key", "url")
    ).alias("original")
    duplicates = (
        eligible.groupBy("sha")
        .agg(original, F.count("*").alias("pages"))
        .where("pages > 1")
    )
    return lookup_join(
        eligible.select("key", "sha").distinct(), duplicates, ["sha"], "inner"
    ).select("key", "original")


def _write_ranges(
    batches: Batches, files: FileSet, layout: Layout
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(
        batch.to_pylist() for batch in bounded(batches, "payload")
    )
    for range_id, range_pages in groupby(pages, itemgetter("range")):
        indexed_pages = chain.from_iterable(
            enumerate(group) for _, group in groupby(range_pages, itemgetter("key"))
        )
        records = (
            _build_page_record(page, duplicate_index, layout)
            for duplicate_index, page in indexed_pages
        )
        for part, first_record in enumerate(records):
            entry = _write_file(
                f"pages-{range_id:06d}-{part:05d}.warc.gz",
                chain([first_record], records),
                files,
                layout,
            )
            yield pa.RecordBatch.from_pylist([entry], _MANIFEST_SCHEMA)


def _write_file(
    file_name: str, records: Iterator[bytes], files: FileSet, layout: Layout
) -> dict:
    """Write a `warcinfo` record, then `records` until the target file size is reached. Return the manifest entry."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": warc_format.record_id(file_name, _format_warc_date(layout)),
        "WARC-Date": _format_warc_date(layout),
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    fields = b"software: tillstar\r\nformat: WARC File Format 1.1\r\n"
    checksum, size = hashlib.sha256(), 0
    with files.writing(file_name) as stream:
        warcinfo_record = warc_format.compress_record(
            headers, fields, layout.gzip_level
        )
        for n_pages, record in enumerate(chain([warcinfo_record], records)):
            stream.write(record)
            checksum.update(record)
            size += len(record)
            if n_pages and size >= layout.file_bytes:
                break
    return {
        "file": file_name,
        "n_pages": n_pages,
        "n_bytes": size,
        "sha256": checksum.hexdigest(),
    }


def _build_page_record(page: dict, duplicate_index: int, layout: Layout) -> bytes:
    """Build a compressed response or revisit record. `duplicate_index` is the number of preceding identical rows."""
    payload = page["payload"]
    original = page["original"]
    date = _format_warc_date(layout)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": warc_format.record_id(
            page["key"].hex(), duplicate_index, date
        ),
        "WARC-Date": date,
        "WARC-Target-URI": warc_format.target_uri(page["url"]),
        warc_format.PAGE_ID_HEADER: page["page_id"],
        "WARC-Payload-Digest": warc_format.digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    block = warc_format.http_head(len(payload))
    if original is None or (original["key"] == page["key"] and not duplicate_index):
        return warc_format.compress_record(headers, block + payload, layout.gzip_level)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": warc_format.IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": warc_format.record_id(original["key"].hex(), 0, date),
        "WARC-Refers-To-Target-URI": warc_format.target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return warc_format.compress_record(
        headers | revisit_headers, block, layout.gzip_level
    )


def _format_warc_date(layout: Layout) -> str:
    """Format `layout.date` as an ISO 8601 UTC timestamp. Naive datetimes are assumed to be in UTC."""
    date = layout.date.astimezone(UTC) if layout.date.tzinfo else layout.date
    return f"{date.replace(tzinfo=None).isoformat(timespec='seconds')}Z"


def _read_files(batches: Batches, files: FileSet) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for file_name in chain.from_iterable(
        batch["file"].to_pylist() for batch in batches
    ):
        with io.BufferedReader(files.reading(file_name), BATCH_BYTES) as file:
            for record in warc_format.read_records(file):
                if record.headers["warc-type"] != "warcinfo":
                    rows.append(_as_row(file_name, record))
                    buffered_bytes += len(record.payload) + 1024
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _as_row(file_name: str, record: warc_format.Record) -> dict:
    page_id = record.headers.get(warc_format.PAGE_ID_HEADER.lower())
    return {
        "file": file_name,
        "offset": record.offset,
        "record_type": record.headers["warc-type"],
        "record_id": record.headers["warc-record-id"],
        "refers_to": record.headers.get("warc-refers-to"),
        "page_id": page_id and int(page_id),
        "url": record.headers["warc-target-uri"],
        "payload_digest": record.headers["warc-payload-digest"].partition(":")[2],
        "payload": record.payload,
    }
