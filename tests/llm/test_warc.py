"""Tests that WARC archives round-trip all payloads, are byte-for-byte reproducible and are committed atomically."""

import gzip
import hashlib
import io
from collections import Counter
from pathlib import Path

import pytest

from tests.llm.made_up_corpus import assert_query_matches, documents, generate_text
from tillstar.llm import definitions, queries, warc_format
from tillstar.llm.warc import Layout, read_warc, with_originals, write_warc

SCHEMA = "page_id long, url string, html string"
SMALL_FILE_LAYOUT = Layout(file_bytes=3_000, min_ranges=4)

# Synthetic test pages, including attempts at WARC header and record injection.
PAGES = [
    *(
        (page_id, f"http://example.com/{page_id % 7}", generate_text(page_id, 40))
        for page_id in range(100, 140)
    ),
    *(
        (page_id, f"http://example.org/{-page_id}", "é" * 50)
        for page_id in range(-3, 40)
    ),
    (50, "http://example.net/", "x" * 99),
    (51, "http://example.net/", "x" * 99),
    (52, None, None),
    (53, "", ""),
    (
        54,
        "http://example.net/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0",
    ),
    (55, "http://example.net/" + "long/" * 100, generate_text("long", 300_000)),
    (None, "http://a.example.net/", "é" * 50),
    *[(56, "http://example.net/twice", "y" * 100)] * 2,
]


def read_archives(directory: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in directory.glob("*.warc.gz")}


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("warc")
    return (
        output_dir,
        write_warc(
            documents(spark, PAGES, SCHEMA), str(output_dir), SMALL_FILE_LAYOUT
        ).collect(),
    )


def test_each_payload_round_trips_exactly_once(spark, written):
    records = with_originals(read_warc(spark, str(written[0])), "page_id", "payload")
    records = records.orderBy("file", "offset").collect()
    assert Counter(
        (row.page_id, bytes(row.original.payload)) for row in records
    ) == Counter((page_id, (html or "").encode()) for page_id, _, html in PAGES)
    revisit_records = [row for row in records if row.record_type == "revisit"]
    revisits = [
        (row.page_id, row.original.page_id, len(row.payload)) for row in revisit_records
    ]
    assert Counter(revisits) == Counter(
        [*((page_id, -3, 0) for page_id in [None, *range(-2, 40)]), (56, 56, 0)]
    )
    assert len({row.record_id for row in records}) == len(PAGES)
    assert [row.url for row in records] == sorted(row.url for row in records)


def test_files_roll_over_at_size_limit_and_match_manifest(written):
    files = read_archives(written[0])
    digests = {
        name: hashlib.sha256(content).hexdigest() for name, content in files.items()
    }
    assert {row.file: row.sha256 for row in written[1]} == digests
    assert len(files) > SMALL_FILE_LAYOUT.min_ranges
    for content in files.values():
        assert gzip.decompress(content).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
        *preceding_records, last_record = warc_format.read_records(io.BytesIO(content))
        assert preceding_records and last_record.offset < SMALL_FILE_LAYOUT.file_bytes
        assert gzip.decompress(content[last_record.offset :]).endswith(
            last_record.payload + b"\r\n\r\n"
        )


def test_rerun_after_failed_write_produces_identical_bytes(
    spark, configured, written, tmp_path
):
    (tmp_path / written[1][0].file).write_bytes(b"left by a run that died")
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    with configured(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
        }
    ):
        write_warc(
            documents(spark, PAGES[::-1], SCHEMA).repartition(5),
            str(tmp_path),
            SMALL_FILE_LAYOUT,
        )
    assert read_archives(tmp_path) == read_archives(written[0])


def test_rejects_corrupt_records():
    # Deliberately corrupt a synthetic record by truncating it or altering its payload.
    record = warc_format.compress_record({"WARC-Type": "resource"}, b"some content", 6)
    for corrupt_record in (
        record[:-5],
        gzip.compress(gzip.decompress(record).replace(b"some", b"same")),
    ):
        with pytest.raises(ValueError):
            list(warc_format.read_records(io.BytesIO(corrupt_record)))


def test_handles_empty_input(spark, tmp_path):
    assert write_warc(documents(spark, [], SCHEMA), str(tmp_path)).isEmpty()
    assert read_warc(spark, str(tmp_path)).isEmpty()


def test_query_matches_reference_sql(spark, generated_dir):
    assert_query_matches(
        spark, queries.archived_pages, definitions.ARCHIVED_PAGES_SQL, generated_dir
    )
