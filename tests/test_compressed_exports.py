"""Tests for reading gzip-compressed CSV exports."""

import gzip

import pytest

from tests.comparing import collect_tuples
from tillstar.sources.csv_exports import read_exports, detect_line_separator


@pytest.mark.parametrize("line_end", ["\r", "\n"])
def test_detects_line_separator_from_decompressed_content(line_end):
    text = "".join(f"{i},Shop {i}{line_end}" for i in range(20_000))
    assert detect_line_separator(gzip.compress(text.encode())[:4_000]) == line_end


def test_compressed_parts_preserve_row_order_and_embedded_newlines(spark, tmp_path):
    parts_dir = tmp_path / "stores.csv"
    parts_dir.mkdir()
    (parts_dir / "part-9.csv.gz").write_bytes(
        gzip.compress(b'store,title\n1,"Two\nlines"\n')
    )
    (parts_dir / "part-10.csv.gz").write_bytes(
        gzip.compress(b"store,title\n2, Padded \n")
    )
    stores_df = read_exports(spark, str(tmp_path))["stores"].select(
        "row_id", "store", "title"
    )
    assert sorted(collect_tuples(stores_df)) == [
        (2, "1", "Two\nlines"),
        (5, "2", " Padded "),
    ]
