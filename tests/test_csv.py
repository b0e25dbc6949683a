"""Test both CSV readers against Python's csv module. The malformed files are synthetic."""

import csv
import io
import logging
import random

import pytest

from tests.comparing import create_df, collect_tuples
from tests.made_up_feeds import generate_edge_case_feeds, feed_to_csv, write_exports
from tillstar.functions.text import NULL_MARKERS
from tillstar.schemas import BRONZE
from tillstar.sources import csv_exports, deliveries
from tillstar.sources.csv_exports import read_exports

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def create_deliveries_df(spark, texts):
    rows = [
        (file_id, f"folder-{file_id}", "stores.csv", text)
        for file_id, text in enumerate(texts)
    ]
    return create_df(
        spark, rows, "file_id long, folder string, file_name string, file_text string"
    )


def generate_random_records(
    rng: random.Random, num_records: int
) -> tuple[list[list[str]], str]:
    """Return records with varying field counts, and their CSV text with mixed line endings and blank lines."""
    records, text = [], ""
    for _ in range(num_records):
        fields = [
            "".join(rng.choices('ab ,"\r\n\\#é', k=rng.randrange(5)))
            for _ in range(rng.randrange(2, 7))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(fields)
        records.append(fields)
        text += buffer.getvalue()[:-2] + rng.choice(
            ["\n", "\r\n", "\r", "\n\n", "\r\n \t\r\n"]
        )
    return records, text


def test_delivery_records_round_trip(spark):
    rng = random.Random(3)
    files = [generate_random_records(rng, rng.randrange(1, 9)) for _ in range(300)]
    texts = [
        rng.choice(["", BYTE_ORDER_MARK, BYTE_ORDER_MARK + " \n"]) + text
        for _, text in files
    ]
    expected = [
        (file_id, record_number, (fields + [""] * len(header))[: len(header)])
        for file_id, ((header, *records), _) in enumerate(files)
        for record_number, fields in enumerate(records, 1)
    ]
    assert (
        sorted(
            collect_tuples(
                deliveries.parse_data_records(create_deliveries_df(spark, texts))
            )
        )
        == expected
    )


def test_quotes_inside_unquoted_fields_are_literal(spark):
    records_df = deliveries.parse_data_records(
        create_deliveries_df(spark, ['a,b\n5" disk, "x\ny"\n""\n,'])
    )
    assert [fields for _, _, fields in sorted(collect_tuples(records_df))] == [
        ['5" disk', ' "x'],
        ['y"', ""],
        ["", ""],
        ["", ""],
    ]


def test_large_fields_and_unclosed_quotes_do_not_fail_job(spark):
    large_field = 'x",\n' * 200_000
    texts = [
        'a\n"' + large_field.replace('"', '""') + '"',
        'a\n"' + "never closed\n" * 100_000,
        "a\n" + " \n" * 300_000 + "b",
    ]
    fields_by_file = {
        file_id: fields
        for file_id, _, fields in collect_tuples(
            deliveries.parse_data_records(create_deliveries_df(spark, texts))
        )
    }
    assert fields_by_file[0] == [large_field] and fields_by_file[2] == ["b"]


def test_column_maps_to_rightmost_distinct_header(spark):
    files_df = create_deliveries_df(spark, ["Store,store,Store,City,x\n1,,3,NA,5\n1,2"])
    stores_df = deliveries.parse_bronze_tables(files_df)["stores"].select(
        "row_id", "store", "title", "city"
    )
    assert sorted(collect_tuples(stores_df)) == [
        (1, None, None, None),
        (2, "2", None, None),
    ]


def collect_in_file_order(df) -> list[tuple]:
    return collect_tuples(df.orderBy("row_id").drop("row_id"))


def nullify_missing(values) -> tuple:
    return tuple(None if value in ("", *NULL_MARKERS) else value for value in values)


def test_read_exports_preserves_quotes_newlines_and_whitespace(spark, tmp_path):
    feeds = generate_edge_case_feeds()
    files = {f"{name}.csv": feed_to_csv(name, feeds[name]) for name in BRONZE}
    exports = read_exports(spark, write_exports(tmp_path / "in", files))
    for name, table in BRONZE.items():
        rows = sorted(feeds[name], key=lambda row: row["row_id"])
        assert collect_in_file_order(exports[name]) == [
            nullify_missing(row[column] for column in table.columns) for row in rows
        ]


@pytest.mark.parametrize(
    "split_bytes, returns_first", [("128m", 0), ("1500", 0), ("3000", 20_000)]
)
def test_read_exports_is_independent_of_split_size(
    spark, tmp_path, configured, split_bytes, returns_first
):
    records, text = generate_random_records(random.Random(4), 1_500)
    multiline_field = "line,\n" * 900
    text = (
        BYTE_ORDER_MARK
        + "\r" * returns_first
        + f'\n"Store",Title,City,Region\n{text}"{multiline_field}",5" disk'
    )
    expected = [
        nullify_missing((fields + ["", ""])[:4])
        for fields in [*records, [multiline_field, '5" disk']]
    ]
    with configured({"spark.sql.files.maxPartitionBytes": split_bytes}):
        exports = read_exports(
            spark, write_exports(tmp_path / "in", {"stores.csv": text})
        )
        assert collect_in_file_order(exports["stores"]) == expected


def test_row_order_is_preserved_across_part_files_and_splits(
    spark, tmp_path, configured
):
    ids = [[f"{part}-{row}" for row in range(500 * part)] for part in range(4)]
    parts = {
        f"part {99_998 + part}.csv": "\n".join(["Store", *ids[part], ""])
        for part in range(4)
    }
    write_exports(tmp_path / "stores.csv", parts)
    with configured({"spark.sql.files.maxPartitionBytes": "2000"}):
        stores_df = read_exports(spark, str(tmp_path))["stores"]
        assert [row[0] for row in collect_in_file_order(stores_df)] == [
            store_id for part in ids for store_id in part
        ]


def test_export_with_cr_line_endings_is_read_in_multiple_splits(
    spark, tmp_path, configured, monkeypatch
):
    original_lines = csv_exports._lines
    split_counts = []

    def lines_spy(*args):
        split_counts.append(original_lines(*args).select("split").distinct().count())
        return original_lines(*args)

    monkeypatch.setattr(csv_exports, "_lines", lines_spy)
    store_ids = [f"S{i}" for i in range(3_000)]
    with configured({"spark.sql.files.maxPartitionBytes": "2000"}):
        exports = read_exports(
            spark,
            write_exports(
                tmp_path / "in", {"stores.csv": "\r".join(["Store", *store_ids])}
            ),
        )
        assert [row[0] for row in collect_in_file_order(exports["stores"])] == store_ids
    assert split_counts == [9]


def test_multiline_records_do_not_force_shuffle_of_single_line_records(
    spark, tmp_path, configured, capsys
):
    text = "Store,Title\n" + 'S1,plain\nS2,"two\nlines"\n' * 500
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        stores_df = read_exports(
            spark, write_exports(tmp_path / "in", {"stores.csv": text})
        )["stores"]
        stores_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert [row[1] for row in collect_in_file_order(stores_df)] == [
        "plain",
        "two\nlines",
    ] * 500


def test_missing_empty_and_unrecognised_exports_return_empty_tables(
    spark, tmp_path, caplog
):
    files = {
        "stores.csv": "",
        "products.csv": "a;b\n1;2\n",
        "orders.csv": "Order,Date\n",
    }
    exports = read_exports(spark, write_exports(tmp_path / "in", files))
    with caplog.at_level(logging.WARNING, "tillstar"):
        assert [df.count() for df in exports.values()] == [0] * 5
    assert "customers.csv is absent" in caplog.text
