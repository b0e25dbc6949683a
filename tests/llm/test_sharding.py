"""Test that shards are balanced by byte size, clustered by metadata, and numbered contiguously."""

import math
import random
import zlib
from collections import Counter, defaultdict
from datetime import date

import pyarrow.parquet as pq

from tests.comparing import collect_tuples
from tests.llm.made_up_corpus import documents
from tillstar.llm import queries
from tillstar.llm.sharding import with_shards, with_shard_row_numbers, write_shards


def group_values_by_key(rows, key_col: str, value_col: str) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key_col]].append(row[value_col])
    return groups


def test_writes_one_shard_per_grid_quadrant(spark, tmp_path):
    rows = [
        (x * 8 + y, 1, x * 1000.0, date(2024, 1, 1 + y))
        for x in range(8)
        for y in range(8)
    ]
    docs = documents(spark, rows, "doc_id long, bytes long, x double, day date")
    write_shards(
        with_shards(docs, ["x", "day"], "bytes", target_bytes=16),
        str(tmp_path / "shards"),
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert written_df.columns == [*docs.columns, "shard"]
    assert dict(collect_tuples(written_df.select("doc_id", "shard"))) == {
        n: n // 32 * 2 + n % 8 // 4 for n in range(64)
    }


def test_balances_shards_with_skewed_values_oversized_groups_and_edge_case_rows(spark):
    rng = random.Random(5)
    x_values = [None, math.nan, math.inf, 0.0, 0.0, 0.0, 1.0]
    samples = [
        (rng.randint(1, 20), rng.choice(x_values), rng.choice("aaab"))
        for _ in range(1_200)
    ]
    rows = [(n, *values, f"pair {n // 2}") for n, values in enumerate(samples)]
    rows += [(n, 10, 0.0, None, "copies") for n in range(2_000, 3_200)]
    rows += [(None, None, None, None, None), (None, 3, 1.0, "", None), rows[0], rows[0]]
    docs = documents(
        spark, rows, "doc_id long, bytes long, x double, source string, family string"
    )
    sharded_rows = with_shard_row_numbers(
        with_shards(docs, ["x", "source"], "bytes", 5, group="family")
    ).collect()

    assert Counter(row.doc_id for row in sharded_rows) == Counter(
        row[0] for row in rows
    )
    shard_bytes = [
        sum(filter(None, sizes))
        for sizes in group_values_by_key(sharded_rows, "shard", "bytes").values()
    ]
    assert len(shard_bytes) == 5 and max(shard_bytes) - min(shard_bytes) <= 80
    split_groups = [
        group
        for group, shards in group_values_by_key(
            sharded_rows, "family", "shard"
        ).items()
        if len(set(shards)) > 1
    ]
    assert split_groups == ["copies"]
    assert all(
        sorted(slots) == list(range(len(slots)))
        for slots in group_values_by_key(sharded_rows, "shard", "slot").values()
    )


def test_handles_empty_input(spark):
    assert with_shard_row_numbers(
        with_shards(documents(spark, []), ["text"], "doc_id", 2)
    ).isEmpty()


def test_query_assigns_every_document_to_a_shard(spark, generated_dir):
    docs = (
        pq.read_table(f"{generated_dir}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    texts = {row["doc_id"]: row["text"].encode() for row in docs}
    sharded_rows = (
        queries.document_shards(spark, generated_dir).orderBy("doc_id").collect()
    )
    assert [row[:3] for row in sharded_rows] == [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]

    shard_bytes = {
        shard: sum(sizes)
        for shard, sizes in group_values_by_key(sharded_rows, "shard", "size").items()
    }
    assert shard_bytes.keys() == set(range(8))
    assert all(
        abs(total - sum(shard_bytes.values()) / 8)
        <= max(row.size for row in sharded_rows)
        for total in shard_bytes.values()
    )
    assert all(
        slots == list(range(len(slots)))
        for slots in group_values_by_key(sharded_rows, "shard", "slot").values()
    )
    assert all(
        len(set(shards)) == 1
        for shards in group_values_by_key(sharded_rows, "text_crc32", "shard").values()
    )
