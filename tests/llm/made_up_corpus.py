"""Synthetic text generators and helpers for comparing a query with its reference SQL."""

import random
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparing import create_df, collect_tuples

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key text_hash digest size node group token tokens count page site lines places marks start spans "
    "score shares found member point id serial payload range original vector norm position window item a.b"
).split()

SYLLABLES = {
    "aa": ["the", "ing", "wh", "ed", "ly", "sh", "on"],
    "bb": ["sch", "ung", "ein", "ü", "keit", "ge", "on"],
    "cc": ["при", "ово", "ский", "на", "ть", "же", "он"],
}


def generate_words(seed: object, num_words: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnoprstué", k=rng.randint(2, 11)))
        for _ in range(num_words)
    ]


def generate_text(seed: object, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def generate_language_text(language: str, seed: object, num_words: int) -> str:
    rng = random.Random(f"{language} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal column names."""
    return with_conflicting_columns(create_df(spark, rows, schema)).repartition(3)


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(collect_tuples(df))


def assert_query_matches(
    spark: SparkSession, query: Callable, sql: str, data_dir: str
) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "embeddings", "benchmark"):
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        expected = connection.sql(sql).to_arrow_table()
    actual = query(spark, data_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    sort_keys = [(name, "ascending") for name in expected.schema.names]
    assert (
        len(expected)
        and actual.sort_by(sort_keys).to_pylist()
        == expected.sort_by(sort_keys).to_pylist()
    )
