"""Test that a line is removed as boilerplate only when it is frequent enough within its own host."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import create_df, collect_tuples
from tests.llm.made_up_corpus import assert_query_matches, documents
from tillstar.llm import definitions, queries
from tillstar.llm.line_dedup import drop_boilerplate, extract_host

SCHEMA = "doc_id long, source string, text string"
LONG_PAGE_LINES = [f"line {number}" for number in range(100_000)]

# Each case is (host, input text, expected text, dropped line count). The host "shop" has ten distinct pages.
CASES = {
    "first and last line": ("shop", "Menu\none\nFooter", "one", 2),
    "padding is ignored": ("shop", " Menu\r\ntwo\r\n\tFooter", "two\r", 2),
    "every occurrence goes": ("shop", "Menu\nMenu\n\nthree\nMenu\n", "\nthree\n", 3),
    "nothing is left": ("shop", "Footer\nMenu", "", 2),
    "exactly at the ratio": ("shop", "Sale\n\nfive", "Sale\n\nfive", 0),
    "a repeated row": ("shop", "Sale\n\nfive", "Sale\n\nfive", 0),
    "one page counts once": ("shop", "Sale\n\nSale\nSale", "Sale\n\nSale\nSale", 0),
    "case matters": ("shop", "Sale\n\nmenu", "Sale\n\nmenu", 0),
    "a very long text": (
        "shop",
        "\nFooter\n".join(LONG_PAGE_LINES),
        "\n".join(LONG_PAGE_LINES),
        len(LONG_PAGE_LINES) - 1,
    ),
    "a tenth page": ("shop", "ten", "ten", 0),
    "an empty text": ("shop", "", "", 0),
    "a null text": ("shop", None, None, 0),
    "another host": ("blog", "Menu\nown", "Menu\nown", 0),
    "too few pages": ("blog", "Menu\nother", "Menu\nother", 0),
    **{
        f"copy {number}": ("mirror", "An article", "An article", 0)
        for number in range(5)
    },
    **{
        f"no host {number}": (None, f"Cookies\n{number}", f"{number}", 1)
        for number in range(3)
    },
}


@pytest.fixture(scope="module")
def cleaned(spark):
    docs = documents(
        spark,
        [(name, *case[:2]) for name, case in CASES.items()],
        SCHEMA.replace("long", "string"),
    )
    result_df = drop_boilerplate(
        docs, max_ratio=0.3, min_pages=3, count_column="n_dropped"
    )
    assert result_df.columns == [*docs.columns, "n_dropped"]
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )
    return {row.doc_id: row for row in result_df.collect()}


@pytest.mark.parametrize("name", CASES)
def test_removes_only_boilerplate_lines(cleaned, name):
    row = cleaned[name]
    assert (row.text, row.n_dropped) == CASES[name][2:]
    assert set(row[3:-1]) == {"mine"}


def test_handles_empty_input(spark):
    assert drop_boilerplate(documents(spark, [], SCHEMA)).isEmpty()


def test_extracts_host_from_url(spark):
    # These URLs are synthetic test data.
    expected = {
        "HTTPS://WWW.Example.com:8080/a?b#c": "example.com",
        "http://user@m.example.org?x=a@b": "m.example.org",
        "//[::1]:80/": "[::1]",
        "no address": None,
        None: None,
    }
    assert (
        dict(
            collect_tuples(
                create_df(spark, zip(expected), "url string").select(
                    "url", extract_host("url")
                )
            )
        )
        == expected
    )


def test_query_matches_reference_sql(spark, generated_dir):
    query = queries.boilerplate_free_documents
    sql = definitions.BOILERPLATE_FREE_DOCUMENTS_SQL
    assert_query_matches(spark, query, sql, generated_dir)


@pytest.mark.parametrize("copied, kept", [("menu\nstory", "story"), (None, None)])
def test_duplicate_rows_do_not_cause_partition_skew(spark, configured, copied, kept):
    text_col = F.when(F.col("id") % 3 == 0, F.lit(copied)).otherwise(
        F.format_string("menu\npage %d", "id")
    )
    docs = spark.range(6_000, numPartitions=16).select(
        F.lit("host").alias("source"), text_col.alias("text")
    )
    with configured(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    ):
        actual = collect_tuples(
            drop_boilerplate(docs).select("text", F.spark_partition_id())
        )
    assert Counter(text for text, _ in actual) == Counter(
        f"page {n}" if n % 3 else kept for n in range(6_000)
    )
    assert max(Counter(partition_id for _, partition_id in actual).values()) < 1_000
