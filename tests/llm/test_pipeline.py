"""Test that each stage removes only the intended data, including after executor loss or a pipeline restart."""

import pytest

import corpus_pipeline
from tests.comparing import create_df
from tests.llm.made_up_corpus import documents, generate_language_text
from tillstar.llm import queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = generate_language_text("aa", "item", 25)
FOOTER = generate_language_text("aa", "footer", 8)
CLEAN_TEXTS = {
    number: generate_language_text("aa" if number % 2 else "bb", number, 70)
    for number in range(40)
}
CLEAN_TEXTS |= {
    None: generate_language_text("aa", "no ID", 70),
    41: generate_language_text("aa", "long", 50_000),
}


def write_tables(spark, data_dir, rows: list[tuple]) -> list[str]:
    docs = documents(spark, rows, SCHEMA)
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, [(1, ITEM), (2, None)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return docs.columns


def test_handles_empty_input(spark, tmp_path):
    input_columns = write_tables(spark, tmp_path, [])
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and result_df.columns == [
        *input_columns,
        "n_pieces",
        "ids",
        "round_trip",
    ]
