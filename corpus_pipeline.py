"""Convert raw documents to training tokens in five stages, each writing Parquet that the next stage reads.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

`DATA_DIR` contains `documents.parquet` and `benchmark.parquet`. Each stage consumes the previous stage's full output.

All stages process texts of any length without truncation, return empty output for empty input, and pass through
columns outside the `documents` schema regardless of name. Rows with a null or duplicate `doc_id` are still treated
as separate documents.
"""

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import sentence_pieces
from tillstar.llm.decontamination import drop_contaminated
from tillstar.llm.jaccard_join import drop_near_duplicates
from tillstar.llm.jobs import short_lived_files, use_small_batches
from tillstar.llm.language_id import fit_language_model, filter_by_language
from tillstar.llm.line_dedup import drop_boilerplate
from tillstar.llm.queries import PIECE_MODEL_FILE, read_table, resolve_tokenizer_path
from tillstar.session import PARQUET_OPTIONS, build_session
from tillstar.sources.filesystem import Folder
from tillstar.sources.scratch import create_scratch_folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents that score below 0.5.

    Texts that are null, empty or contain no letters are dropped. A null `lang` is filled in. Duplicate rows get the
    same result. If no document is labelled, all documents that contain a letter are kept.
    """
    use_small_batches(spark)
    return filter_by_language(docs, fit_language_model(docs), min_score=0.5)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in more than 5% of a source's distinct texts and recompute `n_chars`.

    All rows are kept, including duplicates, as are lines at exactly 5%. Null and empty texts are unchanged. Rows
    with a null source are grouped as one additional source.
    """
    return drop_boilerplate(docs, "source").withColumn(
        "n_chars", F.length("text").cast("long")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID (nulls last) in each cluster of exact and near duplicates.

    Identical rows are deduplicated, and ties on ID are broken by content. Null and blank texts never match and are
    always kept.
    """
    return drop_near_duplicates(docs, width=5, percent=75)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item.

    Null and empty texts are kept, and null and empty items match nothing. Duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the SentencePiece columns `ids`, `n_pieces` and `round_trip` (true if the IDs decode to the text).

    `ids` is null for a null text and empty for an empty text. All rows are kept, including duplicates.
    """
    use_small_batches(spark)
    return sentence_pieces.encode_with_round_trip_check(
        docs, resolve_tokenizer_path(PIECE_MODEL_FILE)
    )


PIPELINE_STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", decontaminate),
    ("sentence_pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the output of the final stage.

    Each stage writes a new directory under `output_dir`, then a `<stage>.done` marker file containing its name. Pass
    the `output_dir` of a failed run to resume after the last completed stage. The default is a new directory in
    `spark.checkpoint.dir`, which exists for the lifetime of the application.
    """
    output = Folder(spark, output_dir or create_scratch_folder(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        if not output.exists(f"{name}.done"):
            attempt_dir = f"{name}-{uuid.uuid4().hex[:12]}"
            with short_lived_files(spark):
                stage(spark, docs, sf_dir).write.options(**PARQUET_OPTIONS).parquet(
                    output / attempt_dir
                )
            output.add_text(f"{name}.done", attempt_dir)
        docs = spark.read.parquet(output.pattern(output.read_text(f"{name}.done")))
    return docs


if __name__ == "__main__":
    data_dir, output_dir = sys.argv[1:]
    print(f"{run(build_session(), data_dir, output_dir).count()} documents were kept.")
