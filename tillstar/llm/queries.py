"""Queries that run each corpus operator with production settings, given a SparkSession and a Parquet directory.

The operators produce texts, spans and files. For large outputs, the queries return sizes and digests instead.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import sentence_pieces
from tillstar.llm.decontamination import find_contamination
from tillstar.llm.jaccard_join import cluster_near_duplicates
from tillstar.llm.language_id import fit_language_model
from tillstar.llm.line_dedup import drop_boilerplate
from tillstar.llm.sharding import with_shards, with_shard_row_numbers
from tillstar.llm.suffix_dedup import remove_duplicate_substrings
from tillstar.llm.token_files import read_tokens, write_tokens
from tillstar.llm.top_k import quantize, top_inner_products
from tillstar.llm.warc import read_warc, with_originals, write_warc
from tillstar.sources.filesystem import Folder
from tillstar.sources.scratch import materialize, create_scratch_folder

PIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(Folder(spark, data_dir).pattern(f"{name}.parquet"))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir` (default: the `TOKENIZER_DIR` environment variable)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a 75% Jaccard similarity threshold."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), width=5, percent=75
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and summarize the result for each document."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), length=200
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )


def boilerplate_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in more than 5% of a source's documents and in at least five of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(
        docs, "source", max_ratio=0.05, min_pages=5, count_column="n_dropped"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained on all but the 20% `held_out` split."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = fit_language_model(docs.where("NOT held_out"))
    predictions = docs.withColumn("found", model.predict("text"))
    return predictions.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight size-balanced shards, split by language, source and length."""
    metadata = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "xxhash64(coalesce(text, '')) AS text_hash",
        "lang",
        "source",
    )
    sharded = with_shards(
        materialize(metadata),
        ["lang", "source", F.log("size")],
        "size",
        8,
        group="text_hash",
    )
    return with_shard_row_numbers(sharded).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bit-packed token files and read back each document's offset, token count and checksum."""
    scratch_dir = create_scratch_folder(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_tokens(
        docs,
        scratch_dir,
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        end_id=2,
        by_word=True,
    )
    tokens = read_tokens(spark, scratch_dir, as_bytes=True)
    return tokens.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated WARC archives and read back each page's record metadata."""
    scratch_dir = create_scratch_folder(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), scratch_dir)
    records = (
        read_warc(spark, scratch_dir)
        .withColumn("size", F.length("payload").cast("long"))
        .drop("payload", "url")
    )
    return with_originals(records, "page_id", "size").selectExpr(
        "page_id",
        "original.size AS payload_bytes",
        "payload_digest",
        "record_type",
        "IF(record_type = 'revisit', original.page_id, NULL) AS refers_to",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for every 20th embedding, after quantizing in steps of 1/64."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 64).alias("vector")
    )
    return top_inner_products(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece IDs and check whether they decode back to the original text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return sentence_pieces.encode_with_round_trip_check(
        docs, resolve_tokenizer_path(PIECE_MODEL_FILE)
    ).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a benchmark 10-gram, and summarize the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(items) AS long) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )
