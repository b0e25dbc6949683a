"""Language identification with a byte-level bidirectional GRU.

The model is trained on a bounded sample. Inference covers every byte of every text and runs in the scan tasks. Texts
are split into windows that are processed in batches, so one long document costs no more per byte than many short
ones. Per-byte language probabilities are mean-pooled into document probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.jobs import map_column
from tillstar.llm.kernels import gru
from tillstar.llm.kernels.ragged import RaggedArray, concat_ranges, run_start_mask

UNDETERMINED = "und"

_WINDOWS_PER_BATCH = 1024
_LEARNING_RATE = 0.04
_PREDICTION_SCHEMA = "struct<lang string, score double, shares map<string, double>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters and training sample limits.

    The sample has at most `sample_docs` documents, split evenly across the `max_languages` most common labels. Each
    contributes `sample_chars` characters from a random offset. More languages need more `units` and `updates`.
    """

    sample_docs: int = 4000
    sample_chars: int = 512
    max_languages: int = 256
    window: int = 64
    embedding: int = 8
    units: int = 8
    updates: int = 200
    windows_per_update: int = 64
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. `languages` is empty if there was no usable training data."""

    languages: tuple[str, ...]
    window: int
    weights: gru.Weights

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the most likely `lang`, its mean probability as `score`, and `shares`, the fraction of
        bytes at which each language ranks highest, which helps detect mixed-language text.

        The result is `und` with a score of 0 if the text is null or has no letters, or if the model has no languages.
        Ties go to the language that sorts first. Texts are never truncated.
        """
        text = (F.col(text) if isinstance(text, str) else text).cast("string")
        valid_text = F.when(_has_letter(text) & F.lit(bool(self.languages)), text)
        return map_column(
            valid_text, partial(_predict_batch, model=self), _PREDICTION_SCHEMA
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row Parquet table. The path must not exist."""
        tensors = [(tensor.shape, tensor.ravel().tolist()) for tensor in self.weights]
        schema = "languages array<string>, window int, weights array<struct<shape array<int>, numbers array<float>>>"
        spark.createDataFrame(
            [(self.languages, self.window, tensors)], schema
        ).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        row = spark.read.parquet(path).first()
        tensors = (
            np.array(tensor.numbers, np.float32).reshape(tensor.shape)
            for tensor in row.weights
        )
        return cls(tuple(row.languages), row.window, gru.Weights(*tensors))


def fit_language_model(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a language classifier using only the text and label columns of `docs`.

    Rows with a null label or no letters are skipped, and duplicate texts count once. Sampling is based on a hash of
    the text, so the model does not depend on row order or partitioning.
    """
    input_df = docs.select(
        *(F.col(name).cast("string") for name in (text_column, label_column))
    ).toDF("text", "lang")
    sample = _sample_training_data(
        input_df.where(F.isnotnull("lang") & _has_letter(F.col("text"))), config
    )
    languages = tuple(sorted(set(sample["lang"].to_pylist())))
    rng = np.random.default_rng(config.seed)
    weights = gru.init_weights(
        max(len(languages), 1), config.units, config.embedding, rng
    )
    if len(languages) > 1:
        labels = np.array(
            [languages.index(label) for label in sample["lang"].to_pylist()]
        )
        batches = _iter_training_batches(
            RaggedArray.of_bytes(sample["text"].combine_chunks()), labels, config, rng
        )
        gru.fit(weights, batches, config.updates, _LEARNING_RATE)
    return LanguageModel(languages, config.window, weights)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: tuple[str, ...] | None = None,
    min_score: float = 0.5,
    text_column: str = "text",
    label_column: str = "lang",
) -> DataFrame:
    """Keep rows classified as one of `languages` (default: all model languages) with a score of at least `min_score`.

    Nulls in `label_column` are filled with the prediction. All other values pass through regardless of column name,
    and duplicate rows are treated identically. Rows whose text is null or has no letters are dropped. If the model
    has no languages, all remaining rows are kept.
    """
    rows_df = docs.select(
        F.struct("*").alias("row"), F.col(text_column).cast("string").alias("text")
    )
    if not model.languages:
        return rows_df.where(_has_letter(F.col("text"))).select("row.*")
    # A generator is opaque to the optimizer. Without it, Spark would run inference for both the filter and the label.
    scored_df = rows_df.select("row", F.inline(F.array(model.predict("text"))))
    is_target_language = F.col("lang").isin(
        *(model.languages if languages is None else languages)
    )
    label = F.coalesce(F.col("row")[label_column], "lang")
    filtered_df = scored_df.where(is_target_language & (F.col("score") >= min_score))
    return filtered_df.select(
        F.col("row").withField(f"`{label_column}`", label).alias("row")
    ).select("row.*")


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_training_data(labelled_df: DataFrame, config: TrainingConfig) -> pa.Table:
    """Return a sample of excerpts stratified by `lang`. Each language is downsampled before any text is shuffled."""
    lang_counts = labelled_df.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("texts")
    )
    lang_counts = lang_counts.orderBy(F.desc("texts"), "lang").take(
        config.max_languages
    )
    rates = [
        (lang, config.sample_docs / len(lang_counts) / max(num_texts, 1))
        for lang, num_texts in lang_counts
    ]
    rate_map = F.create_map(*(F.lit(item) for pair in rates for item in pair)).cast(
        "map<string, double>"
    )

    text_hash = F.xxhash64(F.lit(config.seed), "text")
    sample_key = (
        F.shiftrightunsigned(text_hash, 11)
        / 2.0**53
        / F.try_element_at(rate_map, "lang")
    )
    start = (
        F.pmod(
            text_hash, F.greatest(F.length("text") - config.sample_chars + 1, F.lit(1))
        ).cast("int")
        + 1
    )
    excerpt = F.substr("text", start, F.lit(config.sample_chars))
    sampled_df = labelled_df.where(sample_key < 1).select(
        sample_key.alias("turn"), "lang", excerpt.alias("text")
    )
    return (
        sampled_df.distinct()
        .orderBy("turn", "lang", "text")
        .limit(config.sample_docs)
        .toArrow()
    )


def _iter_training_batches(
    texts: RaggedArray,
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (windows, labels) batches from random offsets, sampling each language with equal probability."""
    sample_weights = 1 / np.bincount(labels)[labels]
    while True:
        rows = rng.choice(
            len(labels),
            config.windows_per_update,
            p=sample_weights / sample_weights.sum(),
        )
        starts = texts.offsets[rows] + rng.integers(
            np.maximum(texts.lengths[rows] - config.window, 0) + 1
        )
        yield _extract_windows(
            texts.values, starts, texts.offsets[rows + 1], config.window
        ), labels[rows]


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, text_ends: np.ndarray, window: int
) -> np.ndarray:
    indices = np.arange(window)[:, None] + starts
    return np.where(
        indices < text_ends, data.take(indices, mode="clip"), np.int16(gru.PAD)
    )


def _predict_batch(column: pa.Array, model: LanguageModel) -> pa.Array:
    texts = RaggedArray.of_bytes(column)
    prob_sums, votes = np.zeros((2, len(texts), len(model.weights.prior)))
    window_counts = -(-texts.lengths // model.window)
    rows = np.repeat(np.arange(len(texts)), window_counts)
    starts = (
        texts.offsets[rows]
        + concat_ranges(np.zeros_like(window_counts), window_counts) * model.window
    )
    for i in range(0, len(rows), _WINDOWS_PER_BATCH):
        batch_rows = rows[i : i + _WINDOWS_PER_BATCH]
        batch_starts = starts[i : i + _WINDOWS_PER_BATCH]
        windows = _extract_windows(
            texts.values, batch_starts, texts.offsets[batch_rows + 1], model.window
        )
        probabilities = gru.predict_byte_probabilities(model.weights, windows)
        is_top_language = (
            probabilities == probabilities.max(axis=1, keepdims=True)
        ) & (probabilities > 0)
        run_starts = np.flatnonzero(run_start_mask(batch_rows))
        prob_sums[batch_rows[run_starts]] += np.add.reduceat(
            probabilities.sum(axis=0).T, run_starts, dtype=np.float64
        )
        votes[batch_rows[run_starts]] += np.add.reduceat(
            is_top_language.sum(axis=0, dtype=np.int32).T, run_starts
        )

    has_text = texts.lengths > 0
    sizes = np.maximum(texts.lengths, 1)
    lang_codes = pa.array([*model.languages, UNDETERMINED])
    rows, labels = np.nonzero(votes)
    offsets = pa.array(np.searchsorted(rows, np.arange(len(texts) + 1)), pa.int32())
    columns = {
        "lang": lang_codes.take(
            np.where(has_text, prob_sums.argmax(axis=1), len(model.languages))
        ),
        "score": np.minimum(prob_sums.max(axis=1) / sizes, 1),
        "shares": pa.MapArray.from_arrays(
            offsets,
            lang_codes.take(labels),
            pa.array(votes[rows, labels] / sizes[rows]),
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
