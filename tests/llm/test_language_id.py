"""Test the language classifier's gradients, inference on untruncated texts, and held-out accuracy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_tuples
from tests.llm.made_up_corpus import SYLLABLES, documents, generate_language_text
from tillstar.llm import queries
from tillstar.llm.kernels import gru
from tillstar.llm.language_id import (
    LanguageModel,
    TrainingConfig,
    fit_language_model,
    filter_by_language,
)

SCHEMA = "doc_id long, text string, lang string"
SMALL_TRAINING_CONFIG = TrainingConfig(sample_docs=60, updates=60)


def generate_labelled_rows() -> list[tuple]:
    doc_counts = dict.fromkeys(SYLLABLES, 8) | {"aa": 300}
    rows = [
        (seed, generate_language_text(lang, seed, 40), lang)
        for lang, count in doc_counts.items()
        for seed in range(count)
    ]
    return [
        *rows,
        *rows[:5],
        (None, None, "dd"),
        (1, "123", "dd"),
        (2, "unlabelled", None),
    ]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return fit_language_model(
        documents(spark, generate_labelled_rows(), SCHEMA), SMALL_TRAINING_CONFIG
    )


def predictions(spark, model: LanguageModel, texts: list) -> list:
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.predict("text")
    )
    return [prediction for _, prediction in sorted(collect_tuples(predictions_df))]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = gru.Weights(
        *(param.astype(np.float64) for param in gru.init_weights(3, 4, 5, rng))
    )
    windows = rng.integers(0, 6, (9, 4))
    labels = np.array([0, 2, 1, 2])
    windows[5:, 1] = gru.PAD
    _, gradient = gru.loss_and_gradient(weights, windows, labels)
    for name, param, param_grad in zip(weights._fields, weights, gradient):
        step = rng.normal(0, 1e-6, param.shape)
        step[gru.PAD :] = 0
        loss_plus, loss_minus = (
            gru.loss_and_gradient(
                weights._replace(**{name: perturbed}), windows, labels
            )[0]
            for perturbed in (param + step, param - step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (param_grad * step).sum(), rel=1e-5, abs=1e-14
        ), name


def test_gru_ignores_padding_and_is_bidirectional():
    weights = gru.init_weights(2, 4, 4, np.random.default_rng(1))
    unpadded = gru.predict_byte_probabilities(
        weights, np.array([[1, 9, 1], [2, 2, 2], [3, 3, 9]])
    )
    padded = gru.predict_byte_probabilities(
        weights, np.array([[1], [2], [3], [gru.PAD], [gru.PAD]])
    )
    assert np.allclose(padded[:3, :, 0], unpadded[:, :, 0]) and not padded[3:].any()
    assert len({round(float(value), 5) for value in unpadded[1, 0]}) == 3


def test_predict_handles_edge_case_texts(spark, model):
    duplicate_text = generate_language_text("bb", "new", 30)
    texts = [
        None,
        "",
        " 12 !?",
        duplicate_text,
        generate_language_text("cc", "new", 3),
        duplicate_text,
    ]
    actual = predictions(spark, model, texts)
    assert model.languages == ("aa", "bb", "cc")
    assert [tuple(row) for row in actual[:3]] == [("und", 0.0, {})] * 3
    assert [row.lang for row in actual[3:]] == ["bb", "cc", "bb"] and all(
        0.8 < row.score <= 1 for row in actual[3:]
    )


def test_predict_does_not_truncate_long_text(spark, model):
    prefix = generate_language_text("aa", "long", 20_000)
    body = generate_language_text("bb", "long", 60_000)
    (prediction,) = predictions(spark, model, [f"{prefix} {body}"])
    assert prediction.lang == "bb"
    assert prediction.shares["aa"] == pytest.approx(
        len(prefix) / len(f"{prefix} {body}".encode()), abs=0.03
    )


def test_model_is_independent_of_row_order_and_can_be_reloaded(spark, model, tmp_path):
    reordered_df = documents(spark, generate_labelled_rows()[::-1], SCHEMA).coalesce(1)
    fit_language_model(reordered_df, SMALL_TRAINING_CONFIG).save(
        spark, str(tmp_path / "model")
    )
    loaded_model = LanguageModel.load(spark, str(tmp_path / "model"))
    assert loaded_model.languages == model.languages and all(
        map(np.array_equal, loaded_model.weights, model.weights)
    )


def test_ties_resolve_to_first_language(spark, model):
    zero_weight_model = LanguageModel(
        model.languages, model.window, gru.Weights(*map(np.zeros_like, model.weights))
    )
    (prediction,) = predictions(spark, zero_weight_model, ["anything"])
    assert (prediction.lang, prediction.score) == ("aa", pytest.approx(1 / 3))


def test_filter_preserves_columns_and_runs_inference_once(spark, model):
    rows = [
        (None, generate_language_text("aa", "x", 30), None),
        (2, generate_language_text("bb", "x", 30), "zz"),
        (3, None, "aa"),
    ]
    docs = documents(
        spark,
        [*rows, rows[1], (4, generate_language_text("cc", "x", 30), "aa")],
        SCHEMA,
    )
    filtered_df = filter_by_language(docs, model, languages=("aa", "bb"))
    assert filtered_df.columns == docs.columns
    assert (
        filtered_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    actual = collect_tuples(
        filtered_df.select("doc_id", "lang", "score").orderBy("lang")
    )
    assert actual == [(None, "aa", "mine"), (2, "zz", "mine"), (2, "zz", "mine")]


def test_handles_empty_training_set(spark):
    untrained_model = fit_language_model(
        documents(spark, [], SCHEMA), SMALL_TRAINING_CONFIG
    )
    assert [
        row.lang for row in predictions(spark, untrained_model, ["words", None])
    ] == ["und", "und"]
    assert not predictions(spark, untrained_model, [])
    assert (
        filter_by_language(
            documents(spark, [(1, "words", None), (2, "123", None)], SCHEMA),
            untrained_model,
        ).count()
        == 1
    )


def test_held_out_accuracy(spark, generated_dir):
    labelled_df = queries.read_table(spark, generated_dir, "documents")
    predictions_df = queries.document_languages(spark, generated_dir).join(
        labelled_df, "doc_id"
    )
    accuracy_col = F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))
    metrics = {
        row[0]: row[1:]
        for row in predictions_df.groupBy("held_out")
        .agg(F.count("*"), accuracy_col)
        .collect()
    }
    assert metrics[True][0] + metrics[False][0] == labelled_df.count()
    assert metrics[True][1] > 0.97
