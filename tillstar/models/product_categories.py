"""Category classifier trained on catalogue titles, for uncategorised products and unmatched order line titles.

The model is a decision list (Yarowsky 1994). Each feature (`clue`), a word or character 4-gram, predicts the
most common category among titles that contain it, and a title is classified by its most reliable feature. A
product's noun therefore outweighs its brand and size, and the n-grams tolerate typos. The model is a table with
one row per feature, so neither the vocabulary nor the set of categories has to fit on one machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.text import match_key
from tillstar.models.learning import ModelResult, evaluate_model
from tillstar.operators.dedup import keep_first
from tillstar.operators.joins import lookup_join
from tillstar.sources.scratch import materialize
from tillstar.tables import Tables

# Keys are hashes, so their first hex digit gives a deterministic holdout of 3/16 of the products.
_HELD_OUT_DIGITS = ("0", "1", "2")

# Lower bound of the Wilson score interval (z = 2), so that 30 of 32 titles ranks above 2 of 2.
_RELIABILITY = (
    "(agreeing + 2 - 2 * sqrt(agreeing * (1 - agreeing / titles) + 1)) / (titles + 4)"
)

# Lookaheads allow overlapping matches. Words in the title must be delimited by single spaces.
_WORD_PATTERN = "(?=( [^ ]+ ))"
_CHAR_NGRAM_PATTERN = "(?=(.[^ ][^ ].))"


def predict_categories(silver: Tables) -> ModelResult:
    """Return a `predicted_category` for every title match key in the catalogue or on an order line."""
    titles = materialize(_prepare_titles(silver))
    features = _with_features(titles)
    matched_rules = lookup_join(
        features.select("match_key", "clue"),
        _learn_rules(features.where("split = 'train'")),
        ["clue"],
        "inner",
    )
    best_category = F.min_by("verdict", F.struct(-F.col("reliability"), "verdict"))
    classified = matched_rules.groupBy("match_key").agg(
        best_category.alias("predicted_category")
    )

    predictions = materialize(titles.join(classified, "match_key", "left"))
    accuracy = predictions.where("split = 'test'").selectExpr(
        "count(*) AS test_titles",
        "avg(int(category <=> predicted_category)) AS accuracy",
    )
    return evaluate_model("category model", predictions, accuracy)


def _prepare_titles(silver: Tables) -> DataFrame:
    """Return each distinct `match_key` with the `category` of its first product, if any, and its `split`."""
    products = silver["products"].select(
        match_key("title").alias("match_key"),
        "product_id",
        F.nullif("category", F.lit("")).alias("category"),
    )
    line_titles = silver["order_items"].select("product_title").distinct()
    line_keys = line_titles.select(
        match_key("product_title").alias("match_key")
    ).distinct()
    titles = keep_first(products, ["match_key"], "product_id").join(
        line_keys, "match_key", "full"
    )

    is_held_out = F.substring("product_id", 1, 1).isin(*_HELD_OUT_DIGITS)
    split = (
        F.when(F.isnull("category"), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train")
    )
    return titles.where("match_key != ''").select(
        "match_key", "category", split.alias("split")
    )


def _with_features(titles: DataFrame) -> DataFrame:
    """Explode titles into distinct features. All share an empty feature, which learns the most common category."""
    padded = F.concat(
        F.lit(" "), F.regexp_replace("match_key", r"[^\p{L}\p{N}]+", " "), F.lit(" ")
    )
    tokens = [
        F.regexp_extract_all(padded, F.lit(pattern))
        for pattern in (_WORD_PATTERN, _CHAR_NGRAM_PATTERN)
    ]
    return titles.withColumn(
        "clue", F.explode(F.array_distinct(F.concat(F.lit([""]), *tokens)))
    )


def _learn_rules(labelled_features: DataFrame) -> DataFrame:
    """Learn one rule per feature: its most common category (`verdict`) and a `reliability` score."""
    counts = labelled_features.groupBy("clue", "category").count()
    rules = counts.groupBy("clue").agg(
        F.sum("count").alias("titles"),
        F.max("count").alias("agreeing"),
        F.min_by("category", F.struct(-F.col("count"), "category")).alias("verdict"),
    )
    return rules.select("clue", "verdict", F.expr(_RELIABILITY).alias("reliability"))
