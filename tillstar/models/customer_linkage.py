"""Record linkage for orders whose customer name is misspelled or matches several customers.

Candidates are all customers with a similar name. A logistic regression trained on linked orders learns to
distinguish the true customer from a random one by whether they live in the store's city, whether they had
registered by the order date, and their other orders at that store and in that year. Its odds are combined with
a prior for each edit distance to score the candidates against each other and against a guest with a similar name.

Customers who share a name have no linked orders, so they differ only by city and registration date. They are
grouped into two cohorts, in the store's city and elsewhere, with the earliest registrant as the representative.
Each order therefore has at most two rows per similar name, even if millions of customers share it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.text import match_key
from tillstar.models.learning import ModelResult, evaluate_model, fit_log_odds
from tillstar.operators.edit_distance import edit_distance_join
from tillstar.operators.joins import lookup_join, packed_join
from tillstar.operators.packing import pack_keys, text_keys, unpack_keys
from tillstar.operators.ranking import with_position
from tillstar.session import run_concurrently
from tillstar.sources.scratch import materialize, materialize_with_count
from tillstar.tables import Tables

_PROFILE_FEATURES = ("same_city", "NOT registered")
_HISTORY_FEATURES = (
    "log1p(orders)",
    "log1p(orders_that_year)",
    "log1p(orders_at_store)",
    "orders_at_store / (orders + 1)",
)
_HISTORY_COUNTS = {
    "orders": [],
    "orders_that_year": ["year"],
    "orders_at_store": ["store_id"],
}
_HELD_OUT = "pmod(xxhash64(order_id, 'held out'), 5) = 0"


def link_unresolved_orders(silver: Tables, max_edits: int = 2) -> ModelResult:
    """Predict the most likely `customer_id` and its `probability` for each unlinked order that has a name.

    `name_distance` is the edit distance between the names and `candidates` is the number of customers considered.
    Orders with no match within `max_edits` are omitted. The metrics report how often the true customer outranks
    a random one on held-out linked orders.
    """
    spark = silver["orders"].sparkSession
    orders, (customers, customer_count) = run_concurrently(
        spark,
        lambda: materialize(_prepare_orders(silver)),
        lambda: materialize_with_count(_prepare_customers(silver)),
    )
    linked = orders.where("customer_id IS NOT NULL")
    unresolved = orders.where("customer_id IS NULL AND name != ''").drop("customer_id")

    examples, candidates = run_concurrently(
        spark,
        lambda: materialize(
            _with_history(
                _build_training_examples(linked, customers, customer_count), linked
            )
        ),
        lambda: materialize(
            _with_history(
                _generate_candidates(unresolved, customers, max_edits), linked
            )
        ),
    )
    training = examples.where(f"NOT {_HELD_OUT}")
    profile_logit, full_logit = run_concurrently(
        spark,
        lambda: fit_log_odds(training, _PROFILE_FEATURES, "is_buyer"),
        lambda: fit_log_odds(
            training, _PROFILE_FEATURES + _HISTORY_FEATURES, "is_buyer"
        ),
    )

    odds = F.exp(F.when(F.col("bearers") == 1, full_logit).otherwise(profile_logit))
    predictions = _select_best_candidate(candidates.withColumn("odds", odds))
    return evaluate_model(
        "linkage model",
        predictions,
        _evaluate_accuracy(examples.where(_HELD_OUT), profile_logit, full_logit),
    )


def _prepare_orders(silver: Tables) -> DataFrame:
    """Join orders to their store's city. A null order date is treated as later than any registration."""
    cities = silver["stores"].select(
        "store_id", F.nullif(match_key("city"), F.lit("")).alias("city")
    )
    return lookup_join(silver["orders"], cities, ["store_id"]).select(
        "order_id",
        "customer_id",
        "customer_name",
        match_key(F.translate("customer_name", ",", " ")).alias("name"),
        "store_id",
        "city",
        F.year("order_date").alias("year"),
        F.expr("coalesce(order_date, DATE '9999-12-31')").alias("order_date"),
    )


def _prepare_customers(silver: Tables) -> DataFrame:
    """Customers by match keys. One without a registration date counts as always registered."""
    return silver["customers"].select(
        "customer_id",
        match_key("name").alias("known_name"),
        match_key("city").alias("home"),
        F.expr("coalesce(registration_date, DATE '0001-01-01')").alias("since"),
    )


def _build_training_examples(
    linked: DataFrame, customers: DataFrame, customer_count: int
) -> DataFrame:
    """Build a positive example (the buyer) and a negative example (sampled by order hash) per linked order."""
    negatives = with_position(
        customers.selectExpr("customer_id AS decoy"), [], ["decoy"]
    ).select("position", "decoy")
    sampled = linked.withColumn(
        "position", F.pmod(F.xxhash64("order_id"), F.lit(max(customer_count, 1))) + 1
    )
    paired = packed_join(sampled, negatives, ["position"], "inner").where(
        "decoy != customer_id"
    )

    order_cols = ["order_id", "store_id", "year"]
    examples = paired.selectExpr(
        *order_cols,
        "city",
        "order_date",
        "stack(2, customer_id, true, decoy, false) AS (customer_id, is_buyer)",
    )
    return packed_join(examples, customers, ["customer_id"], "inner").selectExpr(
        *order_cols,
        "customer_id",
        "is_buyer",
        "home <=> city AS same_city",
        "since <= order_date AS registered",
    )


def _with_history(df: DataFrame, linked: DataFrame) -> DataFrame:
    """Add the customer's linked order counts (total, same year, same store), excluding the row's own order."""
    keys = text_keys(df)
    df = pack_keys(df)
    linked = pack_keys(linked)
    for name, group_cols in _HISTORY_COUNTS.items():
        counted = lookup_join(
            df,
            linked.groupBy("customer_id", *group_cols).count(),
            ["customer_id", *group_cols],
        )
        df = counted.withColumn(
            name, F.expr("greatest(count - int(is_buyer), 0)")
        ).drop("count")
    return unpack_keys(df, keys)


def _find_similar_names(
    unresolved: DataFrame, customers: DataFrame, max_edits: int
) -> DataFrame:
    """Match each unresolved `name` to an exact `known_name`, falling back to all those within `max_edits`."""
    known = materialize(
        customers.where("known_name != ''").select("known_name").distinct()
    )
    names = materialize(
        unresolved.select("name")
        .distinct()
        .join(known, F.expr("name = known_name"), "left")
    )
    # A typo in an initial can change the order of the sorted words, so the reverse order is tried as well.
    variants = names.where("known_name IS NULL").selectExpr(
        "name",
        "explode(array(name, array_join(reverse(split(name, ' ')), ' '))) AS other",
    )
    pairs = edit_distance_join(
        known, variants.select("other").distinct(), max_edits
    ).join(variants, "other")
    fuzzy = pairs.groupBy("name", F.col("text").alias("known_name")).agg(
        F.min("distance").alias("name_distance")
    )
    return materialize(
        names.dropna().withColumn("name_distance", F.lit(0)).unionByName(fuzzy)
    )


def _generate_candidates(
    unresolved: DataFrame, customers: DataFrame, max_edits: int
) -> DataFrame:
    """Build up to two candidate cohorts per order and similar name: customers in the store's city and elsewhere."""
    stats = F.expr(
        "struct(count(*) AS size, min(struct(since, customer_id)) AS first, max(since) AS last_since)"
    )
    by_name = customers.groupBy("known_name").agg(stats.alias("anywhere"))
    by_name_city = customers.groupBy("known_name", F.col("home").alias("city")).agg(
        stats.alias("in_city")
    )

    matches = lookup_join(
        unresolved,
        _find_similar_names(unresolved, customers, max_edits),
        ["name"],
        "inner",
    )
    matches = lookup_join(
        lookup_join(matches, by_name, ["known_name"], "inner"),
        by_name_city,
        ["known_name", "city"],
    )

    def build_cohort(
        same_city: bool, cohort_col: str, size: Column, eligible_count: Column
    ) -> Column:
        return F.struct(
            F.lit(same_city).alias("same_city"),
            F.col(f"{cohort_col}.first.customer_id").alias("customer_id"),
            size.alias("people"),
            eligible_count.alias("eligible"),
        )

    city_count = F.zeroifnull("in_city.size")
    city_eligible = _estimate_registered_count("in_city")
    structs = F.array(
        build_cohort(True, "in_city", city_count, city_eligible),
        build_cohort(
            False,
            "anywhere",
            F.col("anywhere.size") - city_count,
            _estimate_registered_count("anywhere") - city_eligible,
        ),
    )
    order_cols = ["order_id", "customer_name", "store_id", "year"]
    cohorts = matches.select(
        *order_cols,
        "name_distance",
        F.col("anywhere.size").alias("bearers"),
        F.inline(structs),
    )
    return cohorts.where("people > 0").selectExpr(
        "*", "eligible > 0 AS registered", "false AS is_buyer"
    )


def _estimate_registered_count(cohort_col: str) -> Column:
    """Estimate a cohort's registrations by the order date: exact up to two customers, interpolated for more."""
    order_date = F.col("order_date")
    size = F.col(f"{cohort_col}.size")
    first = F.col(f"{cohort_col}.first.since")
    last = F.col(f"{cohort_col}.last_since")
    interpolated = 1 + F.floor(
        (size - 1) * F.datediff(order_date, first) / F.datediff(last, first)
    )
    return (
        F.when(order_date >= last, size)
        .when(order_date >= first, interpolated)
        .otherwise(0)
    )


def _select_best_candidate(candidates: DataFrame) -> DataFrame:
    """Select each order's best candidate and convert its odds to a probability that accounts for guest orders."""
    scores = candidates.groupBy("order_id", "customer_name", "name_distance").agg(
        F.sum("people").alias("candidates"),
        F.expr("sum(odds * IF(registered, eligible, people)) / sum(people)").alias(
            "mean_odds"
        ),
        F.max("odds").alias("odds"),
        F.min_by("customer_id", F.struct(-F.col("odds"), "customer_id")).alias(
            "customer_id"
        ),
    )
    scores = materialize(scores)
    # Safe to broadcast: there is one row per edit distance from 0 to `max_edits`.
    posteriors = scores.join(
        F.broadcast(_estimate_candidate_shares(scores)), "name_distance"
    ).selectExpr(
        "*",
        "share / (1 - share) * odds / candidates AS best",
        "share / (1 - share) * mean_odds AS together",
    )
    orders = posteriors.groupBy("order_id", "customer_name").agg(
        F.min(F.struct(-F.col("best"), "name_distance", "customer_id")).alias("chosen"),
        F.sum("candidates").alias("candidates"),
        (F.max("best") / (F.sum("together") + 1)).alias("probability"),
    )
    match_cols = ["chosen.customer_id", "chosen.name_distance"]
    return orders.select(
        "order_id", "customer_name", *match_cols, "candidates", "probability"
    )


def _estimate_candidate_shares(scores: DataFrame) -> DataFrame:
    """Estimate the `share` of orders placed by a candidate at each edit distance, using a grid search in 1% steps."""
    histogram = scores.groupBy(
        "name_distance", F.exp(F.round(F.log("mean_odds"), 1)).alias("mean_odds")
    ).count()
    grid = histogram.selectExpr(
        "*", "explode(transform(sequence(1, 99), percent -> percent / 100)) AS share"
    )
    fits = grid.groupBy("name_distance", "share").agg(
        F.expr(
            "sum(count * log(share * mean_odds + 1 - share)) + log(share * (1 - share))"
        ).alias("fit")
    )
    return fits.groupBy("name_distance").agg(
        F.max_by("share", F.struct("fit", "share")).alias("share")
    )


def _evaluate_accuracy(
    held_out: DataFrame, profile_logit: Column, full_logit: Column
) -> DataFrame:
    sign = F.when(F.col("is_buyer"), 1).otherwise(-1)
    margins = held_out.groupBy("order_id").agg(
        F.sum(sign * full_logit).alias("full"),
        F.sum(sign * profile_logit).alias("profile"),
    )
    return margins.selectExpr(
        "count(*) AS held_out_orders",
        "avg(sign(full) + 1) / 2 AS accuracy",
        "avg(sign(profile) + 1) / 2 AS namesake_accuracy",
    )
