"""Top-N recommendations of products that a customer has not bought yet.

Customer preferences are modelled as a Dirichlet-multinomial over categories, and a product's score is its buyer
count times the customer's lift for its category. The ranking within a category is therefore the same for everyone,
and categories that a customer never bought from follow the overall best-seller ranking. Taking the first N
unpurchased products from each ranking (`shelf`) finds the exact top N without scoring every customer against the
whole catalogue.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.analytics.star import dated_sales, join_dimension
from tillstar.models.learning import ModelResult, evaluate_model
from tillstar.operators.joins import size_aware_join, estimate_partition_count
from tillstar.operators.packing import pack_keys, text_keys, unpack_keys
from tillstar.operators.ranking import top_rows, with_running_totals
from tillstar.session import map_concurrently
from tillstar.sources.scratch import materialize, materialize_with_count
from tillstar.tables import Tables, union_by_name

_PURCHASE_KEY = ["customer_id", "product_id"]
_ALL_CATEGORIES = "all"
_CANDIDATES_PER_TASK = 500_000
_PRIOR_PURCHASES_RANGE = (1.0, 100.0)


def recommend(gold: Tables, cutoff: date, top_n: int = 10) -> ModelResult:
    """Recommend the `top_n` unpurchased products to each customer with a purchase before `cutoff`.

    Purchases on or after `cutoff` are used only for evaluation against a best-seller baseline.
    """
    spark = gold["fact_sales"].sparkSession
    keys = text_keys(gold["fact_sales"])
    purchases, purchase_count = materialize_with_count(_first_purchases(gold, cutoff))
    history = purchases.where("in_history")
    exploded = history.select(
        *_PURCHASE_KEY,
        F.explode(F.array("shelf", F.lit(_ALL_CATEGORIES))).alias("shelf"),
    )
    ranks, rank_count = materialize_with_count(_rank_products_by_category(exploded))
    profiles, profile_count = materialize_with_count(
        _summarise_owned_products(
            size_aware_join(exploded, ranks, ["shelf", "product_id"], rank_count), top_n
        )
    )

    def select_top_products(strategy: tuple[DataFrame, Column]) -> DataFrame:
        df, score = strategy
        # Repartition by customer before exploding, so that the candidates need no shuffle.
        candidate_ranks = _repartition_by_customer(
            df, profile_count * top_n
        ).withColumn("place", F.explode("free_places"))
        candidates = size_aware_join(
            candidate_ranks, ranks, ["shelf", "place"], rank_count
        )
        scored = candidates.groupBy(*_PURCHASE_KEY).agg(F.max(score).alias("score"))
        top_products = top_rows(
            scored, ["customer_id"], [F.desc("score"), "product_id"], top_n
        )
        return materialize(top_products.select("customer_id", "position", "product_id"))

    is_overall = F.col("shelf") == _ALL_CATEGORIES
    buyers = F.col("buyers")
    lift = F.when(is_overall, 1).otherwise(
        1 + F.col("owned") * _fit_preference_weight(profiles) / F.col("sold_total")
    )
    personalised = (profiles, buyers * lift)
    baseline = (profiles.where(is_overall), buyers)
    recommendations, best_sellers = map_concurrently(
        spark, select_top_products, [personalised, baseline]
    )
    hits = _count_hits(
        purchases, recommendations, best_sellers, purchase_count + profile_count * top_n
    )
    return evaluate_model(
        "recommendations",
        unpack_keys(recommendations, {"customer_id"}.intersection(keys)),
        hits,
    )


def _first_purchases(gold: Tables, cutoff: date) -> DataFrame:
    """Return one row per packed customer key and product, with `shelf` and `in_history` (bought before `cutoff`)."""
    sales = dated_sales(gold).where("customer_id IS NOT NULL")
    purchases = (
        pack_keys(sales)
        .groupBy(*_PURCHASE_KEY)
        .agg((F.min("full_date") < cutoff).alias("in_history"))
    )
    purchases = unpack_keys(purchases, text_keys(sales.select("product_id")))
    return join_dimension(
        purchases,
        gold,
        "dim_product",
        shelf="concat('category ', coalesce(category, ''))",
    )


def _repartition_by_customer(df: DataFrame, expanded_row_count: int) -> DataFrame:
    """Repartition by customer, using enough partitions for the expanded rows to fit in memory."""
    num_partitions = max(
        estimate_partition_count(df), expanded_row_count // _CANDIDATES_PER_TASK
    )
    return df.repartition(num_partitions, "customer_id")


def _summarise_owned_products(ranked: DataFrame, top_n: int) -> DataFrame:
    """Return the `owned` count and the `top_n` unpurchased ranks (`free_places`) per customer and `shelf`."""
    partitioned = ranked.select(
        "customer_id", "shelf", F.col("place").cast("int")
    ).repartition("customer_id")
    owned_ranks = partitioned.groupBy("customer_id", "shelf").agg(
        F.collect_list("place").alias("taken")
    )
    unowned = F.slice(
        F.array_except(F.sequence(F.lit(1), F.size("taken") + top_n), "taken"), 1, top_n
    )
    return owned_ranks.select(
        "customer_id",
        "shelf",
        F.size("taken").alias("owned"),
        unowned.alias("free_places"),
    )


def _rank_products_by_category(purchases: DataFrame) -> DataFrame:
    """Rank products by `buyers` within each `shelf`, adding the rank (`place`) and the group total (`sold_total`)."""
    buyer_counts = purchases.groupBy("shelf", "product_id").agg(
        F.count("*").alias("buyers")
    )
    order_by = [F.desc("buyers"), "product_id"]
    return with_running_totals(
        buyer_counts, ["shelf"], order_by, place=F.lit(1), sold=F.col("buyers")
    )


def _fit_preference_weight(profiles: DataFrame) -> float:
    """Estimate the weight of a customer's own purchase relative to a purchase by another customer.

    Uses the method of moments: the more often two purchases by the same customer share a category, compared with
    two random purchases, the weaker the population prior.
    """
    by_category = profiles.where(F.col("shelf") != _ALL_CATEGORIES).withColumn(
        "owned", F.col("owned").cast("double")
    )
    customers = by_category.groupBy("customer_id").agg(
        F.expr(
            "try_divide(sum(owned * (owned - 1)), sum(owned) * (sum(owned) - 1))"
        ).alias("agreement")
    )
    categories = by_category.groupBy("shelf").agg(F.sum("owned").alias("sold"))
    moments = categories.selectExpr(
        "coalesce(sum(sold), 0)", "sum(sold * sold) / pow(sum(sold), 2)"
    )
    purchase_count, expected, observed = moments.select(
        "*", customers.agg(F.avg("agreement")).scalar()
    ).first()

    min_prior, max_prior = _PRIOR_PURCHASES_RANGE
    if observed is None or observed <= expected:
        return purchase_count / max_prior
    # Round so that floating-point summation order across tasks cannot affect ties between products.
    return purchase_count / round(
        min(max((1 - observed) / (observed - expected), min_prior), max_prior), 2
    )


def _count_hits(
    purchases: DataFrame,
    recommendations: DataFrame,
    best_sellers: DataFrame,
    max_rows: int,
) -> DataFrame:
    """Count returning customers who bought a new product, and how many bought a recommended or baseline product."""
    roles = {
        "IF(in_history, 'earlier', 'later')": purchases,
        "'offered'": recommendations,
        "'popular'": best_sellers,
    }
    tagged = union_by_name(
        df.selectExpr(*_PURCHASE_KEY, f"{role} AS role") for role, df in roles.items()
    )
    flags = [
        F.bool_or(F.col("role") == role).alias(role)
        for role in ("earlier", "later", "offered", "popular")
    ]
    products = (
        _repartition_by_customer(tagged, max_rows).groupBy(*_PURCHASE_KEY).agg(*flags)
    )
    customers = products.groupBy("customer_id").agg(
        F.expr("bool_or(earlier) AND bool_or(later)").alias("returned"),
        F.expr("bool_or(later AND offered)").alias("hit"),
        F.expr("bool_or(later AND popular)").alias("popularity_hit"),
    )
    return customers.where("returned").selectExpr(
        "count(*) AS customers",
        "count_if(hit) AS hits",
        "count_if(popularity_hit) AS popularity_hits",
    )
