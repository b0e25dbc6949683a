"""Customer segmentation by clustering on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.analytics.star import dated_order_sales, money_sum
from tillstar.models.learning import ModelResult, evaluate_model
from tillstar.sources.scratch import materialize_with_metrics
from tillstar.tables import Tables

_FEATURES = ("recency_days", "order_count", "spending")
_SCALED_FEATURES = tuple(f"{feature}_axis" for feature in _FEATURES)


def behaviour_clusters(gold: Tables, n_clusters: int = 5, seed: int = 1) -> ModelResult:
    """Assign each purchasing customer a `cluster` using k-means on log-transformed, standardised RFM features.

    The `unexplained_share` metric is the within-cluster sum of squares divided by the total sum of squares.
    """
    sales = dated_order_sales(gold).where("customer_id IS NOT NULL")
    customer_totals = sales.groupBy("customer_id").agg(
        F.unix_date(F.max("full_date")).alias("last_day"),
        F.count_distinct("order_id").alias("order_count"),
        F.greatest(money_sum("revenue"), F.lit(0)).alias("spending"),
    )
    customers, metrics = materialize_with_metrics(
        customer_totals, latest=F.max("last_day")
    )
    features = _standardise_features(
        customers.withColumn(
            "recency_days", F.lit(metrics["latest"]) - F.col("last_day")
        )
    )

    if metrics["latest"] is None:
        predictions = features.withColumn("cluster", F.lit(0))
    else:
        vectors = features.withColumn(
            "features", array_to_vector(F.array(*_SCALED_FEATURES))
        )
        # The block solver fails if there are fewer distinct points than clusters.
        k_means = KMeans(
            k=n_clusters, seed=seed, tol=1e-2, solver="row", predictionCol="cluster"
        )
        predictions = k_means.fit(vectors).transform(vectors)
    return evaluate_model(
        "behaviour clusters",
        predictions.select("customer_id", *_FEATURES, "cluster"),
        _evaluate_clusters(predictions),
    )


def _standardise_features(customers: DataFrame) -> DataFrame:
    """Add a z-score column for each log-transformed feature. Constant features are scaled to 0."""
    log_features = [F.log1p(feature) for feature in _FEATURES]
    moments = customers.select(
        *(F.array(F.avg(value), F.stddev_pop(value)) for value in log_features)
    ).first()
    return customers.withColumns(
        {
            column: (value - mean) / stddev if stddev else F.lit(0.0)
            for column, value, (mean, stddev) in zip(
                _SCALED_FEATURES, log_features, moments, strict=True
            )
        }
    )


def _evaluate_clusters(predictions: DataFrame) -> DataFrame:
    cluster_stats = predictions.groupBy("cluster").agg(
        (F.count("*") * sum(F.var_pop(column) for column in _SCALED_FEATURES)).alias(
            "inside"
        ),
        F.sum(sum(F.col(column) ** 2 for column in _SCALED_FEATURES)).alias("overall"),
    )
    return cluster_stats.selectExpr(
        "count(*) AS clusters",
        "try_divide(sum(inside), sum(overall)) AS unexplained_share",
    )
