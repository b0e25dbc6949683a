"""Predict each customer's probability of ordering again in the quarter after a cutoff date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.models.learning import ModelResult, evaluate_model, fit_log_odds
from tillstar.operators.ranking import with_running_totals
from tillstar.sources.scratch import materialize

_TRAINING_QUARTERS = 4

_FEATURES = (
    "log1p(recency_days)",
    "sqrt(least(recency_days, 1500) / 365)",
    "log1p(tenure_days)",
    "log(past_orders)",
    "log1p(orders_last_quarter)",
    "log1p(orders_last_year)",
    # Expected number of orders since the last one, at the customer's historical order rate.
    "log1p((past_orders - 1) * recency_days / (tenure_days - recency_days + 30))",
    # Seasonality: the same quarter of the year as the prediction window.
    "quarters_back % 4 = 0",
)


def predict_repeat_purchases(orders: DataFrame, cutoff: date) -> ModelResult:
    """Return a `probability` and the actual outcome (`returned`) for each customer who ordered before `cutoff`.

    The model is trained on snapshots from one to four quarters earlier, whose labels all predate the cutoff.
    Later orders are used only for evaluation.
    """
    histories = materialize(_build_customer_histories(orders, cutoff))
    log_odds = fit_log_odds(histories.where("quarters_back > 0"), _FEATURES, "returned")
    scored = histories.where("quarters_back = 0").withColumn(
        "probability", 1 / (1 + F.exp(-log_odds))
    )
    predictions = scored.select("customer_id", "past_orders", "probability", "returned")
    return evaluate_model(
        "repeat purchase model", predictions, _evaluate_predictions(scored)
    )


def _build_customer_histories(orders: DataFrame, cutoff: date) -> DataFrame:
    """Build point-in-time features and a next-quarter purchase label per customer and `quarters_back` offset."""
    snapshots = (
        orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL")
        .withColumn(
            "quarters_back", F.explode(F.sequence(F.lit(0), F.lit(_TRAINING_QUARTERS)))
        )
        .withColumn("as_of", F.add_months(F.lit(cutoff), -3 * F.col("quarters_back")))
        .withColumn("age", F.datediff("as_of", "order_date"))
    )
    age = F.col("age")
    histories = snapshots.groupBy("customer_id", "quarters_back").agg(
        F.count_if(age > 0).alias("past_orders"),
        F.count_if(age.between(1, 91)).alias("orders_last_quarter"),
        F.count_if(age.between(1, 365)).alias("orders_last_year"),
        F.min(F.when(age > 0, age)).alias("recency_days"),
        F.max(age).alias("tenure_days"),
        F.bool_or((age <= 0) & (F.col("order_date") < F.add_months("as_of", 3))).alias(
            "returned"
        ),
    )
    return histories.where("past_orders > 0")


def _evaluate_predictions(scored: DataFrame) -> DataFrame:
    """Compare the Brier score with the best constant prediction, and ROC AUC with a recency baseline."""
    rankings = scored.selectExpr(
        "returned",
        "stack(2, 'model', probability, 'recency', double(-recency_days)) AS (ranking, score)",
    )
    label_counts = rankings.groupBy("ranking", "score").agg(
        F.count_if("returned").cast("double").alias("came"),
        F.count_if(~F.col("returned")).cast("double").alias("stayed_away"),
    )
    ranked = with_running_totals(
        label_counts, ["ranking"], ["score"], passed=F.col("stayed_away")
    )
    metrics = ranked.groupBy("ranking").agg(
        F.expr(
            "try_divide(sum(came * (passed - stayed_away / 2)), sum(came) * sum(stayed_away))"
        ).alias("area"),
        F.expr(
            "sum(came * pow(1 - score, 2) + stayed_away * pow(score, 2)) / sum(came + stayed_away)"
        ).alias("error"),
        F.expr("sum(came) / sum(came + stayed_away)").alias("rate"),
    )
    return metrics.selectExpr(
        "max(area) FILTER (WHERE ranking = 'model') AS auc",
        "max(area) FILTER (WHERE ranking = 'recency') AS recency_auc",
        "max(error) FILTER (WHERE ranking = 'model') AS squared_error",
        "max(rate * (1 - rate)) AS constant_squared_error",
    )
