"""Weekly order lines per category, forecast as last year's level times a learned seasonal index."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.analytics.star import dated_sales, join_dimension
from tillstar.models.learning import ModelResult, evaluate_model
from tillstar.operators.calendar import explode_date_ranges
from tillstar.sources.scratch import materialize
from tillstar.tables import Tables

_YEAR_DAYS = 365.25
_LEVEL_WEEKS = 52

# Prior weights, in order lines. A category's seasonal index shrinks toward the pooled index, which shrinks toward 1.
_MIN_LINES_FOR_CATEGORY_SEASONALITY = 1_000
_MIN_LINES_FOR_SEASONALITY = 50


def forecast_weekly_lines(gold: Tables, start: date, weeks: int = 12) -> ModelResult:
    """Forecast each category's order lines for `weeks` weeks from `start`, using only earlier sales.

    The metrics compare the total absolute error with a baseline that repeats the mean of the last 52 weeks.
    """
    if not 1 <= weeks <= _LEVEL_WEEKS:
        raise ValueError(f"Can forecast 1 to {_LEVEL_WEEKS} weeks, not {weeks}.")
    sales = join_dimension(
        dated_sales(gold), gold, "dim_product", category="category"
    ).where("category IS NOT NULL")
    daily = materialize(
        _with_season_week(sales.groupBy("category", "full_date").count(), start)
    )

    held_out = daily.where("day >= 0").withColumn("week", F.expr("int(day div 7)"))
    actuals = held_out.groupBy("category", "week").agg(
        F.sum("count").alias("actual_lines")
    )
    joined = _compute_forecasts(daily.where("day < 0"), start, weeks).join(
        actuals, ["category", "week"], "left"
    )
    forecasts = materialize(joined.fillna({"actual_lines": 0}))

    errors = forecasts.selectExpr(
        "sum(abs(forecast_lines - actual_lines)) AS absolute_error",
        "sum(abs(flat_lines - actual_lines)) AS flat_absolute_error",
    )
    week_start = F.date_add(F.lit(start), F.col("week") * 7).alias("week_start")
    predictions = forecasts.select(
        "category", week_start, "actual_lines", "forecast_lines"
    )
    return evaluate_model("demand forecast", predictions, errors)


def _compute_forecasts(history: DataFrame, start: date, weeks: int) -> DataFrame:
    """Compute `forecast_lines` and the non-seasonal baseline `flat_lines` per category and zero-based `week`."""
    # Aggregate calendar days the same way as order lines, so that daily rates stay correct for a short history.
    date_range = history.agg(
        F.min("full_date").alias("first_day"),
        F.lit(start - timedelta(days=1)).alias("last_day"),
    )
    calendar = _with_season_week(explode_date_ranges(date_range), start).withColumn(
        "count", F.lit(1)
    )
    counts = _aggregate_counts(weeks)
    categories = history.groupBy("category").agg(counts.alias("own"))
    stats = categories.withColumns(
        {"days": calendar.agg(counts).scalar(), "pooled": history.agg(counts).scalar()}
    )

    def seasonal_index(counts_col: str, prior: Column, prior_weight: int) -> Column:
        observed = F.expr(f"{counts_col}.by_week[week]")
        expected = F.expr(f"{counts_col}.total / days.total * days.by_week[week]")
        return (observed + prior_weight * prior) / (expected + prior_weight)

    seasonality = seasonal_index(
        "own",
        seasonal_index("pooled", F.lit(1), _MIN_LINES_FOR_SEASONALITY),
        _MIN_LINES_FOR_CATEGORY_SEASONALITY,
    )
    return stats.withColumn(
        "week", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1)))
    ).select(
        "category",
        "week",
        (7 * F.col("own.recent") / F.col("days.recent") * seasonality).alias(
            "forecast_lines"
        ),
        (F.col("own.recent") / _LEVEL_WEEKS).alias("flat_lines"),
    )


def _with_season_week(df: DataFrame, start: date) -> DataFrame:
    """Add `day`, the offset from `start`, and `season_week`, its week in a yearly cycle anchored at `start`."""
    with_offset = df.withColumn("day", F.datediff("full_date", F.lit(start)))
    return with_offset.withColumn(
        "season_week", F.expr(f"floor(pmod(day + 0.5, {_YEAR_DAYS}) / 7)")
    )


def _aggregate_counts(weeks: int) -> Column:
    """Sum `count` into a struct of `total`, `recent` (last 52 weeks) and `by_week` (each season week to forecast)."""
    by_week = ", ".join(
        f"sum(IF(season_week = {week}, count, 0))" for week in range(weeks)
    )
    recent = f"sum(IF(day >= {-7 * _LEVEL_WEEKS}, count, 0))"
    return F.expr(
        f"struct(sum(count) AS total, {recent} AS recent, array({by_week}) AS by_week)"
    )
