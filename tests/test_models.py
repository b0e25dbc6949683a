"""Recompute the models' holdout metrics independently and check for data leakage."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import create_df, collect_tuples
from tillstar.models.behaviour_clusters import behaviour_clusters
from tillstar.models.customer_linkage import link_unresolved_orders
from tillstar.models.demand_forecast import forecast_weekly_lines
from tillstar.models.product_categories import predict_categories
from tillstar.models.recommendations import recommend
from tillstar.models.repeat_purchase import predict_repeat_purchases
from tillstar.plans.warehouse import OnViolation, Run, Warehouse
from tillstar.queries import models
from tillstar.sources.feeds import read_feeds


@pytest.fixture(scope="module")
def warehouse(spark, data_root, tmp_path_factory) -> Warehouse:
    sample_warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    sample_warehouse.refresh(
        read_feeds(spark, str(data_root / "sf0.1")), Run(OnViolation.REPORT)
    )
    return sample_warehouse


@pytest.fixture(scope="module")
def silver(warehouse):
    return warehouse.silver.read()


@pytest.fixture(scope="module")
def gold(warehouse):
    return warehouse.gold.read()


def filter_sales_before(gold, cutoff: date):
    return {
        **gold,
        "fact_sales": gold["fact_sales"].where(f"date_key < {cutoff:%Y%m%d}"),
    }


def test_repeat_purchase_probabilities(silver):
    cutoff = date(2024, 10, 1)
    orders_df = silver["orders"]
    result = predict_repeat_purchases(orders_df, cutoff)
    predictions_pdf = (
        result.predictions.toPandas().set_index("customer_id").sort_index()
    )

    orders_pdf = orders_df.select("customer_id", "order_date").dropna().toPandas()
    assert (
        predictions_pdf.past_orders.to_dict()
        == orders_pdf[orders_pdf.order_date < cutoff]
        .customer_id.value_counts()
        .to_dict()
    )
    holdout_pdf = orders_pdf[orders_pdf.order_date.between(cutoff, date(2024, 12, 31))]
    assert (
        predictions_pdf.returned == predictions_pdf.index.isin(holdout_pdf.customer_id)
    ).all()

    num_positive = predictions_pdf.returned.sum()
    num_negative = (~predictions_pdf.returned).sum()
    auc = (
        predictions_pdf.probability.rank()[predictions_pdf.returned].mean()
        - (num_positive + 1) / 2
    ) / num_negative
    assert (
        result.metrics["auc"] == pytest.approx(auc)
        and auc > result.metrics["recency_auc"] > 0.5
    )
    assert (
        (predictions_pdf.probability - predictions_pdf.returned) ** 2
    ).mean() == pytest.approx(result.metrics["squared_error"])
    assert result.metrics["squared_error"] < predictions_pdf.returned.var(ddof=0)

    train_orders_df = orders_df.where(F.col("order_date") < cutoff)
    train_only_predictions_df = predict_repeat_purchases(
        train_orders_df, cutoff
    ).predictions.orderBy("customer_id")
    assert np.allclose(
        train_only_predictions_df.toPandas().probability,
        predictions_pdf.probability,
        rtol=0,
        atol=1e-9,
    )


def test_recommendations(gold):
    cutoff = date(2024, 7, 1)
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for customer, product, date_key in collect_tuples(
        gold["fact_sales"].select("customer_id", "product_id", "date_key").dropna()
    ):
        (train_purchases if date_key < 20240701 else holdout_purchases)[customer].add(
            product
        )
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    result = recommend(gold, cutoff)
    rows = sorted(collect_tuples(result.predictions))
    recommendations = defaultdict(list)
    for customer, position, product in rows:
        recommendations[customer].append(product)
        assert (
            position == len(recommendations[customer])
            and product in buyer_counts
            and product not in train_purchases[customer]
        )
    assert {
        customer: len(set(products)) for customer, products in recommendations.items()
    } == dict.fromkeys(train_purchases, 10)

    def recommend_by_popularity(customer: str) -> list[str]:
        purchased = train_purchases[customer]
        return [
            product
            for product in best_sellers[: len(purchased) + 10]
            if product not in purchased
        ][:10]

    assert result.metrics == {
        "customers": sum(
            bool(holdout_purchases[customer] - purchased)
            for customer, purchased in train_purchases.items()
        ),
        "hits": sum(
            not holdout_purchases[customer].isdisjoint(recommendations[customer])
            for customer in train_purchases
        ),
        "popularity_hits": sum(
            not holdout_purchases[customer].isdisjoint(
                recommend_by_popularity(customer)
            )
            for customer in train_purchases
        ),
    }
    assert result.metrics["hits"] > 1.1 * result.metrics["popularity_hits"]
    assert (
        sorted(
            collect_tuples(
                recommend(filter_sales_before(gold, cutoff), cutoff).predictions
            )
        )
        == rows
    )


def test_behaviour_clusters(gold):
    result = behaviour_clusters(gold)
    predictions_pdf = result.predictions.toPandas()
    log_features = np.log1p(
        predictions_pdf[["recency_days", "order_count", "spending"]].astype(float)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    residuals = scaled_features - scaled_features.groupby(
        predictions_pdf.cluster
    ).transform("mean")
    unexplained_variance_ratio = (residuals**2).sum().sum() / (
        scaled_features**2
    ).sum().sum()
    assert (
        set(predictions_pdf.cluster) == set(range(5))
        and predictions_pdf.recency_days.min() == 0
    )
    assert (
        result.metrics["unexplained_share"] == pytest.approx(unexplained_variance_ratio)
        and unexplained_variance_ratio < 0.35
    )


def test_product_categories(silver):
    result = predict_categories(silver)
    predictions_pdf = result.predictions.orderBy("match_key").toPandas()
    holdout_pdf = predictions_pdf[predictions_pdf.split == "test"]
    assert result.metrics["accuracy"] == pytest.approx(
        (holdout_pdf.category == holdout_pdf.predicted_category).mean()
    )
    assert result.metrics["accuracy"] > 0.85 and len(holdout_pdf) > 500
    assert set(predictions_pdf.predicted_category) <= set(
        predictions_pdf[predictions_pdf.split == "train"].category
    )

    relabelled_df = silver["products"].withColumn(
        "category", F.expr("IF(product_id < '3', 'Leaked', category)")
    )
    relabelled_predictions_pdf = (
        predict_categories({**silver, "products": relabelled_df})
        .predictions.orderBy("match_key")
        .toPandas()
    )
    assert relabelled_predictions_pdf.predicted_category.equals(
        predictions_pdf.predicted_category
    )


def test_demand_forecast(gold):
    start = date(2024, 10, 7)
    result = forecast_weekly_lines(gold, start)
    forecast_pdf = result.predictions.orderBy("category", "week_start").toPandas()
    categorised_sales_df = gold["fact_sales"].join(
        gold["dim_product"].where("category IS NOT NULL"), "product_id", "left_semi"
    )
    assert (
        forecast_pdf.actual_lines.sum()
        == categorised_sales_df.where("date_key BETWEEN 20241007 AND 20241229").count()
    )
    assert set(forecast_pdf.groupby("category").size()) == {12} and {
        day.weekday() for day in forecast_pdf.week_start
    } == {0}
    assert (
        forecast_pdf.forecast_lines - forecast_pdf.actual_lines
    ).abs().sum() < 0.7 * result.metrics["flat_absolute_error"]

    train_only_result = forecast_weekly_lines(filter_sales_before(gold, start), start)
    train_only_forecast_pdf = train_only_result.predictions.orderBy(
        "category", "week_start"
    ).toPandas()
    assert train_only_forecast_pdf.forecast_lines.equals(forecast_pdf.forecast_lines)


def test_linkage_matches_misspelled_names_to_customers(silver):
    # Inject typos: for about 10% of resolved orders, null out customer_id and drop the name's third character.
    typo_condition = "customer_id IS NOT NULL AND pmod(xxhash64(order_id), 10) = 0"
    ground_truth = dict(
        collect_tuples(
            silver["orders"].where(typo_condition).select("order_id", "customer_id")
        )
    )
    orders_df = silver["orders"].withColumns(
        {
            "customer_name": F.expr(
                f"IF({typo_condition}, overlay(customer_name, '', 3, 1), customer_name)"
            ),
            "customer_id": F.expr(f"IF({typo_condition}, NULL, customer_id)"),
        }
    )
    result = link_unresolved_orders({**silver, "orders": orders_df})
    predictions_pdf = result.predictions.toPandas()
    assert (
        predictions_pdf.order_id.is_unique
        and predictions_pdf.probability.between(0, 1).all()
    )
    assert (
        predictions_pdf.order_id.map(ground_truth) == predictions_pdf.customer_id
    ).sum() > 0.97 * len(ground_truth)
    assert (
        result.metrics["accuracy"] > 0.95 and result.metrics["namesake_accuracy"] > 0.8
    )


def test_linkage_disambiguates_same_name_customers_by_city_and_registration_date(
    spark, silver
):
    store_id, city = (
        silver["stores"].where("length(city) > 3").select("store_id", "city").first()
    )
    customers = [
        ("far", "Ann Lee", "Far", date(2019, 1, 1)),
        ("near", "Lee Ann", city, date(2023, 1, 1)),
    ]
    customers += [(f"future {i}", "Ann Lee", city, date(2030, 1, 1)) for i in range(2)]
    orders = [
        ("early", "ANN LEE", store_id, date(2022, 1, 1)),
        ("late", "Lee, Ann", store_id, date(2024, 1, 1)),
    ]
    extra_dfs = {
        "customers": create_df(
            spark,
            customers,
            "customer_id string, name string, city string, registration_date date",
        ),
        "orders": create_df(
            spark,
            orders,
            "order_id string, customer_name string, store_id string, order_date date",
        ),
    }
    combined_dfs = {
        name: silver[name].unionByName(df, allowMissingColumns=True)
        for name, df in extra_dfs.items()
    }
    predictions_df = link_unresolved_orders(
        {**silver, **combined_dfs}
    ).predictions.where("order_id IN ('early', 'late')")
    matches = collect_tuples(
        predictions_df.select("order_id", "customer_id", "candidates")
    )
    assert sorted(matches) == [("early", "far", 4), ("late", "near", 4)]


def test_linkage_prefers_frequent_customer_over_closer_name_match(spark, silver):
    store_id, city = (
        silver["stores"].where("length(city) > 3").select("store_id", "city").first()
    )
    customers = [
        ("regular", "Quorra Zwill", city, date(2019, 1, 1)),
        ("stranger", "Quora Zwil", "Far", date(2019, 1, 1)),
    ]
    orders = [
        (f"usual {day}", "regular", "Quorra Zwill", store_id, date(2024, 1, day))
        for day in range(1, 21)
    ]
    orders.append(("mistyped", None, "Quora Zwilt", store_id, date(2024, 2, 1)))
    orders_schema = "order_id string, customer_id string, customer_name string, store_id string, order_date date"
    extra_dfs = {
        "customers": create_df(
            spark,
            customers,
            "customer_id string, name string, city string, registration_date date",
        ),
        "orders": create_df(spark, orders, orders_schema),
    }
    combined_dfs = {
        name: silver[name].unionByName(df, allowMissingColumns=True)
        for name, df in extra_dfs.items()
    }
    predictions_df = link_unresolved_orders(
        {**silver, **combined_dfs}
    ).predictions.where("order_id = 'mistyped'")
    assert collect_tuples(
        predictions_df.select("customer_id", "name_distance", "candidates")
    ) == [("regular", 2, 2)]


@pytest.mark.parametrize(
    "query, sound",
    [
        (models.repeat_purchase_model, "probability BETWEEN 0 AND 1"),
        (models.product_recommendations, "position BETWEEN 1 AND 10"),
        (
            models.customer_behaviour_clusters,
            "cluster BETWEEN 0 AND 4 AND spending >= 0",
        ),
        (models.product_category_model, "predicted_category != ''"),
        (models.weekly_demand_forecast, "forecast_lines BETWEEN 0 AND 100"),
        (
            models.customer_linkage_model,
            "probability BETWEEN 0 AND 1 AND customer_id IS NOT NULL",
        ),
    ],
)
def test_models_handle_edge_case_single_sale_and_empty_feeds(
    spark, awkward_dir, single_sale_dir, empty_dir, query, sound
):
    assert set(collect_tuples(query(spark, awkward_dir).selectExpr(sound))) == {(True,)}
    assert set(collect_tuples(query(spark, single_sale_dir).selectExpr(sound))) <= {
        (True,)
    }
    assert query(spark, empty_dir).isEmpty()
