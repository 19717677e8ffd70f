"""Tests for models and estimates: holdout accuracy, data leakage and determinism."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, expr, upper, when

from spokehouse.analytics.customers import summarize_customers
from spokehouse.analytics.sketches import (
    estimate_customers,
    estimate_hot_keys,
    estimate_line_values,
)
from spokehouse.functions.money import AMOUNT_TYPE
from spokehouse.models.categories import predict_categories
from spokehouse.models.demand import forecast_demand, forecast_total
from spokehouse.models.lead_time import build_order_features, predict_lead_times
from spokehouse.models.recommendations import recommend
from spokehouse.models.segments import segment_customers
from spokehouse.plans.layers import Layers
from spokehouse.plans.sales import select_sales_measures, order_month
from spokehouse.registry import all_jobs
from spokehouse.sources.scratch import materialize
from tests.properties import CHECKS
from tests.support import create_df, collect_sorted_rows

NEW_YEAR = date(2025, 1, 1)


@pytest.fixture(scope="module")
def layers(spark, data_root):
    return Layers(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="module")
def published(layers):
    return materialize(layers.orders), materialize(layers.products)


@pytest.mark.parametrize(
    "job", ["predict_missing_category", "predict_lead_time", "forecast_product_demand"]
)
def test_model_beats_baseline_given_enough_data(spark, data_root, job):
    folder = str(data_root / "sf0.01")
    result = all_jobs()[job](spark, folder).toArrow()
    assert result.num_rows >= 2000
    CHECKS[job](result, folder)


def test_category_prediction_ignores_own_label_and_text_case(published):
    _, products = published
    product_id = (
        products.where("ProductCategoryName = 'Bikes'")
        .select(F.min("ProductID"))
        .first()[0]
    )
    category = expr(f"if(ProductID = {product_id}, 'Clothing', ProductCategoryName)")
    relabeled_df = products.repartition(5).withColumns(
        {"ProductCategoryName": category, "ProductDesc": upper("ProductDesc")}
    )
    expected, actual = (
        collect_sorted_rows(
            predict_categories(df)
            .where(f"ProductID = {product_id}")
            .drop("known_category")
        )
        for df in (products, relabeled_df)
    )
    assert expected == actual


def test_holdout_ship_dates_do_not_leak_into_predictions(layers):
    def collect_predictions(headers):
        features = build_order_features(headers, layers.lines, layers.products)
        return collect_sorted_rows(
            predict_lead_times(features, NEW_YEAR).drop("actual_days")
        )

    ship_date = col("ShipDate")
    shifted_ship_date = when(ship_date < NEW_YEAR, ship_date).otherwise(
        date_add(ship_date, 40)
    )
    shifted_headers = layers.headers.repartition(5).withColumn(
        "ShipDate", shifted_ship_date
    )
    assert collect_predictions(shifted_headers) == collect_predictions(layers.headers)


def test_lead_time_prediction_handles_zero_or_one_training_order(layers):
    features = materialize(
        build_order_features(layers.headers, layers.lines, layers.products)
    )
    labeled_df = features.where("actual_days IS NOT NULL")
    holdout_df = labeled_df.where(col("OrderDate") >= NEW_YEAR)
    train_df = labeled_df.where("year(ShipDate) = 2022")
    single_order_df = train_df.where("actual_days = 4").orderBy("SalesOrderID").limit(1)
    for df, expected_days in (
        (holdout_df, None),
        (holdout_df.union(single_order_df), 4.0),
    ):
        predictions = predict_lead_times(df, NEW_YEAR).select("predicted_days")
        assert collect_sorted_rows(predictions.distinct()) == [(expected_days,)]


def test_second_order_line_affects_lead_time_prediction(spark, layers):
    (manufactured_id,) = (
        layers.products.where("MakeFlag").select(F.min("ProductID")).first()
    )
    (purchased_id,) = (
        layers.products.where("NOT MakeFlag").select(F.min("ProductID")).first()
    )
    headers = create_df(
        spark, [(-1, NEW_YEAR), (-2, NEW_YEAR)], "SalesOrderID long, OrderDate date"
    )
    lines = create_df(
        spark,
        [
            (-1, 1, purchased_id),
            (-1, 2, purchased_id),
            (-2, 3, purchased_id),
            (-2, 4, manufactured_id),
        ],
        "SalesOrderID long, SalesOrderDetailID long, ProductID long",
    )
    features = build_order_features(
        layers.headers.unionByName(headers, allowMissingColumns=True),
        layers.lines.unionByName(lines, allowMissingColumns=True),
        layers.products,
    )
    predictions = predict_lead_times(features, NEW_YEAR).where(
        "SalesOrderID IN (-1, -2)"
    )
    assert len(set(collect_sorted_rows(predictions.select("predicted_days")))) == 2


def test_oldest_complete_year_affects_forecast():
    flat_demand = dict.fromkeys(range(-120, 0), 10)
    assert (
        forecast_total(flat_demand | {-108: 100}, 0)
        > forecast_total(flat_demand, 0)
        == 10
    )


def test_future_demand_does_not_leak_into_forecast(published):
    orders, _ = published
    with_future, without_future = (
        collect_sorted_rows(
            forecast_demand(select_sales_measures(df, order_month()), NEW_YEAR).drop(
                "actual_units"
            )
        )
        for df in (orders, orders.where(col("OrderDate") < NEW_YEAR).repartition(5))
    )
    assert with_future == without_future


def test_total_forecast_uses_seasonality_and_growth_or_falls_back_to_last_quarter():
    doubling_demand = {m: (m % 12 + 1) * 2 ** (m // 12 + 3) for m in range(-36, 0)}
    assert [
        forecast_total(doubling_demand, month) for month in range(3)
    ] == pytest.approx([8, 16, 24])
    assert forecast_total({-1: 6, -3: 3, -12: 100}, 0) == 3


def test_segments_are_independent_of_partitioning(published):
    customers = summarize_customers(
        select_sales_measures(published[0], "CustomerID", "OrderDate")
    )
    expected, actual = (
        collect_sorted_rows(segment_customers(df))
        for df in (customers, customers.repartition(5))
    )
    assert expected == actual


def test_recommendations_beat_best_seller_baseline(published):
    orders, products = published
    purchases = orders.where("OrderQty > 0").dropna(subset=["CustomerID", "ProductID"])
    is_train = col("OrderDate") < date(2025, 7, 1)
    train, holdout = (
        collect_sorted_rows(purchases.where(period).select("CustomerID", "ProductID"))
        for period in (is_train, ~is_train)
    )
    purchased = defaultdict(set)
    for customer, product in train:
        purchased[customer].add(product)
    ranking = [
        product for product, _ in Counter(product for _, product in train).most_common()
    ]
    best_sellers = {
        (c, p)
        for c in purchased
        for p in [p for p in ranking if p not in purchased[c]][:10]
    }

    sales = select_sales_measures(orders.where(is_train), "CustomerID", order_month())
    recommendations = recommend(sales, products).select("CustomerID", "ProductID")
    assert len(set(collect_sorted_rows(recommendations)) & set(holdout)) > 1.05 * len(
        best_sellers & set(holdout)
    )


def test_high_cardinality_customer_estimates_are_accurate_and_ignore_duplicates(
    spark, published
):
    lines = spark.range(200_000).selectExpr(
        "id AS CustomerID",
        "-1L AS ProductID",
        "2021 + id % 2 AS OrderYear",
        "1L AS line_count",
    )
    estimates, estimates_with_duplicates = (
        collect_sorted_rows(estimate_customers(df, published[1]).drop("line_count"))
        for df in (lines, lines.union(lines).repartition(3))
    )
    assert estimates == estimates_with_duplicates
    assert [row[-1] for row in estimates] == pytest.approx(
        [100_000, 100_000, 200_000], rel=0.03
    )


@pytest.mark.parametrize("weight", [1, 1_000_003])
def test_line_value_quantiles_on_large_input_are_accurate_and_unrounded(
    spark, published, weight
):
    min_value = Decimal("-99999999999999.9999")
    midpoint = 300_000
    positions = spark.range(2 * midpoint).selectExpr(
        f"id * 7919 % {2 * midpoint} AS position"
    )
    sales = positions.selectExpr(
        "-1L AS ProductID",
        f"cast({min_value} + position AS {AMOUNT_TYPE}) AS TotalLineExtendedPrice",
        f"if(position < {midpoint}, 1L, 2L) * {weight} AS line_count",
        "line_count AS priced_lines",
    )
    quantiles = collect_sorted_rows(estimate_line_values(sales, published[1]))
    assert len(quantiles) == 5
    for _, percentile, line_count, value in quantiles:
        position = value - min_value
        assert line_count == 3 * midpoint * weight and position == int(position)
        fraction_below = (position + max(position - midpoint, 0)) / (3 * midpoint)
        assert float(fraction_below) == pytest.approx(percentile / 100, abs=0.001)


def test_hot_keys_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = (
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 401 = 1 THEN -2 ELSE id END AS k"
    )
    df = spark.range(400_000).selectExpr(key_expr)
    ((_, key, total, estimate),) = collect_sorted_rows(estimate_hot_keys(df, "k"))
    assert (key, total) == (-1, 400_000) and abs(estimate - 2000) <= 400
