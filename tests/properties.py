"""Property checks for jobs with no single exact result. Each takes the result and input folder."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa

from spokehouse.crosscheck import load_statements
from tests.support import assert_same_table, query, collect_sorted_rows


def _assert_expected_columns_match(result: pa.Table, expected: pa.Table) -> None:
    assert_same_table(result.select(expected.column_names), expected)


def freight_allocation(result, folder):
    sql = """WITH {{layers}}
        SELECT SalesOrderID, ProductID,
            coalesce(sum(TotalLineExtendedPrice), 0)::decimal(28,4) AS Revenue,
            coalesce(max(max(TotalOrderFreight)) OVER (PARTITION BY SalesOrderID), 0)::decimal(18,4)
                AS order_freight
        FROM published_orders GROUP BY SalesOrderID, ProductID"""
    _assert_expected_columns_match(result, query(folder, sql))
    orders = defaultdict(list)
    for order_id, _, revenue, freight, allocated in collect_sorted_rows(result):
        orders[order_id, Fraction(freight)].append(
            (Fraction(max(revenue, 0)), Fraction(allocated))
        )
    for (_, freight), allocations in orders.items():
        assert sum(allocated for _, allocated in allocations) == freight
        total_weight = sum(weight for weight, _ in allocations)
        for weight, allocated in allocations:
            expected = (
                freight * weight / total_weight
                if total_weight
                else freight / len(allocations)
            )
            assert abs(allocated - expected) <= Fraction(1, 10_000)


def approx_customers_by_category(result, folder):
    sql = """WITH {{layers}}
        SELECT ProductCategoryName, grouping(OrderYear) = 1 AS all_years, OrderYear,
            count(*) AS line_count, count(DISTINCT CustomerID) AS customers
        FROM sales WHERE CustomerID IS NOT NULL GROUP BY ProductCategoryName, ROLLUP (OrderYear)"""
    exact = query(folder, sql)
    _assert_expected_columns_match(result, exact.drop_columns("customers"))
    for (*_, estimate), (*_, exact_count) in zip(
        collect_sorted_rows(result), collect_sorted_rows(exact)
    ):
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def approx_line_value_quantiles(result, folder):
    sql = """WITH {{layers}}
        SELECT ProductCategoryName, list(TotalLineExtendedPrice ORDER BY TotalLineExtendedPrice)
        FROM sales WHERE TotalLineExtendedPrice IS NOT NULL GROUP BY ProductCategoryName"""
    values = dict(collect_sorted_rows(query(folder, sql)))
    actual_rows = collect_sorted_rows(result)
    assert [row[:2] for row in actual_rows] == [
        (c, p) for c in values for p in (25, 50, 75, 95, 99)
    ]
    for category, percentile, count, value in actual_rows:
        lower_rank = bisect_left(values[category], value)
        upper_rank = bisect_right(values[category], value)
        assert count == len(values[category]) and lower_rank < upper_rank
        assert lower_rank <= (percentile / 100 + 0.001) * count + 1
        assert upper_rank >= (percentile / 100 - 0.001) * count - 1


def approx_hot_keys(result, folder):
    for column, table in (("ProductID", "lines"), ("CustomerID", "headers")):
        sql = f"SELECT {column}, count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY ALL"
        counts = dict(collect_sorted_rows(query(folder, "WITH {{layers}} " + sql)))
        total = sum(counts.values())
        actual_rows = [
            row[1:] for row in collect_sorted_rows(result) if row[0] == column
        ]
        assert {key for key, n in counts.items() if n >= 0.005 * total} <= {
            row[0] for row in actual_rows
        }
        for key, total_rows, estimate in actual_rows:
            assert total_rows == total and counts[key] >= 0.0025 * total
            assert abs(estimate - counts[key]) <= 0.0025 * total


def consistent_order_sample(result, folder):
    sql = """WITH {{layers}}
        SELECT SalesOrderID, header_rows, count(l.SalesOrderID), count(DISTINCT p.ProductID)
        FROM (SELECT SalesOrderID, count(*) AS header_rows FROM headers GROUP BY ALL)
        LEFT JOIN lines l USING (SalesOrderID) LEFT JOIN stored_products p USING (ProductID)
        WHERE SalesOrderID IS NOT NULL GROUP BY ALL"""
    orders = collect_sorted_rows(query(folder, sql))
    sampled = collect_sorted_rows(result)
    assert len(set(sampled)) == len(sampled) and set(sampled) <= set(orders)
    assert (
        abs(len(sampled) - 0.05 * len(orders)) <= 4 * math.sqrt(0.05 * len(orders)) + 1
    )


def predict_missing_category(result, folder):
    sql = """WITH {{layers}}
        SELECT ProductID,
            if(ProductCategoryName IN ('Bikes', 'Components', 'Clothing', 'Accessories'),
                ProductCategoryName, NULL) AS known_category
        FROM published_products WHERE ProductID IS NOT NULL"""
    _assert_expected_columns_match(result, query(folder, sql))
    labelled = [
        (known, predicted)
        for _, known, predicted, _ in collect_sorted_rows(result)
        if known
    ]
    labels = {known for known, _ in labelled}
    if len(labelled) >= 2:
        assert all(
            label in labels and 0 <= confidence <= 1
            for _, _, label, confidence in collect_sorted_rows(result)
        )
    if len(labelled) >= 1000:
        assert np.mean([known == predicted for known, predicted in labelled]) >= 0.85


def predict_lead_time(result, folder):
    orders_sql = """WITH {{layers}}, spans AS (
            SELECT SalesOrderID, min(OrderDate) AS OrderDate, max(ShipDate) AS ShipDate
            FROM published_orders GROUP BY SalesOrderID)
        SELECT SalesOrderID, OrderDate, {{lead_time}} AS actual_days FROM spans WHERE """
    _assert_expected_columns_match(
        result, query(folder, orders_sql + "year(OrderDate) >= 2025")
    )
    assert all(0 <= days < math.inf for days in result["predicted_days"].to_pylist())
    if result.num_rows >= 1000:
        history = query(
            folder, orders_sql + "year(OrderDate) < 2025 AND year(ShipDate) < 2025"
        )
        median_days = np.median(history["actual_days"])
        pairs = [
            row[2:]
            for row in collect_sorted_rows(result)
            if row[2] is not None and row[2] <= 60
        ]
        actual, predicted = np.array(pairs).T
        assert (
            np.abs(actual - predicted).mean()
            <= 0.8 * np.abs(actual - median_days).mean()
        )


def forecast_product_demand(result, folder):
    sql = """WITH {{layers}}, demand AS (
            SELECT ProductID, date_trunc('month', OrderDate)::date AS month, OrderQty
            FROM published_orders WHERE ProductID IS NOT NULL AND OrderQty > 0)
        SELECT ProductID, make_date(2025, m, 1) AS forecast_month,
            sum(if(month = make_date(2025, m, 1), OrderQty, 0))::bigint AS actual_units,
            sum(if(month = DATE '2025-09-01', OrderQty, 0))::bigint AS september
        FROM demand, range(10, 13) months(m)
        GROUP BY ProductID, m HAVING min(month) < DATE '2025-10-01'"""
    expected = query(folder, sql)
    _assert_expected_columns_match(result, expected.drop_columns("september"))
    assert all(0 <= units < math.inf for units in result["forecast_units"].to_pylist())
    if result.num_rows >= 3000:
        actual, forecast = np.array([row[2:] for row in collect_sorted_rows(result)]).T
        september_units = np.array([row[3] for row in collect_sorted_rows(expected)])
        baseline_sse = min(((actual - september_units) ** 2).sum(), (actual**2).sum())
        assert ((actual - forecast) ** 2).sum() < 0.8 * baseline_sse


def customer_segments(result, folder):
    customers = query(folder, load_statements()["customer_value_scores"]).select(
        range(4)
    )
    _assert_expected_columns_match(result, customers)
    if not result.num_rows:
        return
    rows = np.array([row[1:] for row in collect_sorted_rows(result)], dtype=float)
    log_features = np.log1p(rows[:, :3].clip(min=0))
    segments = rows[:, 3].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.4 * (points**2).sum()


def product_recommendations(result, folder):
    sql = "WITH {{layers}} SELECT DISTINCT CustomerID, ProductID, product_found AND OrderQty > 0"
    history = collect_sorted_rows(query(folder, sql + " FROM sales"))
    candidates = {product for _, product, is_purchase in history if is_purchase}
    seen_products = defaultdict(set)
    for customer, product, _ in history:
        seen_products[customer].add(product)
    seen_products.pop(None, None)

    recommendations = defaultdict(list)
    for customer, rank, product, score, _ in collect_sorted_rows(result):
        assert product in candidates and product not in seen_products[customer]
        recommendations[customer].append((-score, product))
        assert rank == len(recommendations[customer])
    assert all(ranking == sorted(set(ranking)) for ranking in recommendations.values())
    expected_counts = {
        c: min(10, len(candidates) - len(products & candidates))
        for c, products in seen_products.items()
    }
    assert Counter(
        {c: len(ranking) for c, ranking in recommendations.items()}
    ) == Counter(expected_counts)


CHECKS = {
    check.__name__: check
    for check in (
        freight_allocation,
        approx_customers_by_category,
        approx_line_value_quantiles,
        approx_hot_keys,
        consistent_order_sample,
        predict_missing_category,
        predict_lead_time,
        forecast_product_demand,
        customer_segments,
        product_recommendations,
    )
}
