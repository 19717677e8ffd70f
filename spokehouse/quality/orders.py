"""Quality checks on published orders: expectations, and line count and revenue reconciliation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, explode, inline, isnull, zeroifnull

from spokehouse.concurrency import run_concurrently
from spokehouse.datasets import HEADERS, PRODUCTS
from spokehouse.functions.money import TOTAL_TYPE
from spokehouse.operators.joins import flag_key_matches
from spokehouse.plans.layers import Layers, Source
from spokehouse.plans.sales import (
    aggregate_measures,
    count_headers,
    add_line_measures,
    order_year,
)
from spokehouse.registry import job
from spokehouse.sources.scratch import materialize
from spokehouse.sources.warehouse import Warehouse

FAILED_LINES = "quality_failed_order_lines"

# SQL predicates that every published line should satisfy. A null result counts as unknown.
ORDER_EXPECTATIONS = {
    "quantity_positive": "OrderQty > 0",
    "price_positive": "UnitPrice > 0",
    "discount_within_price": (
        "if(UnitPrice IS NULL, NULL, UnitPriceDiscount BETWEEN 0 AND UnitPrice)"
    ),
    "ship_not_before_order": "ShipDate >= OrderDate",
    "freight_not_negative": "TotalOrderFreight >= 0",
    "order_date_present": "OrderDate IS NOT NULL",
}


def find_failures(df: DataFrame, expectations: Mapping[str, str]) -> DataFrame:
    """Return rows that fail any expectation, listing the failed names in `failed_expectations`."""
    names = ", ".join(
        f"if(NOT ({expr}), '{name}', NULL)" for name, expr in expectations.items()
    )
    failed_df = df.where(" OR ".join(f"NOT ({expr})" for expr in expectations.values()))
    return failed_df.withColumn(
        "failed_expectations", F.expr(f"array_compact(array({names}))")
    )


def count_expectation_results(
    df: DataFrame, expectations: Mapping[str, str]
) -> DataFrame:
    """Count the passed, failed and unknown rows for each expectation in a single scan."""
    agg_exprs = [
        f"""struct('{name}' AS expectation, count_if({expr}) AS passed_rows,
                   count_if(NOT ({expr})) AS failed_rows,
                   count_if(({expr}) IS NULL) AS unknown_rows)"""
        for name, expr in expectations.items()
    ]
    return df.selectExpr(f"array({', '.join(agg_exprs)}) AS tallies").select(
        inline("tallies")
    )


def reconcile(
    products: DataFrame, headers: DataFrame, lines: DataFrame, yearly_sales: DataFrame
) -> DataFrame:
    """Reconcile lines and revenue: `stored` - `dropped` + `multiplied` should equal `published`.

    The first three are derived from the store tables and the rest from the published sales, so a
    mismatch indicates that a saved publish table is stale or corrupt.
    """
    per_order = aggregate_measures(add_line_measures(lines), HEADERS.key)
    with_header_counts = per_order.join(count_headers(headers), HEADERS.key, "left")
    stored = aggregate_measures(
        with_header_counts, zeroifnull("copies").alias("headers")
    )
    stored_weights = {
        "stored": "1",
        "dropped": "int(headers = 0)",
        "multiplied": "greatest(headers - 1, 0)",
    }

    per_product = aggregate_measures(
        yearly_sales, PRODUCTS.key, isnull("OrderYear").alias("is_undated")
    )
    published = flag_key_matches(per_product, products, [PRODUCTS.key], "has_product")
    published_weights = {
        "published": "1",
        "published_without_product": "int(NOT has_product)",
        "published_without_year": "int(is_undated)",
    }
    return _compute_weighted_totals(stored, stored_weights).unionByName(
        _compute_weighted_totals(published, published_weights)
    )


@job
def order_expectations(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate the published lines against the declared expectations and save those that fail."""
    warehouse = warehouse or Warehouse.scratch(spark)
    orders = Layers(spark, source).orders
    _, results = run_concurrently(
        spark,
        lambda: warehouse.overwrite(
            FAILED_LINES, find_failures(orders, ORDER_EXPECTATIONS)
        ),
        lambda: materialize(count_expectation_results(orders, ORDER_EXPECTATIONS)),
    )
    failed_orders = (
        warehouse.read(FAILED_LINES)
        .select(explode("failed_expectations").alias("expectation"), HEADERS.key)
        .groupBy("expectation")
        .agg(count_distinct(HEADERS.key).alias("failed_orders"))
    )
    return results.join(failed_orders, "expectation", "left").fillna(0, "failed_orders")


@job
def layer_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile line counts and revenue between the store and publish layers."""
    layers = Layers(spark, source)
    sales = layers.sales(order_year())
    return reconcile(layers.typed(PRODUCTS), layers.headers, layers.lines, sales)


def _compute_weighted_totals(
    subtotals: DataFrame, weights: Mapping[str, str]
) -> DataFrame:
    """Return one row of totals per measure, weighting each subtotal by its SQL in `weights`."""
    agg_exprs = [
        f"""struct('{measure}' AS measure,
                   coalesce(sum(line_count * {weight}), 0) AS line_count,
                   coalesce(sum((line_count - priced_lines) * {weight}), 0) AS unpriced_count,
                   cast(coalesce(sum(Revenue * {weight}), 0) AS {TOTAL_TYPE}) AS Revenue)"""
        for measure, weight in weights.items()
    ]
    totals = subtotals.selectExpr(f"array({', '.join(agg_exprs)}) AS measures")
    return totals.select(inline("measures"))
