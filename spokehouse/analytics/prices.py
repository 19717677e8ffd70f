"""Order line pricing reports: markdowns from list price and unit price outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from spokehouse.datasets import PRODUCTS
from spokehouse.operators.changes import (
    VERSION_COLUMNS,
    get_latest_changes,
    with_null_version,
)
from spokehouse.operators.joins import as_of_join, skew_safe_join
from spokehouse.operators.quantiles import exact_percentiles
from spokehouse.plans.layers import Layers, Source
from spokehouse.plans.store import build_store_table
from spokehouse.registry import job
from spokehouse.sources.scratch import materialize

_LINE_ID_COLUMNS = ["SalesOrderID", "SalesOrderDetailID", "ProductID"]


def add_list_prices(
    orders: DataFrame, products: DataFrame, changes: DataFrame
) -> DataFrame:
    """Add each line's list price as of the start of its order date, and its markdown.

    The stored price applies before a product's first change and to lines with no order date.
    """
    columns = ["ProductID", "ListPrice", *VERSION_COLUMNS]
    price_history = (
        with_null_version(products)
        .select(*columns)
        .unionByName(changes.select(*columns))
    )
    effective_date = expr("date(changed_at - INTERVAL 1 MICROSECOND) + 1")
    dated_history = price_history.withColumn("first_day", effective_date)
    prices = get_latest_changes(dated_history, ["ProductID", "first_day"]).selectExpr(
        "ProductID",
        "first_day",
        "update_id AS price_update_id",
        "ListPrice AS list_price",
    )
    return as_of_join(orders, prices, "ProductID", "OrderDate", "first_day").selectExpr(
        *_LINE_ID_COLUMNS,
        "OrderDate",
        "UnitPrice",
        "price_update_id",
        "list_price",
        "list_price - UnitPrice AS unit_markdown",
    )


def find_price_outliers(
    orders: DataFrame, factor: int = 3, min_peers: int = 5
) -> DataFrame:
    """Return lines priced above `median * factor` or below `median / factor` for their peer group.

    A peer group is all lines with the same product and sales channel. The exact lower median is
    used, and groups whose median is not positive are skipped.
    """
    group_cols = ["ProductID", "OnlineOrderFlag"]
    priced_lines = orders.dropna(subset=["ProductID", "UnitPrice"])
    lines = materialize(
        priced_lines.select(*_LINE_ID_COLUMNS, "OnlineOrderFlag", "UnitPrice")
    )
    median_prices = (
        exact_percentiles(lines, group_cols, "UnitPrice", [50])
        .where((col("row_count") >= min_peers) & (col("p50") > 0))
        .selectExpr(*group_cols, "p50 AS median_price", "row_count AS peer_lines")
    )
    price = col("UnitPrice")
    median = col("median_price")
    is_outlier = (price > median * factor) | (price * factor < median)
    return skew_safe_join(
        lines, median_prices, group_cols, condition=is_outlier, nulls_match=True
    )


@job
def list_price_at_order_date(spark: SparkSession, source: Source) -> DataFrame:
    """Look up each order line's list price as of its order date and compute the markdown."""
    layers = Layers(spark, source)
    # Rebuild from the loaded data: an updated store table has the latest price, not the initial one.
    initial_products = build_store_table(layers.loaded(PRODUCTS), PRODUCTS)
    return add_list_prices(layers.orders, initial_products, layers.changes(PRODUCTS))


@job
def unit_price_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Flag lines priced far from the median for their product and sales channel."""
    return find_price_outliers(Layers(spark, source).orders)
