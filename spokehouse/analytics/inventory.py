"""Inventory planning reports: ABC classification and peak demand."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, max_by, struct, unix_date, when

from spokehouse.functions.money import share_of
from spokehouse.operators.ordered import OrderedGroups
from spokehouse.plans.layers import Layers, Source
from spokehouse.plans.sales import aggregate_measures
from spokehouse.registry import job


def classify_by_revenue(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes.

    A product's class depends on the cumulative revenue share of the products ranked above it.
    """
    per_product = aggregate_measures(sales, "ProductID").select("ProductID", "Revenue")
    with_revenue = per_product.where("ProductID IS NOT NULL AND Revenue > 0")
    ranked = OrderedGroups.of(with_revenue, [], [desc("Revenue"), "ProductID"])
    running_totals = ranked.with_running_sums(sold="Revenue", products=lit(1)).rows()

    cumulative = col("sold_so_far")
    total = col("sold_total")
    preceding_x100 = (cumulative - col("Revenue")) * 100
    abc_class = when(preceding_x100 < total * a_percent, "A").when(
        preceding_x100 < total * b_percent, "B"
    )
    return running_totals.select(
        "ProductID",
        "Revenue",
        col("products_so_far").alias("revenue_rank"),
        share_of(cumulative, total).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def find_peak_demand(
    daily_sales: DataFrame, products: DataFrame, window_days: int = 28
) -> DataFrame:
    """Find each known product's peak demand over a rolling window of `window_days` days.

    Product returns are excluded, and ties resolve to the earliest window.
    """
    demand = daily_sales.where("OrderDate IS NOT NULL AND OrderQty > 0")
    daily_demand = aggregate_measures(demand, "ProductID", "OrderDate")
    # A product has one row per day, so partition size is bounded by the date range.
    day = unix_date("OrderDate")
    rolling_window = (
        Window.partitionBy("ProductID").orderBy(day).rangeBetween(1 - window_days, 0)
    )
    peaks = (
        daily_demand.withColumn("period_units", F.sum("units").over(rolling_window))
        .groupBy("ProductID")
        .agg(
            F.sum("units").alias("total_units"),
            F.max("period_units").alias("peak_units"),
            max_by("OrderDate", struct("period_units", -day)).alias("peak_end"),
        )
    )
    shortfall = expr("if(peak_units < ReorderPoint, 0, peak_units - ReorderPoint)")
    reorder_points = products.select("ProductID", "ReorderPoint")
    return peaks.join(reorder_points, "ProductID").withColumn("shortfall", shortfall)


@job
def product_abc_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Classify products as A (the first 80% of revenue), B (up to 95%) or C."""
    return classify_by_revenue(Layers(spark, source).sales())


@job
def peak_demand_vs_reorder_point(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each product's peak 28-day demand with its reorder point."""
    layers = Layers(spark, source)
    return find_peak_demand(layers.sales("OrderDate"), layers.products)
