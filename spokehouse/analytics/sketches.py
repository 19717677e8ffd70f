"""Approximate aggregations that merge fixed-size sketches instead of shuffling rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    expr,
    get,
    grouping,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    kll_sketch_merge_bigint,
    lit,
    pmod,
    posexplode,
    size,
    spark_partition_id,
    split,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from spokehouse.functions.money import AMOUNT_TYPE
from spokehouse.operators.rows import union_all
from spokehouse.plans.layers import Layers, Source, join_products
from spokehouse.plans.sales import order_year
from spokehouse.registry import job

# A Theta sketch of 2^14 entries is exact up to that many values, then has a 0.8% standard error.
_THETA_LOG_ENTRIES = 14

# At this size, the rank error of a KLL sketch is below 0.04% with 99% confidence.
_KLL_SIZE = 8_192

# With this many counters, the error of a frequent-items estimate is below 0.1% of the row count.
_TRACKED_ITEMS = 4_096

# Task sketches are first merged into this many groups, so no single task receives them all.
_MERGE_GROUPS = 64


def estimate_customers(yearly_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate distinct customers per category and year, merging sketches for `all_years` rows."""
    customer_sales = yearly_sales.dropna(subset=["CustomerID"])
    enriched_sales = join_products(customer_sales, products, ["ProductCategoryName"])
    sketches = enriched_sales.groupBy(
        "ProductCategoryName", "OrderYear", _merge_group()
    ).agg(
        F.sum("line_count").alias("lines"),
        theta_sketch_agg("CustomerID", _THETA_LOG_ENTRIES).alias("sketch"),
    )
    grouping_sets = [["ProductCategoryName", "OrderYear"], ["ProductCategoryName"]]
    merged = theta_union_agg("sketch", _THETA_LOG_ENTRIES)
    return (
        sketches.groupingSets(grouping_sets, "ProductCategoryName", "OrderYear")
        .agg(
            (grouping("OrderYear") == 1).alias("all_years"),
            F.sum("lines").alias("line_count"),
            theta_sketch_estimate(merged).alias("customer_estimate"),
        )
        .select(
            "ProductCategoryName",
            "all_years",
            "OrderYear",
            "line_count",
            "customer_estimate",
        )
    )


def estimate_line_values(
    sales: DataFrame,
    products: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate line revenue percentiles per category. Each is a value observed in that category.

    Amounts are scaled to integer units of 0.0001 before sketching to avoid rounding.
    """
    category_col = "ProductCategoryName"
    scaled_amount = (
        (col("TotalLineExtendedPrice") * 10_000).cast("bigint").alias("steps")
    )
    priced_sales = sales.where("priced_lines > 0").select(
        "ProductID", "line_count", scaled_amount
    )
    sketches = (
        join_products(priced_sales, products, [category_col])
        .groupBy(category_col, col("line_count").alias("weight"), _merge_group())
        .agg(
            F.sum("line_count").alias("lines"),
            kll_sketch_agg_bigint("steps", _KLL_SIZE).alias("sketch"),
        )
        .withColumn("sketch", _weight_sketch(col("sketch"), times=col("weight")))
    )
    merged = sketches.groupBy(category_col).agg(
        F.sum("lines").alias("line_count"),
        kll_merge_agg_bigint("sketch", _KLL_SIZE).alias("sketch"),
    )
    ranks = lit([percent / 100 for percent in percentiles])
    estimates = posexplode(kll_sketch_get_quantile_bigint("sketch", ranks))
    return merged.select(
        category_col, "line_count", estimates.alias("position", "steps")
    ).select(
        category_col,
        get(lit(list(percentiles)), "position").alias("percentile"),
        "line_count",
        expr("steps * 0.0001").cast(AMOUNT_TYPE).alias("line_value"),
    )


def estimate_hot_keys(
    df: DataFrame, column: str, min_share: float = 0.005
) -> DataFrame:
    """Find values in at least `min_share` of a column's non-null rows, with estimated row counts.

    The result may include false positives with a frequency as low as half of `min_share`.
    """
    sketches = (
        df.dropna(subset=[column])
        .groupBy(_merge_group())
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(`{column}`, {_TRACKED_ITEMS})").alias(
                "sketch"
            ),
        )
    )
    merged = sketches.groupBy(lit(column).alias("column_name")).agg(
        F.sum("rows").alias("total_rows"),
        expr(f"approx_top_k_combine(sketch, {_TRACKED_ITEMS})").alias("sketch"),
    )
    top_keys = inline(expr(f"approx_top_k_estimate(sketch, {int(2 / min_share)})"))
    return (
        merged.select(
            "column_name", "total_rows", top_keys.alias("key_value", "row_estimate")
        )
        .where(col("row_estimate") >= col("total_rows") * min_share * 0.75)
        .select("column_name", "key_value", "total_rows", "row_estimate")
    )


@job
def approx_customers_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct customers of each category, per year and over all years."""
    layers = Layers(spark, source)
    return estimate_customers(layers.sales(order_year(), "CustomerID"), layers.products)


@job
def approx_line_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate five percentiles of the line revenue in each category."""
    layers = Layers(spark, source)
    return estimate_line_values(layers.sales(), layers.products)


@job
def approx_hot_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find hot keys: products on at least 0.5% of lines, customers on at least 0.5% of orders."""
    layers = Layers(spark, source)
    tables_by_column = {"ProductID": layers.lines, "CustomerID": layers.headers}
    return union_all(
        estimate_hot_keys(df, column) for column, df in tables_by_column.items()
    )


def _merge_group() -> Column:
    return pmod(spark_partition_id(), _MERGE_GROUPS).alias("merge_group")


def _weight_sketch(sketch: Column, times: Column) -> Column:
    """Multiply the weight of each value in a KLL sketch by `times`, using double-and-add merges."""

    def double_and_add(acc: Column, bit: Column) -> Column:
        doubled = kll_sketch_merge_bigint(acc, acc)
        return when(bit == "1", kll_sketch_merge_bigint(doubled, sketch)).otherwise(
            doubled
        )

    bits = split(F.bin(times), "")
    return aggregate(F.slice(bits, 2, size(bits)), sketch, double_and_add)
