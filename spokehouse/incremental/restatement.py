"""Restate previously reported revenue totals after order corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, zeroifnull

from spokehouse.concurrency import run_concurrently
from spokehouse.functions.money import TOTAL_TYPE
from spokehouse.incremental.orders import pending_correction
from spokehouse.operators.rows import union_all
from spokehouse.plans.analysis import TOP_COLORS, pick_top_colors, sum_color_revenue
from spokehouse.plans.layers import Layers
from spokehouse.plans.sales import (
    MEASURES,
    aggregate_measures,
    count_headers,
    join_sales,
    add_line_measures,
    order_year,
)
from spokehouse.registry import job
from spokehouse.sources.scratch import materialize
from spokehouse.sources.warehouse import Warehouse

REPORTED_REVENUE = "analysis_color_revenue"
RESTATED_REVENUE = "analysis_color_revenue_restated"


def restate(reported: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """Restate revenue by year and color as `reported - removed + added`.

    The line counts distinguish zero revenue from null revenue (no priced lines remain) and from a
    color with no remaining lines, which is dropped.
    """
    negated = removed.withColumns({measure: -col(measure) for measure in MEASURES})
    return (
        aggregate_measures(union_all([reported, negated, added]), "OrderYear", "Color")
        .where("line_count > 0")
        .withColumn("Revenue", expr("if(priced_lines > 0, Revenue, NULL)"))
    )


def compare_restated_revenue(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return revenue before and after, the difference, and top-color flags per year and color."""
    labeled_dfs = []
    for side, revenue in {"before": before, "after": after}.items():
        for df, is_top in ((revenue, False), (pick_top_colors(revenue), True)):
            label_columns = lit(side).alias("side"), lit(is_top).alias("is_top")
            labeled_dfs.append(
                df.select("OrderYear", "Color", "Revenue", *label_columns)
            )

    old_revenue, new_revenue = (
        expr(f"max(if(side = '{side}', Revenue, NULL))") for side in ("before", "after")
    )
    return (
        union_all(labeled_dfs)
        .groupBy("OrderYear", "Color")
        .agg(
            old_revenue.alias("revenue_before"),
            new_revenue.alias("revenue_after"),
            (zeroifnull(new_revenue) - zeroifnull(old_revenue))
            .cast(TOTAL_TYPE)
            .alias("revenue_change"),
            expr("bool_or(is_top AND side = 'before')").alias("top_before"),
            expr("bool_or(is_top AND side = 'after')").alias("top_after"),
        )
    )


@job
def restate_color_revenue(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save yearly revenue by color, restate it using only corrected orders, and compare the two.

    The originally reported totals stay in their own table, so reruns never apply a correction twice.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    layers = Layers(spark, data_dir)
    colors = materialize(layers.products.select("ProductID", "Color"))
    sales = layers.sales(order_year())
    _, correction = run_concurrently(
        spark,
        lambda: warehouse.overwrite(REPORTED_REVENUE, sum_color_revenue(sales, colors)),
        lambda: pending_correction(layers),
    )
    reported = warehouse.read(REPORTED_REVENUE)

    removed = _color_revenue(correction.old_headers, correction.old_lines, colors)
    added = _color_revenue(correction.new_headers, correction.new_lines, colors)
    warehouse.overwrite(RESTATED_REVENUE, restate(reported, removed, added))
    restated = warehouse.read(RESTATED_REVENUE)

    warehouse.overwrite(TOP_COLORS, pick_top_colors(restated))
    return compare_restated_revenue(reported, restated)


def _color_revenue(
    headers: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    sales = join_sales(count_headers(headers, order_year()), add_line_measures(lines))
    return sum_color_revenue(sales, products)
