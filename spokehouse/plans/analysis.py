"""The analysis layer: top colour by year and average lead time by category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_last,
    try_divide,
    when,
)

from spokehouse.operators.ranking import top_n_per_group
from spokehouse.plans.layers import Layers, Source, join_products_to_totals
from spokehouse.plans.sales import aggregate_measures, select_sales_measures, order_year
from spokehouse.registry import job
from spokehouse.sources.warehouse import Warehouse

TOP_COLORS = "analysis_top_color_by_year"
LEAD_TIMES = "analysis_avg_leadtime_by_category"


def sum_color_revenue(yearly_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate the sales measures by year and colour.

    Order lines with an unknown product have a null colour, and those with no date a null year.
    """
    product_totals = aggregate_measures(yearly_sales, "OrderYear", "ProductID")
    return aggregate_measures(
        join_products_to_totals(product_totals, products, ["Color"]),
        "OrderYear",
        "Color",
    )


def pick_top_colors(color_revenue: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each year's highest-revenue colour, breaking ties by ascending colour, nulls first."""
    sort_order = [desc_nulls_last("Revenue"), asc_nulls_first("Color")]
    top_colors = top_n_per_group(
        color_revenue, ["OrderYear"], sort_order, n=1, rank="_rank"
    )
    return top_colors.select("OrderYear", "Color", "Revenue", *extra_columns)


def average_lead_times(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return the mean lead time per category, weighted by line count and ignoring nulls."""
    lead_time = col("LeadTimeInBusinessDays")
    line_count = col("line_count")
    product_totals = sales.groupBy("ProductID").agg(
        F.sum(lead_time * line_count).alias("days"),
        F.sum(when(lead_time.isNotNull(), line_count)).alias("votes"),
    )
    return (
        join_products_to_totals(product_totals, products, ["ProductCategoryName"])
        .groupBy("ProductCategoryName")
        .agg(
            try_divide(F.sum("days"), F.sum("votes")).alias("AvgLeadTimeInBusinessDays")
        )
    )


def build_analyses(orders: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """Build both analysis DataFrames from the two publish tables, keyed by table name."""
    return {
        TOP_COLORS: pick_top_colors(
            sum_color_revenue(select_sales_measures(orders, order_year()), products)
        ),
        LEAD_TIMES: average_lead_times(
            select_sales_measures(orders, "LeadTimeInBusinessDays"), products
        ),
    }


def write_analysis_tables(warehouse: Warehouse) -> None:
    """Rebuild and overwrite both analysis tables from the saved publish tables."""
    layers = Layers(warehouse.spark, warehouse)
    warehouse.overwrite_all(build_analyses(layers.orders, layers.products))


def read_analysis(warehouse: Warehouse, table: str) -> DataFrame:
    """Read an analysis table, sorted by ascending year or category with nulls first."""
    df = warehouse.read(table)
    return df.orderBy(asc_nulls_first(df.columns[0]))


@job
def top_color_by_year(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save and return the product colour with the highest revenue in each year."""
    warehouse = warehouse or Warehouse.scratch(spark)
    layers = Layers(spark, source)
    revenue = sum_color_revenue(layers.sales(order_year()), layers.products)
    warehouse.overwrite(TOP_COLORS, pick_top_colors(revenue))
    return read_analysis(warehouse, TOP_COLORS)


@job
def avg_leadtime_by_category(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save and return the average lead time, in business days, of each product category."""
    warehouse = warehouse or Warehouse.scratch(spark)
    layers = Layers(spark, source)
    sales = layers.sales("LeadTimeInBusinessDays")
    warehouse.overwrite(LEAD_TIMES, average_lead_times(sales, layers.products))
    return read_analysis(warehouse, LEAD_TIMES)
