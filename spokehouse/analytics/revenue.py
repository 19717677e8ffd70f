"""Revenue reports. Nulls are grouped separately, and names are matched exactly."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    get,
    grouping_id,
    isnotnull,
    isnull,
    lag,
    lit,
    row_number,
    when,
    year,
    zeroifnull,
)

from spokehouse.functions.dates import month_index
from spokehouse.functions.money import (
    TOTAL_TYPE,
    share_of,
    sum_amounts,
    sum_amounts_or_zero,
)
from spokehouse.operators.ordered import OrderedGroups
from spokehouse.operators.ranking import top_n_per_group
from spokehouse.plans.analysis import sum_color_revenue
from spokehouse.plans.layers import Layers, Source, join_products_to_totals
from spokehouse.plans.sales import aggregate_measures, order_month, order_year
from spokehouse.registry import job

# Cube dimensions, mapped to the bit each sets in the `rolled_up` grouping id when rolled up.
_CUBE_DIMENSIONS = {"OrderYear": 4, "ProductCategoryName": 2, "Color": 1}


def rank_colors(yearly_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Rank each year's colours by revenue, with their share and lead over the next colour.

    Uses the same ordering that determines the year's top colour.
    """
    revenue = col("Revenue")
    sort_order = [revenue.isNull(), -revenue, "Color"]
    ranked = (
        OrderedGroups.of(
            sum_color_revenue(yearly_sales, products), ["OrderYear"], sort_order
        )
        .with_running_sums(year=zeroifnull(revenue), colors=lit(1))
        .with_next("next", "Revenue")
    )
    return ranked.rows().select(
        "OrderYear",
        col("colors_so_far").cast("int").alias("revenue_rank"),
        "Color",
        "line_count",
        "Revenue",
        share_of(revenue, col("year_total")).alias("revenue_share"),
        (revenue - col("next.Revenue")).cast(TOTAL_TYPE).alias("lead_over_next"),
    )


def rank_products(yearly_sales: DataFrame, products: DataFrame, n: int) -> DataFrame:
    """Return the top `n` products by revenue for each year and category."""
    sales = aggregate_measures(
        yearly_sales.dropna(subset=["ProductID"]), "OrderYear", "ProductID"
    )
    enriched_sales = join_products_to_totals(
        sales, products, ["ProductCategoryName", "ProductNumber"]
    )
    group_cols = ["OrderYear", "ProductCategoryName"]
    sort_order = [desc_nulls_last("Revenue"), "ProductID"]
    return top_n_per_group(
        enriched_sales, group_cols, sort_order, n, "revenue_rank"
    ).select(
        *group_cols, "revenue_rank", "ProductID", "ProductNumber", "units", "Revenue"
    )


def build_cube(order_subtotals: DataFrame) -> DataFrame:
    """Build a cube over year, category and colour from per-order subtotals at that grain.

    `rolled_up` is a bitmask of the rolled-up dimensions: 4 for year, 2 for category, 1 for colour.

    A distinct count inside the cube would shuffle every line eight times. Instead, each order is
    flagged once per group it belongs to. The flags are additive like revenue, so the cube can run
    on pre-aggregated totals.
    """
    order_flags = {
        f"orders_{level}": flag
        for level, flag in sorted(_first_order_row_flags().items())
    }
    cells = (
        order_subtotals.withColumns(order_flags)
        .groupBy(*_CUBE_DIMENSIONS)
        .agg(
            *[F.sum(name).alias(name) for name in ("line_count", "units", "Revenue")],
            *[count_if(name).alias(name) for name in order_flags],
        )
    )
    cube = cells.cube(*_CUBE_DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("line_count").alias("line_count"),
        array(*map(F.sum, order_flags)).alias("orders_by_level"),
        F.sum("units").alias("units"),
        sum_amounts("Revenue").alias("Revenue"),
    )
    order_count = get("orders_by_level", "rolled_up").alias("order_count")
    measures = ["line_count", order_count, "units", "Revenue"]
    return cube.select("rolled_up", *_CUBE_DIMENSIONS, *measures)


def build_monthly_trend(monthly_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute monthly revenue per category, with year-to-date totals and year-over-year growth."""
    per_product = aggregate_measures(
        monthly_sales.dropna(subset=["order_month"]), "ProductID", "order_month"
    )
    monthly_revenue = (
        join_products_to_totals(per_product, products, ["ProductCategoryName"])
        .groupBy("ProductCategoryName", "order_month")
        .agg(sum_amounts_or_zero("Revenue").alias("Revenue"))
    )
    # These window partitions have one row per month, regardless of a category's line count.
    ytd_window = Window.partitionBy("ProductCategoryName", year("order_month")).orderBy(
        "order_month"
    )
    month_window = Window.partitionBy("ProductCategoryName").orderBy(
        month_index("order_month")
    )
    prior_revenue = col("revenue_prior_year")
    return monthly_revenue.withColumns(
        {
            "revenue_ytd": F.sum("Revenue").over(ytd_window).cast(TOTAL_TYPE),
            "revenue_prior_year": F.max("Revenue").over(
                month_window.rangeBetween(-12, -12)
            ),
        }
    ).withColumn("growth", share_of(col("Revenue") - prior_revenue, prior_revenue))


def sum_margins(yearly_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate revenue, discounts, standard cost and margin per year and subcategory.

    Lines with no price or no standard cost are counted as skipped and excluded from all sums.
    """
    priced_units = when(isnotnull("Revenue"), col("units"))
    per_product = yearly_sales.groupBy("OrderYear", "ProductID").agg(
        F.sum("line_count").alias("lines"),
        F.sum("priced_lines").alias("priced_lines"),
        F.sum("Revenue").alias("Revenue"),
        F.sum(priced_units * col("UnitPriceDiscount")).alias("discount"),
        F.sum(priced_units).alias("units"),
    )

    def sum_if_cost_known(measure: str) -> Column:
        return expr(
            f"coalesce(sum({measure}) FILTER (WHERE StandardCost IS NOT NULL), 0)"
        )

    return (
        join_products_to_totals(
            per_product, products, ["ProductSubCategoryName", "StandardCost"]
        )
        .groupBy("OrderYear", "ProductSubCategoryName")
        .agg(
            sum_if_cost_known("priced_lines").alias("costed_lines"),
            (F.sum("lines") - sum_if_cost_known("priced_lines")).alias("skipped_lines"),
            sum_if_cost_known("Revenue").cast(TOTAL_TYPE).alias("Revenue"),
            sum_if_cost_known("discount").alias("discount"),
            sum_if_cost_known("units * StandardCost").alias("cost"),
        )
        .withColumn("margin", col("Revenue") - col("cost"))
        .withColumn("margin_rate", share_of(col("margin"), col("Revenue")))
    )


def rank_salespeople(yearly_sales: DataFrame) -> DataFrame:
    """Rank salespeople by yearly revenue, with order count, customer count and revenue share."""
    # Sales without a salesperson only add to the year's total, so their ids are not shuffled.
    salesperson_filter = "FILTER (WHERE SalesPersonID IS NOT NULL)"
    sales = yearly_sales.groupBy("OrderYear", "SalesPersonID").agg(
        expr(f"count(DISTINCT SalesOrderID) {salesperson_filter}").alias("order_count"),
        expr(f"count(DISTINCT CustomerID) {salesperson_filter}").alias(
            "customer_count"
        ),
        sum_amounts_or_zero("Revenue").alias("Revenue"),
    )
    ranked = (
        OrderedGroups.of(
            sales, ["OrderYear"], [isnull("SalesPersonID"), desc("Revenue")]
        )
        .with_rank("rank")
        .with_running_sums(year="Revenue")
        .where("SalesPersonID IS NOT NULL")
    )
    return ranked.rows().select(
        *sales.columns,
        col("rank").cast("int").alias("revenue_rank"),
        share_of(col("Revenue"), col("year_total")).alias("revenue_share"),
    )


@job
def color_revenue_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each year's colours by revenue, showing each colour's lead over the next."""
    layers = Layers(spark, source)
    return rank_colors(layers.sales(order_year()), layers.products)


@job
def top_products_by_category_year(
    spark: SparkSession, source: Source, n: int = 10
) -> DataFrame:
    """Rank the `n` products with the highest revenue in each category and year."""
    layers = Layers(spark, source)
    return rank_products(layers.sales(order_year()), layers.products, n)


@job
def revenue_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Report lines, orders, units and revenue by year, category and colour, with all subtotals."""
    return build_cube(
        Layers(spark, source).yearly_order_parts("ProductCategoryName", "Color")
    )


@job
def monthly_revenue_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Report each category's monthly revenue, year-to-date revenue and year-over-year growth."""
    layers = Layers(spark, source)
    return build_monthly_trend(layers.sales(order_month()), layers.products)


@job
def gross_margin_by_subcategory(spark: SparkSession, source: Source) -> DataFrame:
    """Report revenue, discounts, standard cost and gross margin by year and subcategory."""
    layers = Layers(spark, source)
    return sum_margins(layers.sales(order_year()), layers.products)


@job
def salesperson_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank salespeople by revenue within each year. Ties share a rank."""
    layers = Layers(spark, source)
    return rank_salespeople(
        layers.order_sales(order_year(), "SalesPersonID", "CustomerID")
    )


def _first_order_row_flags() -> dict[int, Column]:
    """Return a flag per cube level that is true for each order's first row in a group.

    Every subset of the three dimensions is a prefix of one of their rotations, so three sorts cover
    all eight levels. An order has at most one row per cube cell, regardless of its line count.
    """
    dimensions = list(_CUBE_DIMENSIONS)
    flags = {}
    for rotation in (dimensions[n:] + dimensions[:n] for n in range(len(dimensions))):
        order_window = Window.partitionBy("SalesOrderID").orderBy(*rotation)
        level = sum(_CUBE_DIMENSIONS.values())
        is_group_start = row_number().over(order_window) == 1
        flags[level] = is_group_start
        for dimension in rotation:
            level -= _CUBE_DIMENSIONS[dimension]
            is_group_start |= (
                ~lag(dimension).over(order_window).eqNullSafe(col(dimension))
            )
            flags[level] = is_group_start
    return flags
