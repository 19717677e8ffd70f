"""Order reports: product details, totals, freight allocation and backlog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    zeroifnull,
)

from spokehouse.functions.money import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    extended_price,
    prorate,
    sum_amounts_or_zero,
)
from spokehouse.operators.joins import skew_safe_join
from spokehouse.operators.ordered import OrderedGroups, apply_group_windows
from spokehouse.plans.layers import Layers, Source, join_products
from spokehouse.plans.sales import order_year
from spokehouse.registry import job

_PRODUCT_DETAILS = [
    "ProductDesc",
    "Color",
    "ProductCategoryName",
    "ProductSubCategoryName",
]


def add_product_details(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Left join product details to published lines. Details are null unless `product_found`."""
    flagged_products = products.withColumn("product_found", lit(True))
    return join_products(
        orders, flagged_products, ["product_found", *_PRODUCT_DETAILS]
    ).select(
        "SalesOrderID",
        "SalesOrderDetailID",
        "ProductID",
        order_year(),
        "OrderQty",
        "LeadTimeInBusinessDays",
        "TotalLineExtendedPrice",
        isnotnull("product_found").alias("product_found"),
        *_PRODUCT_DETAILS,
    )


def summarize_headers(headers: DataFrame) -> DataFrame:
    """Aggregate headers, including duplicates, to one row per non-null order id.

    The publish layer repeats each line once per header row. Multiplying sums of stored lines by
    `header_rows` reproduces the published sums without the join fan-out.
    """
    return (
        headers.dropna(subset=["SalesOrderID"])
        .groupBy("SalesOrderID")
        .agg(
            count("*").alias("header_rows"),
            F.min("OrderDate").alias("OrderDate"),
            F.max("ShipDate").alias("ShipDate"),
            zeroifnull(F.max("Freight")).cast(AMOUNT_TYPE).alias("freight"),
        )
    )


def aggregate_orders(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Roll up published lines to order level, counting freight once per order."""
    line_totals = (
        lines.withColumn("price", extended_price())
        .groupBy("SalesOrderID")
        .agg(
            count("*").alias("lines"),
            count_distinct("ProductID").alias("product_count"),
            count("price").alias("priced_lines"),
            zeroifnull(F.sum("OrderQty")).alias("quantity"),
            sum_amounts_or_zero("price").alias("price"),
        )
    )
    return line_totals.join(summarize_headers(headers), "SalesOrderID").selectExpr(
        "SalesOrderID",
        "OrderDate",
        "lines * header_rows AS line_count",
        "product_count",
        "(lines - priced_lines) * header_rows AS unpriced_lines",
        "quantity * header_rows AS units",
        f"cast(price * header_rows AS {TOTAL_TYPE}) AS subtotal",
        "freight",
        f"cast(price * header_rows + freight AS {TOTAL_TYPE}) AS total_due",
    )


def allocate_freight(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Prorate each order's freight across its products by positive revenue, or evenly if none.

    A product's allocation is its cumulative share minus that of the preceding product. Rounding
    cumulative rather than individual shares makes the allocations sum exactly to the freight.
    """
    per_product = lines.groupBy("SalesOrderID", "ProductID").agg(
        sum_amounts_or_zero(extended_price()).alias("price")
    )
    orders = summarize_headers(headers).select("SalesOrderID", "header_rows", "freight")

    def add_running_sums_and_freight(groups: OrderedGroups) -> DataFrame:
        running_sums = groups.with_running_sums(
            sold=expr("greatest(price, 0)"), products=lit(1)
        )
        if groups.is_cut:
            return skew_safe_join(running_sums.rows(), orders, ["SalesOrderID"])
        return running_sums.rows().join(orders, "SalesOrderID")

    cumulative = apply_group_windows(
        per_product,
        ["SalesOrderID"],
        ["ProductID"],
        add_running_sums_and_freight,
        lines,
    )
    weighted = cumulative.selectExpr(
        "*",
        "if(sold_total > 0, greatest(price, 0), 1) AS weight",
        f"cast(if(sold_total > 0, sold_so_far, products_so_far) AS {TOTAL_TYPE}) AS so_far",
        f"cast(if(sold_total > 0, sold_total, products_total) AS {TOTAL_TYPE}) AS whole",
    )
    cumulative_freight = prorate("freight", "so_far", "whole")
    preceding_freight = prorate("freight", "so_far - weight", "whole")
    return weighted.select(
        "SalesOrderID",
        "ProductID",
        expr(f"cast(price * header_rows AS {TOTAL_TYPE}) AS Revenue"),
        col("freight").alias("order_freight"),
        (cumulative_freight - preceding_freight)
        .cast(AMOUNT_TYPE)
        .alias("allocated_freight"),
    )


def count_backlog(headers: DataFrame) -> DataFrame:
    """Count placed, closed and open orders for each day from the first order date to the last.

    An order closes on the later of its order and ship dates. Each order is modelled as two events
    rather than one row per open day, so placeholder dates do not inflate the row count.
    """
    events = (
        summarize_headers(headers)
        .where("OrderDate IS NOT NULL")
        .selectExpr(
            """stack(2, OrderDate, true, if(ShipDate < OrderDate, OrderDate, ShipDate), false)
           AS (day, is_placement)"""
        )
    )
    daily_counts = (
        events.dropna()
        .groupBy("day")
        .agg(
            count_if("is_placement").alias("placed"),
            count_if(~col("is_placement")).alias("closed"),
        )
    )
    running_totals = (
        OrderedGroups.of(daily_counts, [], ["day"])
        .with_running_sums(placed="placed", closed="closed")
        .with_next("next", "day")
        .where("placed > 0 OR placed_so_far < placed_total")
    )
    dates_until_next_event = (
        "sequence(day, if(placed_so_far < placed_total, next.day - 1, day))"
    )
    return (
        running_totals.rows()
        .withColumn("calendar_date", explode(expr(dates_until_next_event)))
        .selectExpr(
            "calendar_date",
            "if(calendar_date = day, placed, 0) AS placed_orders",
            "if(calendar_date = day, closed, 0) AS closed_orders",
            "placed_so_far - closed_so_far AS open_orders",
        )
    )


@job
def orders_with_product(spark: SparkSession, source: Source) -> DataFrame:
    """Add product details to every published line, keeping lines whose product is unknown."""
    layers = Layers(spark, source)
    return add_product_details(layers.orders, layers.products)


@job
def order_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute order totals, counting freight once per order rather than once per line."""
    layers = Layers(spark, source)
    return aggregate_orders(layers.headers, layers.lines)


@job
def freight_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each order's freight to its products by revenue, with no rounding loss."""
    layers = Layers(spark, source)
    return allocate_freight(layers.headers, layers.lines)


@job
def open_order_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Count placed, closed and open orders for each calendar day."""
    return count_backlog(Layers(spark, source).headers)
