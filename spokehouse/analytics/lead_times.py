"""Lead time reports: alternative definitions, holiday adjustment and percentiles."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_set,
    date_add,
    datediff,
    expr,
    greatest,
    least,
    lit,
    unix_date,
    when,
    zeroifnull,
)

from spokehouse.datasets import HOLIDAYS
from spokehouse.functions.dates import business_days, is_weekday, lead_time
from spokehouse.operators.quantiles import discrete_percentile
from spokehouse.plans.layers import Layers, Source, join_products_to_totals
from spokehouse.plans.sales import aggregate_measures
from spokehouse.registry import job

# Broadcast the daily holiday calendar if it has at most this many rows (about 270 years).
_MAX_BROADCAST_DAYS = 100_000


def compare_lead_time_definitions(
    dated_sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute mean lead time per category under four definitions, using lines with both dates."""
    day_after_order = date_add("OrderDate", 1)
    day_after_ship = date_add("ShipDate", 1)
    definitions = {
        "avg_from_order": lead_time(),
        "avg_to_ship": business_days(day_after_order, day_after_ship),
        "avg_both_ends": business_days("OrderDate", day_after_ship),
        "avg_calendar": greatest(datediff("ShipDate", "OrderDate"), lit(0)),
    }
    weighted_sums = [
        F.sum(days * col("line_count")).alias(name)
        for name, days in definitions.items()
    ]
    per_product = (
        dated_sales.dropna(subset=["OrderDate", "ShipDate"])
        .groupBy("ProductID")
        .agg(F.sum("line_count").alias("lines"), *weighted_sums)
    )
    means = [(F.sum(name) / F.sum("lines")).alias(name) for name in definitions]
    return (
        join_products_to_totals(per_product, products, ["ProductCategoryName"])
        .groupBy("ProductCategoryName")
        .agg(F.sum("lines").alias("line_count"), *means)
    )


def count_working_days(headers: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compute each header's lead time, the weekday holidays within it, and the net working days.

    The holiday count for a period is the difference between the cumulative counts at its end and
    start, which takes two lookups regardless of the period's length.
    """
    weekday_holidays = holidays.where(is_weekday("holiday_date")).select(
        unix_date("holiday_date").alias("day")
    )
    first_holiday, last_holiday = weekday_holidays.selectExpr(
        "coalesce(min(day), 0)", "coalesce(max(day), 0)"
    ).first()
    calendar = _cumulative_holiday_counts(weekday_holidays)
    if last_holiday - first_holiday <= _MAX_BROADCAST_DAYS:
        calendar = broadcast(calendar)

    def join_condition(date_col: str, day_col: str) -> Column:
        return least(unix_date(date_col), lit(last_holiday + 1)) == col(day_col)

    lead_days = col("LeadTimeInBusinessDays")
    holiday_count = zeroifnull("before_ship") - zeroifnull("before_order")
    return (
        headers.select("SalesOrderID", "OrderDate", "ShipDate")
        .join(
            calendar.toDF("start", "before_order"),
            join_condition("OrderDate", "start"),
            "left",
        )
        .join(
            calendar.toDF("end", "before_ship"),
            join_condition("ShipDate", "end"),
            "left",
        )
        .withColumn("LeadTimeInBusinessDays", lead_time())
        .withColumn(
            "holidays_skipped", when(lead_days > 0, holiday_count).otherwise(lead_days)
        )
        .withColumn("working_days", lead_days - col("holidays_skipped"))
        .drop("start", "end", "before_order", "before_ship")
    )


def compute_lead_time_percentiles(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute exact lead-time percentiles per category and sales channel."""
    group_cols = ["ProductCategoryName", "OnlineOrderFlag"]
    shipped = sales.withColumnRenamed("LeadTimeInBusinessDays", "days").dropna(
        subset="days"
    )
    per_product = aggregate_measures(shipped, "ProductID", "OnlineOrderFlag", "days")
    histogram = (
        join_products_to_totals(per_product, products, ["ProductCategoryName"])
        .groupBy(*group_cols, "days")
        .agg(F.sum("line_count").alias("lines"))
    )
    # A group has one row per distinct lead time, so partition size is bounded by the date range.
    group_window = Window.partitionBy(*group_cols)
    cumulative = histogram.withColumns(
        {
            "rows_so_far": F.sum("lines").over(group_window.orderBy("days")),
            "rows_total": F.sum("lines").over(group_window),
        }
    )
    return cumulative.groupBy(*group_cols).agg(
        F.sum("lines").alias("line_count"),
        *[
            discrete_percentile("days", percent).alias(f"p{percent}")
            for percent in (50, 90, 99)
        ],
        F.max("days").alias("max_days"),
        expr("sum(if(days <= 5, lines, 0)) / sum(lines)").alias("within_5_days"),
    )


@job
def lead_time_definitions(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each category's average lead time across day-counting conventions."""
    layers = Layers(spark, source)
    return compare_lead_time_definitions(
        layers.sales("OrderDate", "ShipDate"), layers.products
    )


@job
def lead_time_with_holidays(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each order's lead time, excluding weekends and warehouse holidays."""
    layers = Layers(spark, source)
    return count_working_days(layers.headers, layers.table(HOLIDAYS))


@job
def lead_time_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute lead-time percentiles (robust to placeholder dates) per category and channel."""
    layers = Layers(spark, source)
    sales = layers.sales("OnlineOrderFlag", "LeadTimeInBusinessDays")
    return compute_lead_time_percentiles(sales, layers.products)


def _cumulative_holiday_counts(holidays: DataFrame) -> DataFrame:
    """Count the holidays before each `day`, from the first holiday + 1 to the last holiday + 1."""
    sorted_holidays = holidays.select(array_sort(collect_set("day")).alias("days"))
    indexed_holidays = sorted_holidays.selectExpr(
        "posexplode(days) AS (position, day)", "days"
    )
    return indexed_holidays.selectExpr(
        "explode(sequence(day + 1, coalesce(get(days, position + 1), day + 1))) AS day",
        "position + 1 AS holidays",
    )
