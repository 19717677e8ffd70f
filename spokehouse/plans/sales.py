"""Additive sales measures over the published order lines, for use in reports.

Each sales row has the line columns, the header columns requested by a report, and the `MEASURES`.

The publish join fans out on duplicate headers, producing a cross product within each order. To
avoid this, headers are first deduplicated and counted on the requested columns, and line measures
are multiplied by that count. All totals match those of the published lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, trunc, year

from spokehouse.datasets import HEADERS, LINES
from spokehouse.functions.dates import lead_time
from spokehouse.functions.money import TOTAL_TYPE, extended_price
from spokehouse.operators.joins import skew_safe_join
from spokehouse.operators.keys import deduplicate_with_counts

# SQL type of each measure: line count, priced line count, quantity and extended price.
MEASURES = {
    "line_count": "bigint",
    "priced_lines": "bigint",
    "units": "bigint",
    "Revenue": TOTAL_TYPE,
}


def order_year() -> Column:
    return year("OrderDate").alias("OrderYear")


def order_month() -> Column:
    return trunc("OrderDate", "month").alias("order_month")


def select_sales_measures(lines: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Select line columns, `group_cols` and measures from lines that include the extended price."""
    price = col("TotalLineExtendedPrice")
    return lines.select(
        *LINES.columns,
        price,
        *group_cols,
        lit(1).cast("bigint").alias("line_count"),
        price.isNotNull().cast("bigint").alias("priced_lines"),
        col("OrderQty").alias("units"),
        price.alias("Revenue"),
    )


def add_line_measures(lines: DataFrame) -> DataFrame:
    """Add sales measures to stored lines, assuming one header per order."""
    return select_sales_measures(
        lines.withColumn("TotalLineExtendedPrice", extended_price())
    )


def count_headers(headers: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count stored headers by order ID and `group_cols`, returning the count as `copies`."""
    headers_with_lead_time = headers.withColumn("LeadTimeInBusinessDays", lead_time())
    return deduplicate_with_counts(
        headers_with_lead_time.select(HEADERS.key, *group_cols)
    )


def join_sales(header_counts: DataFrame, line_measures: DataFrame) -> DataFrame:
    """Join line-level or pre-aggregated measures to headers and scale them by the header count."""
    return scale_by_header_count(
        skew_safe_join(line_measures, header_counts, [HEADERS.key])
    )


def scale_by_header_count(joined: DataFrame) -> DataFrame:
    """Multiply each measure by the header count in `copies`, then drop that column."""
    scaled_measures = {
        name: expr(f"if(copies = 1, {name}, cast({name} * copies AS {sql_type}))")
        for name, sql_type in MEASURES.items()
    }
    return joined.withColumns(scaled_measures).drop("copies")


def aggregate_measures(sales: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Sum the measures per group. `units` and `Revenue` are null if there are no values to sum."""
    agg_exprs = [
        F.sum(name).cast(sql_type).alias(name) for name, sql_type in MEASURES.items()
    ]
    return sales.groupBy(*group_cols).agg(*agg_exprs)
