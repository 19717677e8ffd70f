"""Reports on how date precision affects lead times.

A month-only date is parsed as the first of the month. This inflates the lead time when it is the
order date, and usually reduces it to 0 when it is the ship date.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, length, trim, when

from spokehouse.datasets import HEADERS, ColumnType
from spokehouse.functions.dates import lead_time
from spokehouse.functions.parsing import parse
from spokehouse.operators.schema import cast_columns
from spokehouse.plans.layers import Layers, Source
from spokehouse.registry import job


def compare_precisions(raw_headers: DataFrame) -> DataFrame:
    """Aggregate header counts and average lead time by order date and ship date precision."""
    precision_cols = {
        "order_date_precision": _classify_date_precision("OrderDate"),
        "ship_date_precision": _classify_date_precision("ShipDate"),
    }
    return (
        cast_columns(
            raw_headers.withColumns(precision_cols), HEADERS, keep=list(precision_cols)
        )
        .withColumn("days", lead_time())
        .groupBy(*precision_cols)
        .agg(
            count("*").alias("header_rows"),
            count_if(col("ShipDate") < col("OrderDate")).alias("reversed_rows"),
            avg("days").alias("avg_lead_time"),
        )
    )


@job
def lead_time_by_date_precision(spark: SparkSession, source: Source) -> DataFrame:
    """Report how many orders have month-only or unusable dates, and how their lead times differ."""
    return compare_precisions(Layers(spark, source).raw(HEADERS))


def _classify_date_precision(column: str) -> Column:
    return (
        when(parse(column, ColumnType.TEXT).isNull(), "missing")
        .when(parse(column, ColumnType.DATE).isNull(), "unreadable")
        .when(length(trim(column)) == len("yyyy-MM"), "month")
        .otherwise("day")
    )
