"""Monthly unit demand forecasting per product.

Most products sell too rarely to estimate their own seasonality, so the forecast is top-down:
seasonality and trend come from total demand, which is allocated to products by their recent share.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from spokehouse.functions.dates import month_index
from spokehouse.plans.layers import Layers, Source
from spokehouse.plans.sales import order_month
from spokehouse.registry import job
from spokehouse.sources.scratch import materialize


def forecast_demand(
    monthly_sales: DataFrame,
    first_month: date,
    horizon: int = 3,
    half_life: float = 5.0,
) -> DataFrame:
    """Return `forecast_units` and `actual_units` for `horizon` months starting at `first_month`.

    Covers every product sold before that month and uses only earlier data to forecast. Product
    shares are exponentially weighted with a half-life of `half_life` months. Returns are excluded.
    """
    start = lit(first_month.replace(day=1))
    monthly = materialize(
        monthly_sales.where(
            "ProductID IS NOT NULL AND order_month IS NOT NULL AND OrderQty > 0"
        )
        .groupBy(
            "ProductID",
            (month_index("order_month") - month_index(start)).alias("month"),
        )
        .agg(F.sum("units").alias("units"))
    )
    totals = dict(
        sorted(monthly.where("month < 0").groupBy("month").sum("units").collect())
    )
    weighted_total = sum(
        units * 2 ** (month / half_life) for month, units in totals.items()
    )

    month, units = col("month"), col("units")
    weighted_units = F.sum(when(month < 0, units * F.pow(2, month / half_life)))
    share = zeroifnull(try_divide(weighted_units, lit(weighted_total)))
    forecasts = [
        struct(
            add_months(start, offset).alias("forecast_month"),
            F.sum(when(month == offset, units).otherwise(0)).alias("actual_units"),
            F.round(share * forecast_total(totals, offset), 4).alias("forecast_units"),
        )
        for offset in range(horizon)
    ]
    return (
        monthly.groupBy("ProductID")
        .agg(F.min("month").alias("first_sold"), array(*forecasts).alias("outlook"))
        .where("first_sold < 0")
        .select("ProductID", inline("outlook"))
    )


def forecast_total(totals: Mapping[int, int], month: int) -> float:
    """Forecast total units for a future month (0, 1, ...) from past monthly totals (-1, -2, ...).

    Scales the trailing twelve-month total by the month's seasonal ratio over all earlier complete
    years. Falls back to the mean of the last three months if there is no such year.
    """

    def trailing_year(end: int) -> list[int]:
        return [totals.get(offset, 0) for offset in range(end - 12, end)]

    ends = range(-12, min(totals, default=0), -12)
    ends = [end for end in ends if end + month < 0 and all(trailing_year(end))]
    if not ends:
        return sum(trailing_year(0)[-3:]) / 3
    same_month_total = sum(totals.get(end + month, 0) for end in ends)
    return (
        sum(trailing_year(0))
        * same_month_total
        / sum(sum(trailing_year(end)) for end in ends)
    )


@job
def forecast_product_demand(
    spark: SparkSession, source: Source, first_month: date = date(2025, 10, 1)
) -> DataFrame:
    """Forecast each product's units for three months from `first_month`, alongside actuals."""
    return forecast_demand(Layers(spark, source).sales(order_month()), first_month)
