"""Exact percentiles computed without collecting a group's values into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from spokehouse.operators.ordered import OrderedGroups


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return each group's non-null `row_count` and a `p<percentile>` column per percentile.

    Equal values are counted before the shuffle, and cumulative counts are computed in parallel.
    """
    value_counts = (
        df.where(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    cumulative = (
        OrderedGroups.of(value_counts, keys, [value_col])
        .with_running_sums(rows="count")
        .rows()
    )
    return cumulative.groupBy(*keys).agg(
        F.sum("count").alias("row_count"),
        *[
            discrete_percentile(value_col, percentile).alias(f"p{percentile}")
            for percentile in percentiles
        ],
    )


def discrete_percentile(value_col: str, percentile: int) -> Column:
    """Return the value at position ceil(percentile * n / 100), without interpolation.

    This aggregate requires the counts `rows_so_far` and `rows_total` over ascending values.
    """
    return expr(
        f"min(if(rows_so_far * 100 >= rows_total * {percentile:d}, `{value_col}`, NULL))"
    )
