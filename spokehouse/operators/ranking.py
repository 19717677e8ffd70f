"""Select the top rows of each group. Each task prunes lower-ranked rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def max_record_per_group(
    df: DataFrame, keys: Sequence[str], record: Column, *aggregates: Column
) -> DataFrame:
    """Return the fields of each group's maximum `record` struct, plus any extra aggregates.

    This is a plain aggregation, so it also works on streaming DataFrames.
    """
    aggregated = df.groupBy(*keys).agg(F.max(record).alias("_best"), *aggregates)
    return aggregated.select(
        *["_best.*" if column == "_best" else column for column in aggregated.columns]
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int, rank: str
) -> DataFrame:
    """Return the first `n` rows of each group by `order`, numbered from 1 in the column `rank`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank, row_number).where(col(rank) <= n)
