"""Column-level quality reports on the source data: missing values and cast failures."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    count,
    expr,
    get,
    lit,
    posexplode,
    shiftright,
    struct,
    unix_date,
)

from spokehouse.datasets import DATASETS, Dataset, ColumnType
from spokehouse.functions.parsing import is_blank, parse
from spokehouse.operators.rows import create_small_df, union_all
from spokehouse.operators.schema import find_cast_failures, require_valid_casts
from spokehouse.plans.layers import Layers, Source
from spokehouse.registry import job
from spokehouse.sources.warehouse import Warehouse

COLUMN_METRICS = "quality_column_metrics"
REJECTED_VALUES = "quality_rejected_values"


def profile_columns(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Compute null, blank, unparseable and exact distinct counts for each column.

    All metrics derive from value counts computed in a single scan. Non-text values are packed into
    64-bit bitmaps, one bit per value, so a key column does not need a group for every row.
    """
    cell_exprs = [
        _cell_profile_expr(column, dtype) for column, dtype in dataset.kinds.items()
    ]
    bit_mask = expr("shiftleft(1L, int(cell.number & 63))")
    counts = (
        raw_df.select(posexplode(array(*cell_exprs)).alias("position", "cell"))
        .withColumn("word", shiftright("cell.number", 6))
        .groupBy("position", "cell.is_blank", "cell.text", "word")
        .agg(count("*").alias("cells"), bit_or(bit_mask).alias("bits"))
    )
    # Add a zero count per column so that each gets an output row even if the table is empty.
    zero_counts = create_small_df(
        raw_df.sparkSession,
        [(i, 0) for i in range(len(cell_exprs))],
        "position int, cells bigint",
    )
    metrics = {
        "row_count": "sum(cells)",
        "null_count": "sum(if(is_blank IS NULL, cells, 0))",
        "blank_count": "sum(if(is_blank, cells, 0))",
        "unreadable_count": "sum(if(NOT is_blank AND text IS NULL AND word IS NULL, cells, 0))",
        "null_rate": "try_divide(sum(if(text IS NULL AND word IS NULL, cells, 0)), sum(cells))",
        "distinct_count": "count(text) + coalesce(sum(bit_count(bits)), 0)",
    }
    return (
        counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("position")
        .agg(*[expr(metric_sql).alias(name) for name, metric_sql in metrics.items()])
        .select(
            lit(dataset.name).alias("dataset"),
            get(lit(dataset.columns), "position").alias("column_name"),
            *metrics,
        )
    )


@job
def column_quality_metrics(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save the null rate and the blank, unparseable and distinct counts of every source column."""
    warehouse = warehouse or Warehouse.scratch(spark)
    raw_dfs = Layers(spark, source).all_raw()
    warehouse.overwrite(
        COLUMN_METRICS, union_all(profile_columns(raw_dfs[d], d) for d in DATASETS)
    )
    return warehouse.read(COLUMN_METRICS)


@job
def unreadable_values(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Save every source value that fails to cast, with its record and column.

    With `strict`, raise after saving if any number or flag failed to cast.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    failures = warehouse.save(
        REJECTED_VALUES, find_cast_failures(Layers(spark, source).all_raw())
    )
    if strict:
        require_valid_casts(failures)
    return failures


def _cell_profile_expr(column: str, dtype: ColumnType) -> Column:
    """Build a struct of `is_blank` and the parsed value, as `text` or a unique bigint `number`."""
    text = lit(None).cast("string")
    number = parse(column, dtype)
    match dtype:
        case ColumnType.TEXT:
            text, number = number, lit(None)
        case ColumnType.DATE:
            number = unix_date(number)
        case ColumnType.DECIMAL:
            number = number * 10_000
    blank_flag = is_blank(column).alias("is_blank")
    return struct(blank_flag, text.alias("text"), number.cast("bigint").alias("number"))
