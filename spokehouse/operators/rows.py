"""Helpers to create, union and repartition DataFrames and to replicate rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType

_ROW_GROUP_BYTES = 128 << 20


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame. Unlike `createDataFrame`, this starts no Python worker."""
    structs = array(*[struct(*map(lit, row)) for row in rows])
    typed_structs = structs.cast(ArrayType(StructType.fromDDL(schema)))
    return spark.range(1, numPartitions=1).select(inline(typed_structs))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    return create_small_df(spark, [], schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hash_repartition(df: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions before a step that multiplies them.

    The partition count is explicit because AQE would otherwise coalesce the small input partitions.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *columns)


def estimate_num_partitions(
    spark: SparkSession, row_count: int, rows_per_task: int
) -> int:
    """Return a partition count that uses all cores and scales to keep rows per task bounded.

    AQE sizes partitions by compressed bytes, a poor estimate of hash table or sort memory.
    """
    return max(spark.sparkContext.defaultParallelism, -(-row_count // rows_per_task))


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan with too few row groups to use all cores. Large scans are unchanged.

    The split count is misleading: when splits share a row group, only one of them reads its rows.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    is_small = (
        size_bytes < cores * _ROW_GROUP_BYTES and len(scan._jdf.inputFiles()) < cores
    )
    return scan.repartition(cores) if is_small else scan


def first_row_per_partition(df: DataFrame) -> DataFrame:
    """Return the first row of each partition without reading the rest.

    Spark plans a limit as a LocalLimit then a GlobalLimit; PySpark has no API for LocalLimit alone.
    """
    spark = df.sparkSession
    local_limit = df.limit(1)._jdf.logicalPlan().child()
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_class.ofRows(spark._jsparkSession, local_limit), spark)


def repeat_rows(
    df: DataFrame, times: str, number: str, chunk: int = 100_000
) -> DataFrame:
    """Repeat each row by the count in column `times` (at least 1), numbered from 1 in `number`.

    Copies are generated in chunks across tasks, so a single row can expand to billions.
    """
    chunks = df.withColumn("_first", expr(f"explode(sequence(1L, {times}, {chunk}))"))
    copy_number = expr(
        f"explode(sequence(_first, least(_first + {chunk - 1}, {times})))"
    )
    return (
        hash_repartition(chunks, *chunks.columns)
        .withColumn(number, copy_number)
        .drop("_first")
    )
