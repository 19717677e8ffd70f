"""Read source tables exported as Parquet to `<folder>/<table>.parquet`, a file or a folder."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.datasets import DATASETS, Dataset
from spokehouse.operators.schema import require_columns
from spokehouse.sources.folders import Folder


def read_export(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def has_export(spark: SparkSession, folder: str, table: str) -> bool:
    return Folder(spark, folder).has(f"{table}.parquet")


def stream_export(
    spark: SparkSession, folder: str, table: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read an export as a stream, including any files added to it later.

    Each micro-batch reads whole files up to `batch_bytes`, and always at least one file.
    """
    reader = spark.readStream.schema(read_export(spark, folder, table).schema)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The streaming file source accepts a single file only through a glob pattern.
    return reader.parquet(f"{folder}/{{{table}.parquet}}")


def read_feeds(spark: SparkSession, folder: str) -> dict[Dataset, DataFrame]:
    """Read whichever of the three change feeds exist in the folder."""
    available_datasets = [
        dataset for dataset in DATASETS if has_export(spark, folder, dataset.feed)
    ]
    return {
        dataset: read_export(spark, folder, dataset.feed)
        for dataset in available_datasets
    }


def read_dataset(spark: SparkSession, folder: str, dataset: Dataset) -> DataFrame:
    """Read a dataset's all-string export. Raises `MissingColumnsError` if it lacks a required column."""
    df = read_export(spark, folder, dataset.name)
    require_columns(df, dataset.columns, dataset.name)
    return df


def read_datasets(spark: SparkSession, folder: str) -> dict[Dataset, DataFrame]:
    return {dataset: read_dataset(spark, folder, dataset) for dataset in DATASETS}
