"""The raw layer: source files landed unchanged, with all columns as strings."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from spokehouse.concurrency import map_concurrently
from spokehouse.datasets import DATASETS, HOLIDAYS, PRODUCTS, Dataset
from spokehouse.errors import MissingColumnsError
from spokehouse.operators.changes import VERSION_COLUMNS
from spokehouse.operators.joins import anti_join_small_batch
from spokehouse.operators.rows import create_empty_df, union_all
from spokehouse.operators.schema import require_columns
from spokehouse.registry import job
from spokehouse.sources.changeset import Changeset
from spokehouse.sources.csv_folder import read_csv_dataset, unpack_csv_files
from spokehouse.sources.exports import has_export, read_export, read_feeds
from spokehouse.sources.inbox import check_headers, read_records
from spokehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Reads the three datasets from a folder: `read_csv_datasets`, or `read_datasets` for Parquet.
Reader = Callable[[SparkSession, str], Mapping[Dataset, DataFrame]]

PRODUCT_DROPS = "raw_product_drops"
REFUSED_PRODUCT_DROPS = "refused_product_drops"

_COMPLETENESS_SCHEMA = (
    "table_name string, column_name string, row_count bigint, filled_count bigint,"
    " total_chars bigint"
)


def unpack_extract(
    spark: SparkSession, data_dir: str, table: str = "extract_files"
) -> str:
    """Unpack archived CSV files (the full export by default) and return the folder path."""
    return unpack_csv_files(read_export(spark, data_dir, table))


def read_csv_datasets(spark: SparkSession, folder: str) -> dict[Dataset, DataFrame]:
    """Read the three CSV datasets, reporting all missing columns in one `MissingColumnsError`."""

    def try_read(dataset: Dataset) -> DataFrame | MissingColumnsError:
        try:
            return read_csv_dataset(spark, folder, dataset)
        except MissingColumnsError as error:
            return error

    results = map_concurrently(spark, DATASETS, try_read)
    if errors := [
        result for result in results.values() if isinstance(result, MissingColumnsError)
    ]:
        raise MissingColumnsError(
            " or ".join(error.source for error in errors),
            list(dict.fromkeys(column for error in errors for column in error.columns)),
            sum(error.problems for error in errors),
        )
    return results


def land_datasets(
    folder: str, warehouse: Warehouse, read: Reader = read_csv_datasets
) -> None:
    """Overwrite the three raw tables. Nothing is written if any file lacks a required column."""
    raw_dfs = read(warehouse.spark, folder)
    warehouse.overwrite_all({dataset.raw_table: df for dataset, df in raw_dfs.items()})


def land_auxiliary_tables(folder: str, warehouse: Warehouse) -> list[str]:
    """Land any holidays and change feeds without applying the changes. Return the table names."""
    spark = warehouse.spark
    feeds = read_feeds(warehouse.spark, folder)
    tables = [dataset.raw_feed for dataset in feeds]
    with warehouse.changes() as changeset:
        map_concurrently(
            spark, feeds, lambda d: stage_feed(changeset, warehouse, d, feeds[d])
        )
        if has_export(spark, folder, HOLIDAYS):
            changeset.overwrite(HOLIDAYS, read_export(spark, folder, HOLIDAYS))
            tables.append(HOLIDAYS)
    return tables


def stage_feed(
    changeset: Changeset, warehouse: Warehouse, dataset: Dataset, feed: DataFrame
) -> None:
    """Stage an append to the raw feed table, skipping any `update_id` it already contains."""
    require_columns(feed, [*VERSION_COLUMNS, *dataset.columns], dataset.feed)
    if warehouse.exists(dataset.raw_feed):
        feed = anti_join_small_batch(
            feed, warehouse.read(dataset.raw_feed), ["update_id"]
        )
        if feed.isEmpty():
            return
    changeset.append(dataset.raw_feed, feed)


def measure_completeness(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Compute the row count, non-null count and total string length for each required column."""
    metric_exprs = [
        f"""struct('{column}' AS column_name, count(*) AS row_count,
                   count({column}) AS filled_count,
                   coalesce(sum(length({column})), 0) AS total_chars)"""
        for column in dataset.columns
    ]
    metrics_df = raw_df.selectExpr(f"array({', '.join(metric_exprs)}) AS measures")
    return metrics_df.select(
        lit(dataset.raw_table).alias("table_name"), inline("measures")
    )


@job
def load_raw_tables(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land the archived CSV export as three all-string tables and profile each required column.

    If a file lacks a required column, nothing is written and the report is empty.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    try:
        land_datasets(unpack_extract(spark, data_dir), warehouse)
    except MissingColumnsError as error:
        log.error("Nothing was landed: %s", error)
        return create_empty_df(spark, _COMPLETENESS_SCHEMA)
    return union_all(
        measure_completeness(warehouse.read(d.raw_table), d) for d in DATASETS
    )


@job
def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header of each CSV file in the inbox and report any missing columns."""
    return check_headers(read_export(spark, data_dir, "inbox_files")).select(
        "file_id", "dataset", "file_name", "header_columns", "missing_columns", "passed"
    )


@job
def land_product_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land the inbox's product files in one raw table, with source file and arrival metadata.

    Files missing a required column are rejected entirely and recorded in a separate table.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    files = read_export(spark, data_dir, "inbox_files").where(
        col("dataset") == PRODUCTS.name
    )
    rejected_files = (
        check_headers(files)
        .where("NOT passed")
        .select("file_id", "file_name", "received_at", "missing_columns")
    )
    warehouse.overwrite_all(
        {
            PRODUCT_DROPS: read_records(files, PRODUCTS),
            REFUSED_PRODUCT_DROPS: rejected_files,
        }
    )
    return warehouse.read(PRODUCT_DROPS)
