"""Streaming ingestion of incoming CSV files into the raw tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    lit,
    min_by,
    sha2,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from spokehouse.concurrency import map_concurrently
from spokehouse.datasets import DATASETS
from spokehouse.functions.products import count_non_null_columns
from spokehouse.operators.joins import skew_safe_join, anti_join_small_batch
from spokehouse.operators.rows import union_all
from spokehouse.registry import job
from spokehouse.sources.inbox import check_headers, read_records
from spokehouse.sources.scratch import materialized
from spokehouse.sources.warehouse import Warehouse
from spokehouse.streaming.logs import BatchLog
from spokehouse.streaming.runner import StreamRun

# Audit table of received files and their outcomes: loaded, resent or refused (with missing columns).
ARRIVALS = "inbox_arrivals"

_ARRIVAL_SCHEMA = (
    "file_id bigint, dataset string, file_name string, received_at timestamp_ntz,"
    " fingerprint string, missing_columns string, outcome string"
)
_OUTCOMES = ("loaded", "resent", "refused")


def land_arrivals(files: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append records from valid files to the raw tables, skipping duplicate files."""
    arrival_log = BatchLog(warehouse, ARRIVALS, _ARRIVAL_SCHEMA)
    raw_logs = {
        d: BatchLog(warehouse, d.raw_table, read_records(files, d).schema)
        for d in DATASETS
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(_inspect_files(batch_df)) as inspected:
            classified = arrival_log.write(
                batch_id, _classify_arrivals(inspected, arrival_log.before(batch_id))
            )
        to_load = skew_safe_join(
            batch_df, classified.where("outcome = 'loaded'"), ["file_id"], "semi"
        )
        map_concurrently(
            warehouse.spark,
            raw_logs,
            lambda d: raw_logs[d].write(batch_id, read_records(to_load, d)),
        )

    return files.writeStream.foreachBatch(process_batch)


def report_landing(warehouse: Warehouse) -> DataFrame:
    """Count files by outcome, raw records and non-null values for each dataset."""
    record_counts = union_all(
        warehouse.read(dataset.raw_table).select(
            lit(dataset.name).alias("dataset"),
            count("*").alias("record_count"),
            F.sum(count_non_null_columns(dataset.columns)).alias("filled_values"),
        )
        for dataset in DATASETS
    )
    count_exprs = [count_if(col("outcome") == o).alias(f"files_{o}") for o in _OUTCOMES]
    file_counts = warehouse.read(ARRIVALS).groupBy("dataset").agg(*count_exprs)
    report = record_counts.join(file_counts, "dataset", "left").fillna(0)
    return report.select(*file_counts.columns, "record_count", "filled_values")


@job
def stream_land_inbox(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the inbox into the raw tables, and count files and records per dataset."""
    run = StreamRun(spark, data_dir, warehouse)
    run.process(
        ARRIVALS, ["inbox_files"], partial(land_arrivals, warehouse=run.warehouse)
    )
    return report_landing(run.warehouse)


def _inspect_files(files: DataFrame) -> DataFrame:
    """Check each file for missing columns and fingerprint its dataset, name and content."""
    digests = [sha2(column, 256) for column in ("dataset", "file_name", "content")]
    fingerprint = sha2(concat(*digests), 256)
    return check_headers(files).withColumn("fingerprint", fingerprint).drop("content")


def _classify_arrivals(inspected: DataFrame, history: DataFrame) -> DataFrame:
    first_arrivals = inspected.groupBy("fingerprint").agg(
        min_by("file_id", struct("received_at", "file_id")).alias("first_id")
    )
    new_files = anti_join_small_batch(first_arrivals, history, ["fingerprint"])
    outcome = (
        when(~col("passed"), "refused")
        .when(col("file_id") == col("first_id"), "loaded")
        .otherwise("resent")
    )
    return skew_safe_join(inspected, new_files, ["fingerprint"], "left").withColumn(
        "outcome", outcome
    )
