"""The full refresh pipeline, from source CSV files to both analysis tables."""

import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from spokehouse.datasets import DATASETS
from spokehouse.errors import DataCheckError
from spokehouse.functions.money import TOTAL_TYPE
from spokehouse.operators.rows import create_small_df, union_all
from spokehouse.plans.analysis import LEAD_TIMES, TOP_COLORS, write_analysis_tables
from spokehouse.plans.layers import PUBLISHED_ORDERS, PUBLISHED_PRODUCTS
from spokehouse.plans.load_log import (
    COMPLETED,
    SKIPPED,
    STOPPED,
    has_completed,
    log_attempt,
    read_log,
)
from spokehouse.plans.publish import write_publish_tables
from spokehouse.plans.raw import (
    Reader,
    land_datasets,
    read_csv_datasets,
    unpack_extract,
)
from spokehouse.plans.store import LOAD_ID, write_store_tables
from spokehouse.registry import job
from spokehouse.sources.exports import read_datasets
from spokehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Pipeline stages in execution order, mapped to their output tables.
STAGES = {
    "raw": [dataset.raw_table for dataset in DATASETS],
    "store": [dataset.store_table for dataset in DATASETS],
    "publish": [PUBLISHED_PRODUCTS, PUBLISHED_ORDERS],
    "analysis": [TOP_COLORS, LEAD_TIMES],
}
TABLES = [table for tables in STAGES.values() for table in tables]

_REVENUE_COLUMNS = {PUBLISHED_ORDERS: "TotalLineExtendedPrice", TOP_COLORS: "Revenue"}
_REPORT_SCHEMA = (
    f"table_name string, written boolean, row_count bigint, revenue {TOTAL_TYPE}"
)


@dataclass(frozen=True)
class RefreshResult:
    """The status of a refresh attempt, the tables written for its load, and any failed check."""

    warehouse: Warehouse
    status: str
    written: list[str]
    failure: DataCheckError | None = None

    def report(self) -> DataFrame:
        """Return a summary row for each of the ten tables, with metrics from the persisted data."""
        unwritten_rows = [
            (table, False, None, None) for table in TABLES if table not in self.written
        ]
        metric_dfs = [measure_table(self.warehouse, table) for table in self.written]
        return union_all(
            [
                *metric_dfs,
                create_small_df(self.warehouse.spark, unwritten_rows, _REPORT_SCHEMA),
            ]
        )


def measure_table(warehouse: Warehouse, table: str) -> DataFrame:
    """Return a report row with a written table's row count and, where applicable, revenue."""
    revenue = F.sum(_REVENUE_COLUMNS[table]) if table in _REVENUE_COLUMNS else lit(None)
    return warehouse.read(table).select(
        lit(table).alias("table_name"),
        lit(True).alias("written"),
        count("*").alias("row_count"),
        revenue.cast(TOTAL_TYPE).alias("revenue"),
    )


def run_refresh(
    source_folder: str,
    warehouse: Warehouse,
    load_id: str | None = None,
    stop_after: str | None = None,
    strict: bool = False,
    read: Reader = read_csv_datasets,
) -> RefreshResult:
    """Rebuild all ten tables from source files. Each stage reads the previous stage's output.

    A missing required column stops the run before any table is written, and a failed key check
    stops it before anything is published. Both the result and the load log record the failure.

    Args:
        load_id: Idempotency key for this batch of files. A rerun with the same ID skips completed
            stages, and a load that has ever completed is skipped entirely. If omitted, all
            stages run.
        stop_after: The last stage to run, for example to inspect the store tables.
        strict: Fail on an unparseable number or boolean instead of storing a null.
        read: Reader for the source folder. Defaults to CSV.
    """
    if stop_after is not None and stop_after not in STAGES:
        raise ValueError(f"stop_after must be one of {', '.join(STAGES)}")

    def write_store() -> None:
        raw_dfs = {dataset: warehouse.read(dataset.raw_table) for dataset in DATASETS}
        write_store_tables(raw_dfs, warehouse, strict)

    stage_fns = {
        "raw": lambda: land_datasets(source_folder, warehouse, read),
        "store": write_store,
        "publish": lambda: write_publish_tables(warehouse),
        "analysis": lambda: write_analysis_tables(warehouse),
    }
    if load_id and has_completed(warehouse, load_id):
        log.info("Load %s has completed before, and is skipped", load_id)
        result = RefreshResult(warehouse, SKIPPED, [])
    else:
        load_id = load_id or uuid.uuid4().hex
        result = _run_stages(stage_fns, warehouse, load_id, stop_after)
    log_attempt(warehouse, load_id, result.status, len(result.written), result.failure)
    return result


@job
def full_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run a full refresh from the archived CSV export and report on each of the ten tables."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return run_refresh(unpack_extract(spark, data_dir), warehouse).report()


@job
def load_run_log(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    loads: str = "branch,inbox,branch,inbox,main",
) -> DataFrame:
    """Run loads sequentially to simulate a scheduler, and return the load log.

    `branch` is the archived CSV export, `inbox` the inbox CSV files, and `main` the Parquet export.
    Attempts share only the warehouse location.
    """
    target = warehouse or Warehouse.scratch(spark)
    sources = {
        "branch": cache(lambda: unpack_extract(spark, data_dir)),
        "inbox": cache(lambda: unpack_extract(spark, data_dir, "inbox_files")),
        "main": lambda: data_dir,
    }
    for load_id in loads.split(","):
        reader = read_datasets if load_id == "main" else read_csv_datasets
        run_refresh(
            sources[load_id](), warehouse or target.reopened(), load_id, read=reader
        )
    return read_log(target).drop("failed_check", "ended_at")


def _run_stages(
    stage_fns: Mapping[str, Callable[[], None]],
    warehouse: Warehouse,
    load_id: str,
    stop_after: str | None,
) -> RefreshResult:
    written: list[str] = []
    is_resuming = True
    for stage, tables in STAGES.items():
        is_resuming &= all(
            warehouse.get_property(table, LOAD_ID) == load_id for table in tables
        )
        if is_resuming:
            log.info("Load %s has already completed the %s stage", load_id, stage)
        else:
            try:
                stage_fns[stage]()
            except DataCheckError as failure:
                log.error(
                    "Load %s stopped before the %s tables: %s", load_id, stage, failure
                )
                return RefreshResult(warehouse, failure.status, written, failure)
            for table in tables:
                warehouse.set_property(table, LOAD_ID, load_id)
        written += tables
        if stage == stop_after:
            break
    return RefreshResult(
        warehouse, COMPLETED if written == TABLES else STOPPED, written
    )
