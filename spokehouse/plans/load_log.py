"""Audit log of load attempts, persisted as a warehouse table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp

from spokehouse.datasets import LINES
from spokehouse.errors import DataCheckError
from spokehouse.operators.rows import create_small_df
from spokehouse.plans.layers import PUBLISHED_ORDERS
from spokehouse.sources.warehouse import Warehouse

LOAD_LOG = "load_log"

# Final statuses of a load attempt. A failed data check supplies its own status instead.
COMPLETED = "completed"
SKIPPED = "skipped"
STOPPED = "stopped"

_LOG_SCHEMA = (
    "attempt int, load_id string, status string, problems bigint, tables_written int,"
    " stored_lines bigint, published_lines bigint, failed_check string"
)


def has_completed(warehouse: Warehouse, load_id: str) -> bool:
    is_completed = (col("load_id") == load_id) & (col("status") == COMPLETED)
    return (
        warehouse.exists(LOAD_LOG)
        and not read_log(warehouse).where(is_completed).isEmpty()
    )


def log_attempt(
    warehouse: Warehouse,
    load_id: str,
    status: str,
    num_tables: int,
    failure: DataCheckError | None,
) -> None:
    """Append a log entry with the current counts of stored and published order lines."""
    tables_to_count = (LOAD_LOG, LINES.store_table, PUBLISHED_ORDERS)
    existing_tables = list(filter(warehouse.exists, tables_to_count))
    row_counts = (
        dict(warehouse.row_counts(existing_tables).collect()) if existing_tables else {}
    )
    attempts, stored_count, published_count = map(row_counts.get, tables_to_count)
    problems, failed_check = (failure.problems, str(failure)) if failure else (0, None)
    entry = (
        (attempts or 0) + 1,
        load_id,
        status,
        problems,
        num_tables,
        stored_count,
        published_count,
        failed_check,
    )
    entry_df = create_small_df(warehouse.spark, [entry], _LOG_SCHEMA)
    warehouse.append(LOAD_LOG, entry_df.withColumn("ended_at", current_timestamp()))


def read_log(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(LOAD_LOG)
