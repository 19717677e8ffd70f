"""Write-audit-publish: a load becomes visible to readers only after it passes validation."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from spokehouse.concurrency import map_concurrently
from spokehouse.datasets import DATASETS, Dataset
from spokehouse.errors import MissingColumnsError
from spokehouse.operators.rows import create_small_df
from spokehouse.plans.publish import build_publish_tables
from spokehouse.plans.raw import read_csv_datasets, unpack_extract
from spokehouse.plans.refresh import STAGES
from spokehouse.plans.store import (
    KeyCheck,
    check_keys,
    describe_failures,
    read_store_tables,
    build_store_table,
)
from spokehouse.registry import job
from spokehouse.sources.exports import read_datasets
from spokehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SERVED_TABLES = STAGES["store"] + STAGES["publish"]

_REPORT_SCHEMA = "load_number int, table_name string, accepted boolean, violations bigint, row_count bigint"


def validate_and_publish_load(
    raw_tables: Mapping[Dataset, DataFrame], warehouse: Warehouse
) -> list[KeyCheck]:
    """Publish a load only if its key checks pass, and return the check results.

    The raw, store and publish tables are staged and then renamed together, so the swap is fast
    regardless of their size. A rejected load leaves the live tables unchanged and is quarantined
    as `refused_<table>` for inspection.
    """
    with warehouse.changes() as staging:

        def stage_tables(tables: Mapping[str, DataFrame]) -> None:
            map_concurrently(
                warehouse.spark,
                tables,
                lambda table: staging.overwrite(table, tables[table]),
            )

        stage_tables({d.raw_table: raw_tables[d] for d in DATASETS})
        stage_tables(
            {
                d.store_table: build_store_table(staging.read(d.raw_table), d)
                for d in DATASETS
            }
        )
        store_tables = read_store_tables(staging)
        checks = check_keys(store_tables)
        if failures := describe_failures(checks):
            log.error("The load was refused: %s", failures)
            for table in STAGES["raw"] + STAGES["store"]:
                staging.serve_as(table, f"refused_{table}")
        else:
            stage_tables(build_publish_tables(store_tables))
    return checks


@job
def check_then_publish(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Try to publish the CSV export, then the Parquet export; report the live tables after each."""
    warehouse = warehouse or Warehouse.scratch(spark)
    readers = [
        lambda: read_csv_datasets(spark, unpack_extract(spark, data_dir)),
        lambda: read_datasets(spark, data_dir),
    ]
    report_rows = []
    for load_number, read_load in enumerate(readers, start=1):
        violations = _count_violations(read_load, warehouse)
        live_tables = [table for table in SERVED_TABLES if warehouse.exists(table)]
        row_counts = (
            dict(warehouse.row_counts(live_tables).collect()) if live_tables else {}
        )
        for table in SERVED_TABLES:
            report_rows.append(
                (load_number, table, violations == 0, violations, row_counts.get(table))
            )
    return create_small_df(spark, report_rows, _REPORT_SCHEMA)


def _count_violations(
    read_load: Callable[[], Mapping[Dataset, DataFrame]], warehouse: Warehouse
) -> int | None:
    """Try to publish a load. Return its key violation count, or None if a column is missing."""
    try:
        raw_tables = read_load()
    except MissingColumnsError as error:
        log.error("The load was refused: %s", error)
        return None
    return sum(
        check.violations for check in validate_and_publish_load(raw_tables, warehouse)
    )
