"""The store layer: typed tables with deduplicated products, and their key constraint checks."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct, zeroifnull

from spokehouse.datasets import (
    DATASETS,
    HEADERS,
    LINE_PARENTS,
    LINES,
    PRODUCTS,
    Dataset,
)
from spokehouse.errors import KeyCheckError
from spokehouse.operators.keys import count_references, count_by_key
from spokehouse.operators.rows import create_small_df, union_all
from spokehouse.operators.schema import (
    find_cast_failures,
    require_valid_casts,
    cast_columns,
)
from spokehouse.plans.layers import deduplicate_products
from spokehouse.registry import job
from spokehouse.sources.changeset import Changeset
from spokehouse.sources.exports import read_dataset, read_datasets
from spokehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Store table property holding the key check status, "passed" or "failed". Cleared on overwrite.
KEY_CHECKS = "spokehouse.key_checks"

# Table property holding the ID of the load that completed the table. Cleared on overwrite.
LOAD_ID = "spokehouse.load_id"


class KeyCheck(NamedTuple):
    """Result of a key check. Violations are duplicate primary key values or orphaned rows."""

    check_type: str
    table_name: str
    column_name: str
    row_count: int
    violations: int


_KEY_CHECK_SCHEMA = "check_type string, table_name string, column_name string, row_count bigint, violations bigint"


def build_store_table(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Cast raw rows to the store schema. Only products are deduplicated, by completeness."""
    typed_df = cast_columns(raw_df, dataset)
    return deduplicate_products(typed_df) if dataset is PRODUCTS else typed_df


def write_store_tables(
    raw_dfs: Mapping[Dataset, DataFrame], warehouse: Warehouse, strict: bool = False
) -> None:
    """Overwrite the three store tables.

    With `strict`, an unparseable number or flag raises `UnreadableValuesError` before any write.
    """
    if strict:
        require_valid_casts(find_cast_failures(raw_dfs))
    warehouse.overwrite_all(
        {d.store_table: build_store_table(raw_dfs[d], d) for d in DATASETS}
    )


def read_store_tables(tables: Warehouse | Changeset) -> dict[Dataset, DataFrame]:
    """Read the store tables, excluding the version columns used by incremental updates."""
    return {d: tables.read(d.store_table).select(d.columns) for d in DATASETS}


def check_keys(store_dfs: Mapping[Dataset, DataFrame]) -> list[KeyCheck]:
    """Check the three primary and two foreign keys in one query that shuffles each key once."""
    line_id_counts = count_by_key(store_dfs[LINES], [LINES.key])
    line_pk_check = _key_check_expr(
        "primary", LINES, LINES.key, "row_count", "int(row_count > 1)"
    )
    results = [line_id_counts.select(array(line_pk_check).alias("checks"))]
    for parent in LINE_PARENTS.values():
        orphan_count_sql = f"if(parent_rows = 0 OR {parent.key} IS NULL, child_rows, 0)"
        checks = array(
            _key_check_expr(
                "primary", parent, parent.key, "parent_rows", "int(parent_rows > 1)"
            ),
            _key_check_expr(
                "foreign", LINES, parent.key, "child_rows", orphan_count_sql
            ),
        )
        reference_counts = count_references(
            store_dfs[parent], store_dfs[LINES], [parent.key]
        )
        results.append(reference_counts.select(checks.alias("checks")))
    return [
        KeyCheck(*row) for row in union_all(results).select(inline("checks")).collect()
    ]


def check_store_tables(warehouse: Warehouse) -> list[KeyCheck]:
    """Check the keys of the saved store tables and record the status as a table property."""
    checks = check_keys(read_store_tables(warehouse))
    status = "failed" if describe_failures(checks) else "passed"
    for dataset in DATASETS:
        warehouse.set_property(dataset.store_table, KEY_CHECKS, status)
    return checks


def require_valid_keys(warehouse: Warehouse) -> None:
    """Raise `KeyCheckError` on key violations. Skip the checks if all tables already passed."""
    if all(
        warehouse.get_property(d.store_table, KEY_CHECKS) == "passed" for d in DATASETS
    ):
        return
    checks = check_store_tables(warehouse)
    if failures := describe_failures(checks):
        raise KeyCheckError(failures, sum(check.violations for check in checks))


def describe_failures(checks: Sequence[KeyCheck]) -> str:
    """Return a message listing the failed checks, or an empty string if all passed."""
    return "; ".join(
        f"{c.check_type} key {c.table_name}.{c.column_name} has {c.violations} violations"
        for c in checks
        if c.violations
    )


@job
def store_products(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Cast the product master and save the most complete record for each product."""
    return _store_export(spark, data_dir, PRODUCTS, warehouse)


@job
def store_sales_order_header(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Cast and save the order headers. Month-only dates default to the first of the month."""
    return _store_export(spark, data_dir, HEADERS, warehouse)


@job
def store_sales_order_detail(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Cast and save the order lines, with monetary amounts as exact decimals."""
    return _store_export(spark, data_dir, LINES, warehouse)


@job
def store_and_check_keys(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save the three store tables and report all five key checks, whether they pass or fail."""
    warehouse = warehouse or Warehouse.scratch(spark)
    write_store_tables(read_datasets(spark, data_dir), warehouse)
    checks = check_store_tables(warehouse)
    if failures := describe_failures(checks):
        log.error("The store stage failed: %s", failures)
    return create_small_df(spark, checks, _KEY_CHECK_SCHEMA).withColumn(
        "passed", col("violations") == 0
    )


def _store_export(
    spark: SparkSession, data_dir: str, dataset: Dataset, warehouse: Warehouse | None
) -> DataFrame:
    df = build_store_table(read_dataset(spark, data_dir, dataset), dataset)
    return (warehouse or Warehouse.scratch(spark)).save(dataset.store_table, df)


def _key_check_expr(
    check_type: str,
    dataset: Dataset,
    column: str,
    row_count_sql: str,
    violations_sql: str,
) -> Column:
    """Build an aggregate `KeyCheck` struct from SQL for the per-key row and violation counts."""
    return struct(
        lit(check_type).alias("check_type"),
        lit(dataset.store_table).alias("table_name"),
        lit(column).alias("column_name"),
        zeroifnull(F.sum(expr(row_count_sql))).alias("row_count"),
        zeroifnull(F.sum(expr(violations_sql))).alias("violations"),
    )
