"""Incrementally update the warehouse between full loads."""

import logging
from collections.abc import Mapping
from contextlib import ExitStack
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, trunc

from spokehouse.concurrency import map_concurrently, run_concurrently
from spokehouse.datasets import DATASETS, HEADERS, LINES, PRODUCTS, Dataset
from spokehouse.errors import DataCheckError
from spokehouse.incremental.orders import MonthlyOrders, affected_orders
from spokehouse.operators.changes import prepare_changes_for_merge, with_null_version
from spokehouse.operators.joins import skew_safe_join
from spokehouse.operators.rows import union_all
from spokehouse.plans.analysis import (
    LEAD_TIMES,
    TOP_COLORS,
    build_analyses,
    write_analysis_tables,
)
from spokehouse.plans.layers import (
    PUBLISHED_ORDERS,
    PUBLISHED_PRODUCTS,
    fill_missing_product_attributes,
    join_orders,
    cast_change_feed,
)
from spokehouse.plans.publish import build_publish_tables
from spokehouse.plans.raw import stage_feed
from spokehouse.plans.store import (
    KEY_CHECKS,
    LOAD_ID,
    read_store_tables,
    build_store_table,
)
from spokehouse.registry import job
from spokehouse.sources.changeset import Changeset
from spokehouse.sources.exports import read_datasets, read_feeds
from spokehouse.sources.keyed_table import Bucketing, KeyedTable
from spokehouse.sources.scratch import materialize
from spokehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Control total columns for each table that an update modifies: (amount, lead time in days).
_CONTROL_TOTALS = {
    PRODUCTS.store_table: ("ListPrice", "NULL"),
    HEADERS.store_table: ("Freight", "NULL"),
    LINES.store_table: ("UnitPrice", "NULL"),
    PUBLISHED_PRODUCTS: ("ListPrice", "NULL"),
    PUBLISHED_ORDERS: ("TotalLineExtendedPrice", "LeadTimeInBusinessDays"),
    TOP_COLORS: ("Revenue", "NULL"),
    LEAD_TIMES: ("NULL", "AvgLeadTimeInBusinessDays"),
}


def apply_feeds(
    feeds: Mapping[Dataset, DataFrame],
    warehouse: Warehouse,
    bucketing: Bucketing | None = None,
) -> None:
    """Land change feeds and apply them to the store, publish and analysis tables.

    The update is all-or-nothing across tables. Feeds only need to contain new changes; already
    applied or stale changes trigger no rewrite. Key constraints are not validated.

    The first update after a full load buckets the store tables and partitions the published orders
    by month. Later updates rewrite only the buckets with changed keys and the partitions with
    changed orders.
    """
    spark = warehouse.spark
    changes = {
        d: prepare_changes_for_merge(cast_change_feed(feed, d), d.key)
        for d, feed in feeds.items()
    }
    if all(feed.isEmpty() for feed in feeds.values()):
        return
    store_tables = _prepare_for_merges(warehouse, bucketing)

    with ExitStack() as stack, warehouse.changes() as changeset:

        def stage_dataset_merge(dataset: Dataset) -> DataFrame:
            new_changes = stack.enter_context(
                store_tables[dataset].news_in(changes[dataset])
            )
            store_tables[dataset].stage_merge(changeset, new_changes)
            return new_changes

        new_changes, _ = run_concurrently(
            spark,
            lambda: map_concurrently(spark, feeds, stage_dataset_merge),
            lambda: map_concurrently(
                spark, feeds, lambda d: stage_feed(changeset, warehouse, d, feeds[d])
            ),
        )
        if new_changes := {
            dataset: df for dataset, df in new_changes.items() if not df.isEmpty()
        }:
            _stage_downstream_layers(changeset, warehouse, new_changes)
            for dataset in new_changes:
                warehouse.set_property(dataset.store_table, KEY_CHECKS, None)


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return row counts and control totals for the store, publish and analysis tables."""
    return union_all(
        warehouse.read(table).selectExpr(
            f"'{table}' AS table_name",
            "count(*) AS row_count",
            f"cast(sum({amount_col}) AS decimal(38,4)) AS amount",
            f"double(sum({days_col})) AS lead_days",
        )
        for table, (amount_col, days_col) in _CONTROL_TOTALS.items()
    )


@job
def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    late_month: date = date(2026, 2, 1),
    bucketing: Bucketing = Bucketing(),
) -> DataFrame:
    """Load the export, apply the feeds in two batches, and report control totals after each.

    The second batch contains the changes received in `late_month`, so they arrive out of order.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    typed_dfs = {
        d: build_store_table(df, d) for d, df in read_datasets(spark, data_dir).items()
    }
    _save_for_merges(typed_dfs, warehouse, bucketing)
    write_analysis_tables(warehouse)

    feeds, reports = read_feeds(spark, data_dir), []
    is_late = trunc("received_at", "month").eqNullSafe(lit(late_month.replace(day=1)))
    for update_number, batch_filter in enumerate([~is_late, is_late], start=1):
        apply_feeds(
            {dataset: feed.where(batch_filter) for dataset, feed in feeds.items()},
            warehouse,
        )
        totals = compute_control_totals(warehouse).select(
            lit(update_number).alias("update_number"), "*"
        )
        reports.append(materialize(totals))
    return union_all(reports)


def _keyed_store_tables(
    warehouse: Warehouse, bucketing: Bucketing | None
) -> dict[Dataset, KeyedTable]:
    return {
        d: KeyedTable(warehouse, d.store_table, d.key, bucketing=bucketing)
        for d in DATASETS
    }


def _prepare_for_merges(
    warehouse: Warehouse, bucketing: Bucketing | None
) -> dict[Dataset, KeyedTable]:
    stored_load_id = warehouse.get_property(LINES.store_table, LOAD_ID)
    if stored_load_id not in (None, warehouse.get_property(PUBLISHED_ORDERS, LOAD_ID)):
        raise DataCheckError(
            f"Load {stored_load_id} is stored but not published: finish it first"
        )
    store_tables = _keyed_store_tables(warehouse, bucketing)
    if not all(table.exists() for table in store_tables.values()):
        _save_for_merges(read_store_tables(warehouse), warehouse, bucketing)
    elif not warehouse.partition_columns(PUBLISHED_ORDERS):
        MonthlyOrders(warehouse).publish(warehouse.read(PUBLISHED_ORDERS))
    return store_tables


def _save_for_merges(
    typed_dfs: Mapping[Dataset, DataFrame],
    warehouse: Warehouse,
    bucketing: Bucketing | None,
) -> None:
    """Write bucketed store tables and publish them, partitioning the orders by month."""
    spark = warehouse.spark
    store_tables = _keyed_store_tables(warehouse, bucketing)
    with warehouse.changes() as changeset:
        map_concurrently(
            spark,
            store_tables,
            lambda d: store_tables[d].stage_load(
                changeset, with_null_version(typed_dfs[d])
            ),
        )
        publish_tables = build_publish_tables(read_store_tables(changeset))
        run_concurrently(
            spark,
            lambda: changeset.overwrite(
                PUBLISHED_PRODUCTS, publish_tables[PUBLISHED_PRODUCTS]
            ),
            lambda: MonthlyOrders(warehouse).stage(
                changeset, publish_tables[PUBLISHED_ORDERS]
            ),
        )


def _stage_downstream_layers(
    changeset: Changeset, warehouse: Warehouse, new_changes: Mapping[Dataset, DataFrame]
) -> None:
    """Stage updates to the publish and analysis tables, based on the staged store tables."""
    store_tables = read_store_tables(changeset)
    if PRODUCTS in new_changes:
        changeset.overwrite(
            PUBLISHED_PRODUCTS, fill_missing_product_attributes(store_tables[PRODUCTS])
        )
    if HEADERS in new_changes or LINES in new_changes:
        order_ids = affected_orders(warehouse.read(LINES.store_table), new_changes)
        headers, lines = (
            skew_safe_join(store_tables[d], order_ids, [HEADERS.key], "semi")
            for d in (HEADERS, LINES)
        )
        monthly_orders = MonthlyOrders(warehouse)
        months = monthly_orders.stage_correction(
            changeset, order_ids, join_orders(headers, lines)
        )
        log.info(
            "Rewriting %d months of %s", len(months), warehouse.name(PUBLISHED_ORDERS)
        )
    analyses = build_analyses(
        changeset.read(PUBLISHED_ORDERS), changeset.read(PUBLISHED_PRODUCTS)
    )
    map_concurrently(
        warehouse.spark,
        analyses,
        lambda table: changeset.overwrite(table, analyses[table]),
    )
