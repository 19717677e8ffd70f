"""Streaming jobs that upsert into a table with one current row per key."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from spokehouse.datasets import LINES, PRODUCTS
from spokehouse.functions.money import extended_price
from spokehouse.operators.changes import prepare_changes_for_merge
from spokehouse.operators.schema import cast_columns
from spokehouse.plans.layers import deduplicate_products, cast_change_feed
from spokehouse.registry import job
from spokehouse.sources.keyed_table import BUCKET, Bucketing, KeyedTable
from spokehouse.sources.warehouse import Warehouse
from spokehouse.streaming.runner import StreamRun

CURRENT_LINES = "current_order_lines"


def keep_best_products(
    products: DataFrame, warehouse: Warehouse, bucketing: Bucketing = Bucketing()
) -> DataStreamWriter:
    """Upsert each product's most complete record, and its `rows_seen`, into `store_products`.

    Streaming state holds one row per product. `rows_seen` increases monotonically, so it serves as
    the version column.
    """
    table = KeyedTable(
        warehouse, PRODUCTS.store_table, PRODUCTS.key, ["rows_seen"], bucketing
    )
    deduplicated = deduplicate_products(
        cast_columns(products, PRODUCTS), count("*").alias("rows_seen")
    )
    return deduplicated.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.merge(batch_df)
    )


def keep_current_lines(
    line_feed: DataFrame, warehouse: Warehouse, bucketing: Bucketing = Bucketing()
) -> DataStreamWriter:
    """Merge the line feed's upserts and deletes into the target table, adding extended price."""
    table = KeyedTable(warehouse, CURRENT_LINES, LINES.key, bucketing=bucketing)
    changes = prepare_changes_for_merge(
        cast_change_feed(line_feed, LINES), LINES.key
    ).select(
        *LINES.columns,
        extended_price().alias("TotalLineExtendedPrice"),
        "update_id",
        "changed_at",
        "change_type",
    )
    return changes.writeStream.foreachBatch(lambda batch_df, _: table.merge(batch_df))


@job
def stream_store_products(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    bucketing: Bucketing = Bucketing(),
) -> DataFrame:
    """Stream the product rows, keeping the most complete record of each product."""
    run = StreamRun(spark, data_dir, warehouse)
    build_writer = partial(
        keep_best_products, warehouse=run.warehouse, bucketing=bucketing
    )
    run.process(PRODUCTS.store_table, [PRODUCTS.name], build_writer)
    return run.warehouse.read(PRODUCTS.store_table).drop(BUCKET)


@job
def stream_current_order_lines(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    bucketing: Bucketing = Bucketing(),
) -> DataFrame:
    """Stream the line feed, maintaining the current state of every changed order line."""
    run = StreamRun(spark, data_dir, warehouse)
    build_writer = partial(
        keep_current_lines, warehouse=run.warehouse, bucketing=bucketing
    )
    run.process(CURRENT_LINES, [LINES.feed], build_writer)
    return run.warehouse.read(CURRENT_LINES).drop(BUCKET)
