"""Merge the product and order header change feeds into their target tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, when

from spokehouse.datasets import HEADERS, PRODUCTS
from spokehouse.functions.products import ATTRIBUTES
from spokehouse.operators.changes import prepare_changes_for_merge, with_null_version
from spokehouse.operators.joins import skew_safe_join
from spokehouse.plans.layers import (
    PUBLISHED_PRODUCTS,
    Layers,
    fill_missing_product_attributes,
)
from spokehouse.registry import job
from spokehouse.sources.deliveries import split_into_deliveries
from spokehouse.sources.keyed_table import Bucketing, KeyedTable
from spokehouse.sources.warehouse import Warehouse


def label_merge_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each product in the merge result as `inserted`, `updated` or `unchanged`."""
    attributes = struct(*ATTRIBUTES)
    previous = before.select(PRODUCTS.key, attributes.alias("_before"))
    action = (
        when(isnull("_before"), "inserted")
        .when(col("_before") == attributes, "unchanged")
        .otherwise("updated")
    )
    joined = skew_safe_join(after, previous, [PRODUCTS.key], "left", nulls_match=True)
    return joined.select(*PRODUCTS.columns, action.alias("merge_action"))


@job
def merge_product_updates(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    bucketing: Bucketing = Bucketing(),
) -> DataFrame:
    """Publish the products, upsert their change feed, and return each with its merge action."""
    warehouse = warehouse or Warehouse.scratch(spark)
    layers = Layers(spark, data_dir)
    table = KeyedTable(warehouse, PUBLISHED_PRODUCTS, PRODUCTS.key, bucketing=bucketing)
    table.load(with_null_version(layers.products))
    table.merge(
        fill_missing_product_attributes(
            prepare_changes_for_merge(layers.changes(PRODUCTS), PRODUCTS.key)
        )
    )
    return label_merge_actions(layers.products, table.read())


@job
def merge_header_updates(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = 3,
    bucketing: Bucketing = Bucketing(),
) -> DataFrame:
    """Load the headers, then merge new, corrected and cancelled orders in arrival order.

    Rows with no applied change have a null `update_id`.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    layers = Layers(spark, data_dir)
    table = KeyedTable(warehouse, HEADERS.store_table, HEADERS.key, bucketing=bucketing)
    table.load(with_null_version(layers.headers))
    for batch in split_into_deliveries(layers.changes(HEADERS), batches):
        table.merge(prepare_changes_for_merge(batch, HEADERS.key))
    return table.read().select(*HEADERS.columns, "update_id")
