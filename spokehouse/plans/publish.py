"""The publish layer: product and order tables for downstream consumers."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from spokehouse.datasets import HEADERS, LINES, PRODUCTS, Dataset
from spokehouse.operators.rows import repartition_small_scan
from spokehouse.plans.layers import (
    PUBLISHED_ORDERS,
    PUBLISHED_PRODUCTS,
    Layers,
    Source,
    fill_missing_product_attributes,
    join_orders,
)
from spokehouse.plans.store import LOAD_ID, read_store_tables, require_valid_keys
from spokehouse.registry import job
from spokehouse.sources.warehouse import Warehouse


def build_publish_tables(
    store_dfs: Mapping[Dataset, DataFrame],
) -> dict[str, DataFrame]:
    """Build the DataFrames for both publish tables, keyed by table name."""
    return {
        PUBLISHED_PRODUCTS: fill_missing_product_attributes(store_dfs[PRODUCTS]),
        PUBLISHED_ORDERS: join_orders(store_dfs[HEADERS], store_dfs[LINES]),
    }


def write_publish_tables(
    warehouse: Warehouse,
    tables: Collection[str] = (PUBLISHED_PRODUCTS, PUBLISHED_ORDERS),
) -> None:
    """Publish the persisted store tables. Invalid keys raise `KeyCheckError` before any write."""
    require_valid_keys(warehouse)
    publish_dfs = build_publish_tables(read_store_tables(warehouse))
    warehouse.overwrite_all({table: publish_dfs[table] for table in tables})
    for table in tables:
        warehouse.set_property(
            table, LOAD_ID, warehouse.get_property(LINES.store_table, LOAD_ID)
        )


@job
def publish_product(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the product master, filling in missing colors and categories."""
    products = fill_missing_product_attributes(Layers(spark, source).stored_products)
    return _publish(
        PUBLISHED_PRODUCTS, products, source, warehouse or Warehouse.scratch(spark)
    )


@job
def publish_orders(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish order lines with their header columns, lead time and extended price.

    Keys are validated only when the source is also the target warehouse. Otherwise, lines without
    a header are dropped and duplicate headers produce duplicate lines.
    """
    layers = Layers(spark, source)
    orders = join_orders(layers.headers, repartition_small_scan(layers.lines))
    return _publish(
        PUBLISHED_ORDERS, orders, source, warehouse or Warehouse.scratch(spark)
    )


def _publish(
    table: str, df: DataFrame, source: Source, warehouse: Warehouse
) -> DataFrame:
    if source != warehouse:
        return warehouse.save(table, df)
    write_publish_tables(warehouse, [table])
    return warehouse.read(table)
