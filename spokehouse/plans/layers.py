"""DataFrame transformations for the store and publish layers."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from spokehouse.datasets import DATASETS, HEADERS, LINES, PRODUCTS, Dataset, ColumnType
from spokehouse.functions.dates import lead_time
from spokehouse.functions.money import extended_price
from spokehouse.functions.parsing import parse
from spokehouse.functions.products import DEFAULT_COLOR, infer_category, preference
from spokehouse.operators.joins import skew_safe_join, semi_join, anti_join
from spokehouse.operators.ranking import max_record_per_group
from spokehouse.operators.rows import estimate_num_partitions
from spokehouse.operators.schema import require_columns, cast_columns
from spokehouse.plans.sales import (
    aggregate_measures,
    select_sales_measures,
    count_headers,
    join_sales,
    add_line_measures,
    order_year,
    scale_by_header_count,
)
from spokehouse.sources.exports import read_dataset, read_export
from spokehouse.sources.keyed_table import KeyedTable
from spokehouse.sources.warehouse import Warehouse

# Report input: a directory of Parquet exports, or a warehouse populated by a load.
Source = str | Warehouse

PUBLISHED_PRODUCTS = "publish_product"
PUBLISHED_ORDERS = "publish_orders"

# Partition columns of the published orders table when it is partitioned by month.
MONTH_COLUMNS = ["OrderYear", "OrderMonth"]

# Target order lines per task, sized so per-order aggregation and report sorts fit in memory.
_TASK_LINES = 250_000

# Change feed metadata columns. The product feed has no `change_type`.
_CHANGE_COLUMNS = ("update_id", "changed_at", "received_at", "change_type")


def deduplicate_products(typed_products: DataFrame, *aggregates: Column) -> DataFrame:
    """Keep the most complete record per ProductID. Null IDs are treated as a single product."""
    deduplicated = max_record_per_group(
        typed_products, [PRODUCTS.key], preference(), *aggregates
    )
    extra_columns = deduplicated.drop(*PRODUCTS.columns, "completeness_score").columns
    return deduplicated.select(*PRODUCTS.columns, *extra_columns)


def fill_missing_product_attributes(products: DataFrame) -> DataFrame:
    """Fill null colors with the default and infer null categories from the subcategory."""
    return products.withColumns(
        {
            "Color": coalesce("Color", lit(DEFAULT_COLOR)),
            "ProductCategoryName": coalesce("ProductCategoryName", infer_category()),
        }
    )


def join_orders(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Inner join lines to headers on order ID, adding lead time and extended price."""
    headers = headers.withColumnRenamed("Freight", "TotalOrderFreight")
    headers_with_lead_time = headers.withColumn("LeadTimeInBusinessDays", lead_time())
    joined = skew_safe_join(lines, headers_with_lead_time, [HEADERS.key])
    return joined.withColumn("TotalLineExtendedPrice", extended_price())


def join_products(
    rows: DataFrame, products: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Left join the given product columns onto `rows`. IDs in `products` must be unique.

    If the result will be aggregated, pre-aggregate by product to reduce the join input.
    """
    return skew_safe_join(
        rows, products.select(PRODUCTS.key, *columns), [PRODUCTS.key], "left"
    )


def join_products_to_totals(
    totals: DataFrame, products: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Like `join_products`, for per-product totals, which have no skew and can reuse shuffles."""
    return totals.join(products.select(PRODUCTS.key, *columns), PRODUCTS.key, "left")


def cast_change_feed(feed: DataFrame, dataset: Dataset) -> DataFrame:
    """Cast a batch or streaming change feed to the dataset's schema, keeping change metadata."""
    require_columns(feed, dataset.columns, dataset.feed)
    return cast_columns(
        feed, dataset, keep=[c for c in _CHANGE_COLUMNS if c in feed.columns]
    )


class Layers:
    """Access to each pipeline layer as lazily evaluated DataFrames.

    A warehouse source reads the tables persisted by a load, avoiding repeated casts and joins.
    A Parquet export source recomputes the layers without persisting or validating them.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self._spark = spark
        self._source = source
        self._is_saved = isinstance(source, Warehouse)

    def table(self, name: str) -> DataFrame:
        """Read a source table, such as the holidays, without transforming it."""
        if self._is_saved:
            return self._source.read(name)
        return read_export(self._spark, self._source, name)

    def loaded(self, dataset: Dataset) -> DataFrame:
        """Return a dataset's raw records as of the last full load."""
        if self._is_saved:
            return self.table(dataset.raw_table)
        return read_dataset(self._spark, self._source, dataset)

    def raw(self, dataset: Dataset) -> DataFrame:
        """Return a dataset's current raw records, including applied incremental updates."""
        snapshot = self.loaded(dataset)
        if not (self._is_saved and self._source.exists(dataset.raw_feed)):
            return snapshot
        store = KeyedTable(self._source, dataset.store_table, dataset.key)
        if not store.exists():
            return snapshot
        keyed_snapshot = snapshot.withColumn(
            "_id", parse(dataset.key, ColumnType.BIGINT)
        )
        changed_keys = store.changed_keys().withColumnRenamed(dataset.key, "_id")
        unchanged = anti_join(keyed_snapshot, changed_keys, ["_id"]).drop("_id")
        applied = semi_join(
            self.table(dataset.raw_feed), store.read(), ["update_id"]
        ).distinct()
        return unchanged.unionByName(
            applied.select(dataset.columns), allowMissingColumns=True
        )

    def all_raw(self) -> dict[Dataset, DataFrame]:
        return {dataset: self.raw(dataset) for dataset in DATASETS}

    def typed(self, dataset: Dataset) -> DataFrame:
        """Return all rows cast to the dataset's schema. Products are not deduplicated."""
        if self._is_saved and dataset is not PRODUCTS:
            return self.table(dataset.store_table).select(dataset.columns)
        return cast_columns(self.raw(dataset), dataset)

    def changes(self, dataset: Dataset) -> DataFrame:
        """Return a dataset's typed change feed. For a warehouse, this is every landed change."""
        feed_table = dataset.raw_feed if self._is_saved else dataset.feed
        return cast_change_feed(self.table(feed_table), dataset)

    @cached_property
    def headers(self) -> DataFrame:
        return self.typed(HEADERS)

    @cached_property
    def lines(self) -> DataFrame:
        return self.typed(LINES)

    @cached_property
    def stored_products(self) -> DataFrame:
        if self._is_saved:
            return self.table(PRODUCTS.store_table).select(PRODUCTS.columns)
        return deduplicate_products(self.typed(PRODUCTS))

    @cached_property
    def products(self) -> DataFrame:
        """The published products."""
        if self._is_saved:
            return self.table(PUBLISHED_PRODUCTS).select(PRODUCTS.columns)
        return fill_missing_product_attributes(self.stored_products)

    @cached_property
    def orders(self) -> DataFrame:
        """The published order lines."""
        if self._is_saved:
            return self.table(PUBLISHED_ORDERS).drop(*MONTH_COLUMNS)
        return join_orders(self.headers, self.lines)

    def sales(self, *group_cols: Column | str) -> DataFrame:
        """Return the published lines with sales measures and only the given header columns."""
        if self._is_saved:
            return select_sales_measures(self.orders, *group_cols)
        # Force a sort-merge join. Otherwise Spark compares the header counts' actual size with
        # the lines' compressed source size and broadcasts millions of lines.
        return join_sales(
            count_headers(self.headers, *group_cols).hint("merge"),
            add_line_measures(self.lines),
        )

    def order_sales(self, *group_cols: Column | str) -> DataFrame:
        """Like `sales`, for reports that need only the order ID and measures from each line."""
        if self._is_saved:
            return self.sales(*group_cols)
        order_totals = aggregate_measures(add_line_measures(self.lines), HEADERS.key)
        return join_sales(count_headers(self.headers, *group_cols), order_totals)

    def yearly_order_parts(self, *product_columns: str) -> DataFrame:
        """Aggregate sales by order, `OrderYear` and the given product columns.

        Lines are aggregated before the header join. Both sides then have few rows per order, so
        the result can stay partitioned by order for downstream window functions.

        Nearly every line forms its own group, so aggregation runs only after the shuffle, with a
        partition count that scales with the number of lines.
        """
        group_cols = [HEADERS.key, *product_columns]
        lines = (
            self.sales(order_year())
            if self._is_saved
            else add_line_measures(self.lines)
        )
        num_partitions = estimate_num_partitions(
            self._spark, lines.count(), _TASK_LINES
        )
        enriched = join_products(lines, self.products, product_columns).repartition(
            num_partitions, *group_cols
        )
        if self._is_saved:
            return aggregate_measures(enriched, *group_cols, "OrderYear").repartition(
                num_partitions, HEADERS.key
            )
        subtotals = aggregate_measures(enriched, *group_cols).repartition(
            num_partitions, HEADERS.key
        )
        header_counts = count_headers(self.headers, order_year()).repartition(
            num_partitions, HEADERS.key
        )
        return scale_by_header_count(
            subtotals.join(header_counts.hint("merge"), HEADERS.key)
        )
