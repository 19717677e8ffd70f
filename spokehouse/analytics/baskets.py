"""Market basket analysis. Each order, regardless of size, is treated as a set of products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, desc, size

from spokehouse.operators.itemsets import frequent_sets
from spokehouse.operators.joins import skew_safe_join
from spokehouse.operators.ranking import top_n_per_group
from spokehouse.operators.rows import estimate_num_partitions
from spokehouse.plans.layers import Layers, Source
from spokehouse.registry import job
from spokehouse.sources.scratch import materialize

# Target number of order lines that each task deduplicates in memory.
_TASK_LINES = 1_000_000


def find_co_purchased_products(lines: DataFrame, n: int, min_orders: int) -> DataFrame:
    """Return each product's top `n` co-purchased products with at least `min_orders` shared orders.

    `confidence` is the fraction of the product's orders that contain the partner. `lift` is the
    confidence divided by the fraction of all orders that contain the partner.
    """
    basket_items = _distinct_basket_items(lines)
    total_orders = basket_items.select("basket").distinct().count()
    orders_per_product = basket_items.groupBy("item").count()

    pairs = frequent_sets(basket_items, min_orders, max_size=2).selectExpr(
        "stack(2, items[0], items[1], items[1], items[0]) AS (ProductID, partner_id)",
        "support AS pair_orders",
    )
    sort_order = [desc("pair_orders"), "partner_id"]
    partners = top_n_per_group(pairs, ["ProductID"], sort_order, n, "partner_rank")
    for join_key, count_col in (
        ("ProductID", "own_orders"),
        ("partner_id", "partner_orders"),
    ):
        partners = skew_safe_join(
            partners, orders_per_product.toDF(join_key, count_col), [join_key]
        )
    return partners.selectExpr(
        "ProductID",
        "partner_rank",
        "partner_id",
        "pair_orders",
        "pair_orders / own_orders AS confidence",
        f"(pair_orders / own_orders) / (partner_orders / {total_orders}L) AS lift",
    )


def find_frequent_itemsets(
    lines: DataFrame, min_orders: int, max_size: int
) -> DataFrame:
    """Return all itemsets of 2 to `max_size` products found in at least `min_orders` orders."""
    return frequent_sets(_distinct_basket_items(lines), min_orders, max_size).select(
        array_join(col("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        col("support").alias("order_count"),
    )


@job
def products_bought_together(
    spark: SparkSession, source: Source, n: int = 5, min_orders: int = 3
) -> DataFrame:
    """Find the `n` products most often ordered together with each product."""
    return find_co_purchased_products(Layers(spark, source).lines, n, min_orders)


@job
def frequent_product_sets(
    spark: SparkSession, source: Source, min_orders: int = 10, max_size: int = 4
) -> DataFrame:
    """Find all sets of two to `max_size` products that are frequently ordered together."""
    return find_frequent_itemsets(Layers(spark, source).lines, min_orders, max_size)


def _distinct_basket_items(lines: DataFrame) -> DataFrame:
    basket_items = lines.selectExpr("SalesOrderID AS basket", "ProductID AS item")
    num_partitions = estimate_num_partitions(
        lines.sparkSession, lines.count(), _TASK_LINES
    )
    return materialize(
        basket_items.dropna().repartition(num_partitions, "basket").distinct()
    )
