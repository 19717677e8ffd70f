"""A star schema for reporting tools: sales facts with product, customer and date dimensions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    day,
    dayname,
    expr,
    greatest,
    least,
    lit,
    month,
    year,
)

from spokehouse.concurrency import map_concurrently
from spokehouse.errors import KeyCheckError
from spokehouse.operators.joins import skew_safe_join
from spokehouse.operators.keys import count_references
from spokehouse.operators.ordered import OrderedGroups
from spokehouse.operators.rows import create_empty_df, create_small_df, union_all
from spokehouse.plans.layers import Layers, Source, join_orders
from spokehouse.registry import job
from spokehouse.sources.changeset import Changeset
from spokehouse.sources.scratch import materialize
from spokehouse.sources.warehouse import Warehouse

FACT_TABLE = "fact_sales"
PRODUCT_DIMENSION = "dim_product"
CUSTOMER_DIMENSION = "dim_customer"
DATE_DIMENSION = "dim_date"

# Surrogate key of the unknown member, which has null attributes. Null IDs and dates map to it.
UNKNOWN_MEMBER_KEY = 0

# Maps each dimension to its surrogate key and the fact table foreign keys that reference it.
_FOREIGN_KEYS = {
    PRODUCT_DIMENSION: ("product_key", ["product_key"]),
    CUSTOMER_DIMENSION: ("customer_key", ["customer_key"]),
    DATE_DIMENSION: ("date_key", ["order_date_key", "ship_date_key"]),
}
_FACT_KEYS = [column for _, columns in _FOREIGN_KEYS.values() for column in columns]
_NATURAL_KEYS = {PRODUCT_DIMENSION: "ProductID", CUSTOMER_DIMENSION: "CustomerID"}


def write_star(
    orders: DataFrame,
    products: DataFrame,
    warehouse: Warehouse,
    headers_and_lines: tuple[DataFrame, DataFrame] | None = None,
) -> None:
    """Rebuild the fact table and all three dimensions from the publish tables in one changeset.

    Surrogate keys are stable, even for members missing from the source. Raises `KeyCheckError`
    and commits nothing unless every foreign key matches exactly one dimension member.

    If `orders` is an unmaterialized join, also pass its inputs as `headers_and_lines`. Surrogate
    keys are then looked up before the join, which avoids shuffling the wide fact rows.
    """
    references = materialize(_get_dimension_references(orders))
    builders = {
        PRODUCT_DIMENSION: lambda: _assign_surrogate_keys(
            _build_product_members(references, products), PRODUCT_DIMENSION, warehouse
        ).fillna(False, "product_inferred"),
        CUSTOMER_DIMENSION: lambda: _assign_surrogate_keys(
            references.select("CustomerID", "first_order_date"),
            CUSTOMER_DIMENSION,
            warehouse,
        ),
        DATE_DIMENSION: lambda: _build_date_dimension(references),
    }
    with warehouse.changes() as changeset:
        map_concurrently(
            warehouse.spark,
            builders,
            lambda name: changeset.overwrite(name, builders[name]()),
        )
        if headers_and_lines:
            headers, lines = headers_and_lines
            headers = _lookup_surrogate_key(headers, CUSTOMER_DIMENSION, changeset)
            facts = join_orders(
                headers, _lookup_surrogate_key(lines, PRODUCT_DIMENSION, changeset)
            )
        else:
            facts = _lookup_surrogate_key(
                _lookup_surrogate_key(orders, CUSTOMER_DIMENSION, changeset),
                PRODUCT_DIMENSION,
                changeset,
            )
        date_keys = {
            "order_date_key": date_key("OrderDate"),
            "ship_date_key": date_key("ShipDate"),
        }
        fact_cols = orders.drop(
            *_NATURAL_KEYS.values(), "OrderDate", "ShipDate"
        ).columns
        changeset.overwrite(
            FACT_TABLE, facts.withColumns(date_keys).select(*fact_cols, *_FACT_KEYS)
        )
        _require_one_member_per_key(changeset)


def read_star(warehouse: Warehouse) -> DataFrame:
    """Read the facts with their keys, joined to the main product and customer attributes."""
    sales = warehouse.read(FACT_TABLE)
    # Join customers first: facts are stored clustered by order and compress well while that holds.
    for dimension in (CUSTOMER_DIMENSION, PRODUCT_DIMENSION):
        members = _hint_shuffle_hash(warehouse.read(dimension))
        sales = skew_safe_join(sales, members, _FOREIGN_KEYS[dimension][1])
    return sales.select(
        "SalesOrderID",
        "SalesOrderDetailID",
        "TotalLineExtendedPrice",
        *_FACT_KEYS,
        "ProductID",
        "product_inferred",
        "ProductCategoryName",
        "CustomerID",
        "first_order_date",
    )


def date_key(date_col: str) -> Column:
    """Convert a date to a yyyyMMdd integer key, or `UNKNOWN_MEMBER_KEY` if it is null."""
    return coalesce(
        year(date_col) * 10_000 + month(date_col) * 100 + day(date_col),
        lit(UNKNOWN_MEMBER_KEY),
    )


@job
def build_sales_star(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the sales star schema with stable surrogate keys and return a denormalized view."""
    warehouse = warehouse or Warehouse.scratch(spark)
    layers = Layers(spark, source)
    if isinstance(source, Warehouse):
        write_star(layers.orders, layers.products, warehouse)
    else:
        products = materialize(layers.products)
        write_star(layers.orders, products, warehouse, (layers.headers, layers.lines))
    return read_star(warehouse)


def _get_dimension_references(orders: DataFrame) -> DataFrame:
    """Return one row per referenced product, and one per customer with their date range."""
    stack_args = "ProductID, NULL, NULL, NULL, NULL, CustomerID, OrderDate, ShipDate"
    stacked = orders.selectExpr(
        f"stack(2, {stack_args}) AS (ProductID, CustomerID, ordered, shipped)"
    )
    return stacked.groupBy("ProductID", "CustomerID").agg(
        F.min("ordered").alias("first_order_date"),
        F.min(least("ordered", "shipped")).alias("first_day"),
        F.max(greatest("ordered", "shipped")).alias("last_day"),
    )


def _hint_shuffle_hash(members: DataFrame) -> DataFrame:
    """Hint a shuffle hash join with the dimension as the build side, to avoid sorting the facts.

    Sequentially keyed members compress so well that Spark would otherwise broadcast millions.
    """
    return members.hint("shuffle_hash")


def _lookup_surrogate_key(
    df: DataFrame, dimension: str, changeset: Changeset
) -> DataFrame:
    """Replace the natural key in `df` with the dimension's surrogate key."""
    natural_key, (surrogate_key, _) = _NATURAL_KEYS[dimension], _FOREIGN_KEYS[dimension]
    lookup_df = _hint_shuffle_hash(
        changeset.read(dimension).select(natural_key, surrogate_key)
    )
    return (
        skew_safe_join(df, lookup_df, [natural_key], "left")
        .fillna(UNKNOWN_MEMBER_KEY, surrogate_key)
        .drop(natural_key)
    )


def _build_product_members(references: DataFrame, products: DataFrame) -> DataFrame:
    """Return the published products plus inferred members for IDs found only in orders."""
    inferred = (
        references.select("ProductID").dropna().join(products, "ProductID", "anti")
    )
    return products.withColumn("product_inferred", lit(False)).unionByName(
        inferred.withColumn("product_inferred", lit(True)), allowMissingColumns=True
    )


def _assign_surrogate_keys(
    members: DataFrame, dimension: str, warehouse: Warehouse
) -> DataFrame:
    """Build a dimension, giving new members the next surrogate keys in natural key order."""
    spark, natural_key, (surrogate_key, _) = (
        warehouse.spark,
        _NATURAL_KEYS[dimension],
        _FOREIGN_KEYS[dimension],
    )
    members = materialize(members.dropna(subset=[natural_key]))
    if warehouse.exists(dimension):
        existing = warehouse.read(dimension).dropna(subset=[natural_key])
    else:
        existing = create_empty_df(
            spark, f"{surrogate_key} bigint, {natural_key} bigint"
        )
    (max_key,) = existing.select(
        coalesce(F.max(surrogate_key), lit(UNKNOWN_MEMBER_KEY))
    ).first()

    new_members = (
        OrderedGroups.of(members.join(existing, natural_key, "anti"), [], [natural_key])
        .with_rank(surrogate_key)
        .rows()
    )
    dimension_df = create_small_df(
        spark, [(UNKNOWN_MEMBER_KEY,)], f"{surrogate_key} bigint"
    )
    for df in (
        members.join(existing.select(natural_key, surrogate_key), natural_key),
        new_members.withColumn(surrogate_key, col(surrogate_key) + max_key),
        existing.join(members, natural_key, "anti"),
    ):
        dimension_df = dimension_df.unionByName(df, allowMissingColumns=True)
    return dimension_df


def _build_date_dimension(references: DataFrame) -> DataFrame:
    """Build one row per day in the range of order and ship dates, plus the unknown member."""
    start, end = references.selectExpr(
        "unix_date(min(first_day))", "unix_date(max(last_day)) + 1"
    ).first()
    epoch_days = references.sparkSession.range(start or 0, end or 0, numPartitions=1)
    epoch_days = epoch_days.union(
        create_small_df(references.sparkSession, [(None,)], "id bigint")
    )
    return epoch_days.selectExpr(
        "date_from_unix_date(int(id)) AS calendar_date"
    ).select(
        date_key("calendar_date").alias("date_key"),
        "calendar_date",
        *[
            expr(f"{part}(calendar_date) AS {part}")
            for part in ("year", "quarter", "month")
        ],
        dayname("calendar_date").alias("weekday"),
    )


def _require_one_member_per_key(changeset: Changeset) -> None:
    members = union_all(
        changeset.read(dimension).selectExpr(
            f"'{dimension}' AS dimension", f"bigint({key}) AS key"
        )
        for dimension, (key, _) in _FOREIGN_KEYS.items()
    )
    stack_args = [
        f"'{d}', bigint({column})"
        for d, (_, columns) in _FOREIGN_KEYS.items()
        for column in columns
    ]
    stack_expr = (
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (dimension, key)"
    )
    key_counts = count_references(
        members, changeset.read(FACT_TABLE).selectExpr(stack_expr), members.columns
    )
    if invalid_count := key_counts.where("parent_rows != 1").count():
        raise KeyCheckError(
            f"{invalid_count} keys of the star do not have exactly one member",
            invalid_count,
        )
