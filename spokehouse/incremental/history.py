"""Product history as a type 2 slowly changing dimension (SCD2) with validity periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from spokehouse.datasets import PRODUCTS
from spokehouse.operators.changes import (
    VERSION_COLUMNS,
    get_latest_changes,
    with_null_version,
)
from spokehouse.operators.ordered import OrderedGroups, apply_group_windows
from spokehouse.plans.layers import Layers, fill_missing_product_attributes
from spokehouse.registry import job
from spokehouse.sources.warehouse import Warehouse

PRODUCT_HISTORY = "publish_product_history"
TRACKED_COLUMNS = ("Color", "ProductCategoryName", "ListPrice")


def build_history(
    snapshot: DataFrame, changes: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build SCD2 history for each non-null key, with a new version when a tracked column changes.

    The snapshot row is the first version and has a null `valid_from`. `valid_to` is exclusive, and
    null for the current version. For changes with the same timestamp, the highest `update_id` wins.
    """
    columns = [key, *VERSION_COLUMNS, *tracked_columns]
    records = (
        with_null_version(snapshot)
        .select(*columns)
        .unionByName(changes.select(*columns))
    )
    records = records.dropna(subset=[key])

    def build_versions(groups: OrderedGroups) -> DataFrame:
        version_starts = (
            groups.with_previous("previous", *tracked_columns)
            .where(~col("previous").eqNullSafe(struct(*tracked_columns)))
            .with_rank("version")
            .with_next("next", "changed_at")
        )
        return version_starts.rows().selectExpr(
            key,
            "int(version) AS version",
            "changed_at AS valid_from",
            "next.changed_at AS valid_to",
            "next IS NULL AS is_current",
            *tracked_columns,
        )

    deduplicated = get_latest_changes(records, [key, "changed_at"], ["update_id"])
    return apply_group_windows(
        deduplicated, [key], ["changed_at"], build_versions, source=records
    )


@job
def product_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save the SCD2 history of each product's published color, category and list price."""
    warehouse = warehouse or Warehouse.scratch(spark)
    layers = Layers(spark, data_dir)
    changes = fill_missing_product_attributes(layers.changes(PRODUCTS))
    history = build_history(layers.products, changes, PRODUCTS.key, TRACKED_COLUMNS)
    return warehouse.save(PRODUCT_HISTORY, history)
