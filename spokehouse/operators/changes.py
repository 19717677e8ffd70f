"""Change data capture (CDC) operators.

Each change is a full-record upsert or a delete, versioned by `changed_at` and `update_id`. Only the
latest change per key is applied, so duplicate and out-of-order deliveries do not affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from spokehouse.operators.joins import anti_join
from spokehouse.operators.ranking import max_record_per_group

# Names and types of the columns that order the changes for a key.
_VERSION_TYPES = {"changed_at": "timestamp_ntz", "update_id": "bigint"}
VERSION_COLUMNS = tuple(_VERSION_TYPES)


def is_delete() -> Column:
    return col("change_type").eqNullSafe("delete")


def with_null_version(df: DataFrame) -> DataFrame:
    """Add null version columns so that existing rows sort before every change."""
    return df.withColumns(
        {c: lit(None).cast(dtype) for c, dtype in _VERSION_TYPES.items()}
    )


def prepare_changes_for_merge(changes: DataFrame, key: str) -> DataFrame:
    """Drop null-key rows and the `received_at` column from typed changes before a merge."""
    return changes.dropna(subset=[key]).drop("received_at")


def get_latest_changes(
    changes: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str] = VERSION_COLUMNS,
) -> DataFrame:
    """Return the change with the highest version for each key."""
    payload = [
        column for column in changes.columns if column not in (*keys, *version_cols)
    ]
    return max_record_per_group(changes, keys, struct(*version_cols, *payload)).select(
        *changes.columns
    )


def difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return rows whose count changes from `before` to `after`, with the delta in `row_change`."""
    removed = before.withColumn("row_change", lit(-1))
    added = after.withColumn("row_change", lit(1))
    return (
        removed.unionByName(added)
        .groupBy(*before.columns)
        .agg(F.sum("row_change").alias("row_change"))
        .where("row_change != 0")
    )


def apply_changes(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Apply each key's latest upsert or delete, replacing or removing all its rows in `target`.

    Changes with a null key are ignored.
    """
    upserts = get_latest_changes(changes.dropna(subset=[key]), [key]).where(
        ~is_delete()
    )
    return anti_join(target, changes, [key]).unionByName(
        upserts.select(*target.columns)
    )
