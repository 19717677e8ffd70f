"""Primary and foreign key checks for single-column and composite keys.

Uniqueness checks treat null like any other value, but null never matches a parent: a row with a
null in its foreign key is an orphan even if a parent has a null key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from spokehouse.errors import KeyCheckError
from spokehouse.operators.joins import anti_join


def count_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each key value with its `row_count`."""
    return df.groupBy(*key).agg(count("*").alias("row_count"))


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the key values that occur in more than one row, with their `row_count`."""
    return count_by_key(df, key).where("row_count > 1")


def count_references(
    parent_df: DataFrame, child_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Count the `parent_rows` and `child_rows` for each key value in either table.

    This single aggregation identifies duplicate parent keys, orphans and unreferenced parents. It
    needs no join, and map-side aggregation reduces a hot key to a count before the shuffle.
    """
    parent_keys_df = parent_df.select(*key, lit(True).alias("_is_parent"))
    child_keys_df = child_df.select(*key, lit(False).alias("_is_parent"))
    return (
        parent_keys_df.unionByName(child_keys_df)
        .groupBy(*key)
        .agg(
            count_if("_is_parent").alias("parent_rows"),
            count_if(~col("_is_parent")).alias("child_rows"),
        )
    )


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows, recording the number of occurrences of each in `copies`."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def find_orphans(
    child_df: DataFrame,
    parent_df: DataFrame,
    key: Sequence[str],
    parent_key: Sequence[str] | None = None,
) -> DataFrame:
    """Return the child rows with no matching parent. `parent_key` maps to `key` by position."""
    if parent_key is not None and len(parent_key) != len(key):
        raise ValueError(
            f"The keys {list(key)} and {list(parent_key)} differ in length"
        )
    return anti_join(child_df, parent_df.select(*(parent_key or key)).toDF(*key), key)


def require_unique_key(df: DataFrame, key: Sequence[str], table: str) -> None:
    """Raise `KeyCheckError` if the key has duplicate values."""
    if duplicate_count := find_duplicate_keys(df, key).count():
        raise KeyCheckError(
            f"primary key {table}({', '.join(key)}): {duplicate_count} values repeat"
        )


def require_foreign_key(
    child_df: DataFrame,
    parent_df: DataFrame,
    key: Sequence[str],
    table: str,
    parent_key: Sequence[str] | None = None,
) -> None:
    """Raise `KeyCheckError` if a row of the child table has no parent."""
    if orphan_count := find_orphans(
        child_df.select(*key), parent_df, key, parent_key
    ).count():
        raise KeyCheckError(
            f"foreign key {table}({', '.join(key)}): {orphan_count} rows have no parent"
        )
