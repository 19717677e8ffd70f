"""Helpers for adding result columns to DataFrames with arbitrary schemas."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, sha2, unhex, xxhash64

from spokehouse.operators.joins import skew_safe_join

# Zero-based, half-open ranges.
SPANS_TYPE = "array<struct<start: int, end: int>>"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def utf8_bytes(name: str) -> Column:
    """Cast a text column to binary, treating null as empty."""
    return coalesce(column(name), lit("")).cast("binary")


def digest(name: str) -> Column:
    """Return the 32-byte SHA-256 digest of a text column, for use as a join key."""
    return unhex(sha2(utf8_bytes(name), 256))


def row_hash(df: DataFrame) -> Column:
    """Hash all columns for use as a tiebreaker. Maps and variants can only be hashed as strings."""
    values = [
        (
            column(name).cast("string")
            if "map<" in dtype or "variant" in dtype
            else column(name)
        )
        for name, dtype in df.dtypes
    ]
    return xxhash64(*values, *[value.isNull() for value in values])


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    excluded = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing = {name.lower() for name in df.columns}
    name = f"_{name}"
    while name in existing:
        name = f"_{name}"
    return name


def left_join_null_safe(
    df: DataFrame, lookup_df: DataFrame, **keys: Column
) -> DataFrame:
    """Left join the non-key columns of `lookup_df`, which should have one row per join key.

    `keys` maps its key columns to expressions on `df`. Null keys match. Unmatched rows get nulls.
    """
    aliases = {key: unique_column_name(df, f"key_{key}") for key in keys}
    value_cols = [name for name in lookup_df.columns if name not in keys]
    keyed_df = df.select(
        *columns_except(df, value_cols), *[keys[k].alias(aliases[k]) for k in keys]
    )
    joined_df = skew_safe_join(
        keyed_df,
        lookup_df.withColumnsRenamed(aliases),
        list(aliases.values()),
        "left",
        nulls_match=True,
    )
    return joined_df.drop(*aliases.values())
