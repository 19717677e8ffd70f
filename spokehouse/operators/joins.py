"""Joins that stay parallel when the join keys are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    lead,
    least,
    lit,
    sequence,
    when,
)

from spokehouse.sources.scratch import materialize

# An as-of join splits a long version history into blocks of this many days.
_BLOCK_DAYS = 64
_MAX_BROADCAST_INTERVALS = 1_000_000


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which Spark can always split a hot key.

    Adaptive query execution (AQE) broadcasts a side that turns out to be small, and otherwise
    splits skewed partitions across tasks. It silently skips the split when a side comes directly
    from an aggregation on the join key or when the next step groups by that key, because the join
    then shares a shuffle with that operator. Joining on `greatest(key, key)`, which equals the key
    but is opaque to the optimiser, gives the join its own shuffles.

    Only an inner join can be split on the right side, so for other join types reduce that side to
    a few rows per key.
    """
    equality_op = "<=>" if nulls_match else "="
    keys_match = expr(
        " AND ".join(
            f"greatest(`{key}`, `{key}`) {equality_op} greatest(`_right_{key}`, `_right_{key}`)"
            for key in keys
        )
    )
    if not nulls_match:
        keys_not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
        right = right.where(keys_not_null)
        left = left.where(keys_not_null) if how in ("inner", "semi") else left
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = keys_match if condition is None else keys_match & condition
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the rows of `left` whose key exists in `right`."""
    right_keys = right.select(*keys).distinct()
    return skew_safe_join(left, right_keys, keys, "semi", nulls_match=nulls_match)


def anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the rows of `left` whose key does not exist in `right`."""
    right_keys = right.select(*keys).distinct()
    return skew_safe_join(left, right_keys, keys, "anti", nulls_match=nulls_match)


def anti_join_small_batch(
    batch: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join a small batch against a much larger table.

    An anti join cannot broadcast its left side, so `anti_join` alone would shuffle all of the
    table's keys. The table is first filtered to the batch's keys, which only requires a scan.
    """
    return anti_join(batch, semi_join(table.select(*keys), batch, keys), keys)


def flag_key_matches(
    left: DataFrame, right: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` to `left` indicating whether each row's key exists in `right`."""
    right_keys = right.select(*keys).distinct().withColumn(flag_col, lit(True))
    return skew_safe_join(left, right_keys, keys, "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def flag_key_matches_by_file(
    scan: DataFrame, right: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Apply `flag_key_matches` to a direct file scan, shuffling only the keys where possible.

    Each file defaults to the majority flag of its keys, and rows are joined only to the exceptions.
    When files are mostly homogeneous, the exceptions can be broadcast even if `right` cannot.
    """
    with_file = scan.withColumn("_file", col("_metadata.file_path"))
    key_flags = materialize(
        flag_key_matches(
            with_file.select("_file", key).distinct(), right, [key], flag_col
        )
    )
    majority_flag = (2 * count_if(flag_col) > count("*")).alias("_usual")
    file_defaults = broadcast(
        materialize(key_flags.groupBy("_file").agg(majority_flag))
    )
    exceptions = key_flags.join(file_defaults, "_file").where(
        col(flag_col) != col("_usual")
    )
    exceptions = materialize(exceptions.select(key, flag_col).distinct())
    flagged = skew_safe_join(
        with_file.join(file_defaults, "_file").drop("_file"), exceptions, [key], "left"
    )
    has_match = col(key).isNotNull() & coalesce(flag_col, "_usual")
    return flagged.select(*scan.columns, has_match.alias(flag_col))


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    as_of_col: str,
    valid_from: str,
    long_history_threshold: int = 32,
) -> DataFrame:
    """Left join each row to the latest version of its key with `valid_from` <= `as_of_col`.

    Both are date columns, and `versions` must have at most one row per key and date. A null
    `valid_from` means no lower bound, and only such a version matches a null `as_of_col`.

    `df` is shuffled once, and the rows of a key are never sorted together. For a short history, a
    row is compared with every version. For a long one, each version is replicated to every block
    of days in which it is valid, and a row is compared only with the versions in its own block.
    """

    def date_to_block(date_col: str) -> Column:
        return expr(f"floor(unix_date(`{date_col}`) / {_BLOCK_DAYS})")

    key_window = Window.partitionBy(key)
    has_long_history = count("*").over(key_window) > long_history_threshold
    intervals = materialize(
        versions.withColumns(
            {
                "_valid_to": lead(valid_from).over(key_window.orderBy(valid_from)),
                "_first_block": when(
                    has_long_history, F.min(date_to_block(valid_from)).over(key_window)
                ),
                "_last_block": when(
                    has_long_history, F.max(date_to_block(valid_from)).over(key_window)
                ),
            }
        )
    )

    def clamp_block(block: Column) -> Column:
        clamped = least(greatest(block, "_first_block"), "_last_block")
        return when(isnull("_first_block"), 0).otherwise(clamped)

    blocks = sequence(
        clamp_block(date_to_block(valid_from)),
        clamp_block(coalesce(date_to_block("_valid_to"), "_last_block")),
    )
    versions_by_block = intervals.withColumn("_block", explode(blocks)).drop(
        "_first_block", "_last_block"
    )

    block_ranges = (
        intervals.where("_valid_to IS NULL")
        .select(key, "_first_block", "_last_block")
        .dropna()
    )
    if block_ranges.count() <= _MAX_BROADCAST_INTERVALS:
        block_ranges = broadcast(block_ranges)
    with_block = skew_safe_join(df, block_ranges, [key], "left")
    with_block = with_block.withColumn("_block", clamp_block(date_to_block(as_of_col)))
    is_effective = expr(
        f"(`{valid_from}` IS NULL OR `{valid_from}` <= `{as_of_col}`)"
        f" AND (`{as_of_col}` >= _valid_to) IS NOT TRUE"
    )
    return skew_safe_join(
        with_block, versions_by_block, [key, "_block"], "left", is_effective
    ).drop("_block", "_first_block", "_last_block", "_valid_to")
