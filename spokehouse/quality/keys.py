"""Reports on key constraint violations, with enough detail to fix them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    posexplode,
    zeroifnull,
)

from spokehouse.concurrency import map_concurrently
from spokehouse.datasets import (
    DATASETS,
    HEADERS,
    LINE_PARENTS,
    LINES,
    PRODUCTS,
    Dataset,
)
from spokehouse.operators.joins import skew_safe_join, flag_key_matches, semi_join
from spokehouse.operators.keys import (
    deduplicate_with_counts,
    count_references,
    find_orphans,
    find_duplicate_keys,
)
from spokehouse.operators.rows import union_all
from spokehouse.plans.layers import Layers, Source
from spokehouse.registry import job
from spokehouse.sources.scratch import materialize


def summarize_duplicate_keys(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return each duplicate key value with its total and distinct row counts."""
    duplicates = _filter_by_keys(
        df, find_duplicate_keys(df, [dataset.key]), [dataset.key]
    )
    return (
        deduplicate_with_counts(duplicates)
        .groupBy(
            lit(dataset.name).alias("dataset"), col(dataset.key).alias("key_value")
        )
        .agg(F.sum("copies").alias("row_count"), count("*").alias("variant_count"))
    )


def find_orphaned_lines(
    parent_dfs: Mapping[Dataset, DataFrame], lines: DataFrame
) -> DataFrame:
    """Return lines with a null or unmatched foreign key, once per violated `relationship`.

    One scan of the lines finds the orphan keys for both parents, and a second fetches their rows.
    """
    foreign_keys = array(*[parent.key for parent in LINE_PARENTS.values()])
    child_keys = lines.select(posexplode(foreign_keys).alias("parent", "key"))
    parent_keys = union_all(
        parent_dfs[parent].selectExpr(f"{index} AS parent", f"{parent.key} AS key")
        for index, parent in enumerate(LINE_PARENTS.values())
    )
    counts = count_references(parent_keys, child_keys, child_keys.columns)
    orphans = materialize(
        counts.where("parent_rows = 0 OR key IS NULL").select(child_keys.columns)
    )

    flagged = lines
    for index, (name, parent) in enumerate(LINE_PARENTS.items()):
        unmatched_keys = orphans.where(col("parent") == index)
        unmatched_keys = unmatched_keys.select(lit(name), "key").toDF(
            f"_{name}", parent.key
        )
        flagged = skew_safe_join(
            flagged, unmatched_keys, [parent.key], "left", nulls_match=True
        )
    # Filter out valid lines first to avoid casting their remaining columns.
    flag_cols = [f"_{name}" for name in LINE_PARENTS]
    orphaned_lines = flagged.where(coalesce(*flag_cols).isNotNull())
    relationship = explode(array(*flag_cols)).alias("relationship")
    return orphaned_lines.select(relationship, *lines.columns).dropna(
        subset=["relationship"]
    )


def find_duplicate_order_products(lines: DataFrame) -> DataFrame:
    """Return the (order, product) pairs that appear on multiple lines.

    A single distinct line ID indicates duplicate rows; several indicate a re-entered line.
    """
    key_cols = [HEADERS.key, PRODUCTS.key]
    return (
        _filter_by_keys(lines, find_duplicate_keys(lines, key_cols), key_cols)
        .groupBy(*key_cols)
        .agg(
            count("*").alias("row_count"),
            count_distinct(LINES.key).alias("line_ids"),
            zeroifnull(F.sum("OrderQty")).alias("units"),
        )
        .where("row_count > 1")
    )


def find_unmatched_line_changes(line_changes: DataFrame, lines: DataFrame) -> DataFrame:
    """Return changes whose (order, line) key matches no stored line.

    `line_known` is true if the line ID exists under another order, meaning the line has moved.
    """
    key_cols = [HEADERS.key, LINES.key]
    changes = line_changes.select("update_id", "change_type", *key_cols).distinct()
    stored = materialize(semi_join(lines.select(key_cols), line_changes, [LINES.key]))
    return flag_key_matches(
        find_orphans(changes, stored, key_cols), stored, [LINES.key], "line_known"
    )


def find_unreferenced_keys(
    parent_df: DataFrame, dataset: Dataset, lines: DataFrame
) -> DataFrame:
    """Return the non-null parent keys that no line references, with their row counts."""
    reference_counts = count_references(parent_df, lines, [dataset.key]).dropna()
    return reference_counts.where("child_rows = 0").select(
        lit(dataset.name).alias("dataset"),
        col(dataset.key).alias("key_value"),
        col("parent_rows").alias("row_count"),
    )


@job
def primary_key_violations(spark: SparkSession, source: Source) -> DataFrame:
    """List duplicate primary keys, distinguishing exact duplicates (one variant) from conflicts."""
    layers = Layers(spark, source)
    reports = map_concurrently(
        spark, DATASETS, lambda d: summarize_duplicate_keys(layers.typed(d), d)
    )
    return union_all(reports.values())


@job
def foreign_key_orphans(spark: SparkSession, source: Source) -> DataFrame:
    """List the order lines whose order or product does not exist, once per violated foreign key."""
    layers = Layers(spark, source)
    parent_dfs = {parent: layers.typed(parent) for parent in LINE_PARENTS.values()}
    return find_orphaned_lines(parent_dfs, layers.lines)


@job
def composite_key_violations(spark: SparkSession, source: Source) -> DataFrame:
    """List the products that appear on more than one line of the same order."""
    return find_duplicate_order_products(Layers(spark, source).lines)


@job
def composite_key_orphans(spark: SparkSession, source: Source) -> DataFrame:
    """List the line changes that match no stored line, distinguishing new lines from moved ones."""
    layers = Layers(spark, source)
    return find_unmatched_line_changes(layers.changes(LINES), layers.lines)


@job
def unreferenced_parents(spark: SparkSession, source: Source) -> DataFrame:
    """List the orders that have no lines and the products that were never ordered."""
    layers = Layers(spark, source)
    return union_all(
        find_unreferenced_keys(layers.typed(parent), parent, layers.lines)
        for parent in LINE_PARENTS.values()
    )


def _filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Return the rows whose key appears in `keys_df`, using a null-safe semi join.

    There are usually few violating keys. Materializing them lets Spark see their size and
    broadcast them instead of shuffling `df`.
    """
    return skew_safe_join(
        df, materialize(keys_df.select(key_cols)), key_cols, "semi", nulls_match=True
    )
