"""A load that quarantines rows with key violations instead of failing."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, stack, when

from spokehouse.datasets import HEADERS, LINE_PARENTS, LINES, PRODUCTS, Dataset
from spokehouse.functions.money import extended_price, sum_amounts_or_zero
from spokehouse.operators.joins import skew_safe_join
from spokehouse.operators.keys import (
    deduplicate_with_counts,
    count_references,
    find_duplicate_keys,
)
from spokehouse.operators.rows import union_all
from spokehouse.plans.analysis import write_analysis_tables
from spokehouse.plans.publish import write_publish_tables
from spokehouse.plans.store import build_store_table
from spokehouse.registry import job
from spokehouse.sources.exports import read_datasets
from spokehouse.sources.scratch import materialize
from spokehouse.sources.warehouse import Warehouse

ACCEPTED = "accepted"


def quarantine_table_name(dataset: Dataset) -> str:
    return f"quarantine_{dataset.name}"


def classify_headers(headers: DataFrame) -> DataFrame:
    """Return distinct headers with each validation `outcome` and its row count in `copies`."""
    return _with_outcome(_flag_conflicts(headers, HEADERS), HEADERS, faults={})


def classify_lines(
    lines: DataFrame, headers: DataFrame, products: DataFrame
) -> DataFrame:
    """Classify lines as in `classify_headers`, also validating order and product foreign keys.

    Orphan keys are found using only the key columns, and full rows are joined only to those keys.
    """
    flagged = _flag_conflicts(lines, LINES)
    violations = {}
    for relationship, parent_df in (("order", headers), ("product", products)):
        key = LINE_PARENTS[relationship].key
        reason = f"no_{relationship}"
        orphan_keys = count_references(parent_df, lines, [key]).where("parent_rows = 0")
        orphan_keys = materialize(orphan_keys.selectExpr(key, f"true AS {reason}"))
        flagged = skew_safe_join(flagged, orphan_keys, [key], "left")
        violations[reason] = isnull(key) | col(reason)
    return _with_outcome(flagged, LINES, violations)


def load_with_quarantine(
    raw_dfs: Mapping[Dataset, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Store, publish and analyze valid rows. Return row counts and amounts per outcome.

    Rejected rows are written to `quarantine_<dataset>` with the first matching reason:

    * `null_key`: the key is null or cannot be parsed.
    * `conflict`: rows with the same key differ, and there is no rule to choose between them.
    * `repeat`: the row is an exact duplicate of another row.
    * `no_order`, `no_product`: the line's order was not accepted, or its product is unknown.

    Identical rows with the same reason are written once, with their count in `copies`.
    """
    store_dfs = {
        dataset: build_store_table(df, dataset) for dataset, df in raw_dfs.items()
    }
    headers = materialize(classify_headers(store_dfs[HEADERS]))
    accepted_headers = headers.where(col("outcome") == ACCEPTED)
    lines = materialize(
        classify_lines(store_dfs[LINES], accepted_headers, store_dfs[PRODUCTS])
    )
    warehouse.overwrite_all(
        {
            PRODUCTS.store_table: store_dfs[PRODUCTS],
            **_split(headers, HEADERS),
            **_split(lines, LINES),
        }
    )
    write_publish_tables(warehouse)
    write_analysis_tables(warehouse)

    summary_inputs = [
        (HEADERS, headers, col("Freight")),
        (LINES, lines, extended_price()),
    ]
    return union_all(
        df.groupBy(lit(dataset.name).alias("dataset"), "outcome").agg(
            F.sum("copies").alias("row_count"),
            sum_amounts_or_zero(amount * col("copies")).alias("amount"),
        )
        for dataset, df, amount in summary_inputs
    )


@job
def refresh_with_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish rows with valid keys, quarantine the rest, and return a reconciliation summary."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return load_with_quarantine(read_datasets(spark, data_dir), warehouse)


def _flag_conflicts(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Deduplicate rows, adding a `copies` count and a `conflicts` flag for keys whose rows differ.

    Only rows with duplicate keys are shuffled and compared. Both sides of the self-join use the
    same rows and columns of `distinct_rows`, so Spark computes them once.
    """
    key_cols = [dataset.key]
    duplicate_keys = materialize(find_duplicate_keys(df, key_cols).select(key_cols))
    unique_key_rows, duplicate_key_rows = (
        skew_safe_join(df, duplicate_keys, key_cols, how, nulls_match=True)
        for how in ("anti", "semi")
    )
    distinct_rows = deduplicate_with_counts(duplicate_key_rows)
    has_conflict = (F.sum("copies") > F.max("copies")).alias("conflicts")
    conflicting_keys = (
        distinct_rows.groupBy(key_cols).agg(has_conflict).where("conflicts")
    )
    return skew_safe_join(
        distinct_rows, conflicting_keys, key_cols, "left", nulls_match=True
    ).unionByName(unique_key_rows.selectExpr("*", "1L AS copies", "false AS conflicts"))


def _with_outcome(
    flagged: DataFrame, dataset: Dataset, faults: Mapping[str, Column]
) -> DataFrame:
    """Classify first occurrences and duplicates separately. `faults` apply only to the former."""
    key_violation = when(isnull(dataset.key), "null_key").when(
        col("conflicts"), "conflict"
    )
    row_violations = [when(condition, reason) for reason, condition in faults.items()]
    first_occurrence = coalesce(key_violation, *row_violations, lit(ACCEPTED)), lit(
        1
    ).cast("bigint")
    duplicates = coalesce(key_violation, lit("repeat")), col("copies") - 1
    outcomes = stack(lit(2), *first_occurrence, *duplicates).alias("outcome", "copies")
    return flagged.select(*dataset.columns, outcomes).where("copies > 0")


def _split(classified: DataFrame, dataset: Dataset) -> dict[str, DataFrame]:
    is_accepted = col("outcome") == ACCEPTED
    return {
        dataset.store_table: classified.where(is_accepted).select(*dataset.columns),
        quarantine_table_name(dataset): classified.where(~is_accepted),
    }
