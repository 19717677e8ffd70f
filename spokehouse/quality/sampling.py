"""Referentially consistent samples of complete orders that can be loaded like the full data."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr, xxhash64

from spokehouse.concurrency import map_concurrently
from spokehouse.datasets import DATASETS, HEADERS, LINES, PRODUCTS, Dataset, ColumnType
from spokehouse.functions.parsing import parse
from spokehouse.operators.joins import flag_key_matches, semi_join
from spokehouse.operators.schema import cast_columns
from spokehouse.plans.layers import Layers, Source
from spokehouse.registry import job
from spokehouse.sources.csv_folder import sanitize_for_csv, write_csv_dataset
from spokehouse.sources.scratch import materialize, scratch_folder

log = logging.getLogger(__name__)


def sample_orders(
    raw_dfs: Mapping[Dataset, DataFrame], share: float
) -> dict[Dataset, DataFrame]:
    """Sample a fraction of the orders and return their raw header, line and product rows.

    Orders are selected by a hash of the parsed order ID. The hash is deterministic across runs and
    across both order tables, so each table is filtered before any join.
    """
    order_id = parse(HEADERS.key, ColumnType.BIGINT)
    is_sampled = order_id.isNotNull() & (_hash_to_unit_interval(order_id) < share)
    headers = materialize(raw_dfs[HEADERS].where(is_sampled))
    lines = materialize(
        _semi_join_on_typed_id(raw_dfs[LINES].where(is_sampled), headers, HEADERS.key)
    )
    products = materialize(
        _semi_join_on_typed_id(raw_dfs[PRODUCTS], lines, PRODUCTS.key)
    )
    return {PRODUCTS: products, HEADERS: headers, LINES: lines}


def describe_sample(sample: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Count the header rows, lines and distinct known products of each sampled order."""
    typed_dfs = {dataset: cast_columns(df, dataset) for dataset, df in sample.items()}
    header_counts = (
        typed_dfs[HEADERS].groupBy(HEADERS.key).agg(count("*").alias("header_rows"))
    )
    line_counts = (
        flag_key_matches(
            typed_dfs[LINES], typed_dfs[PRODUCTS], [PRODUCTS.key], "is_known"
        )
        .groupBy(HEADERS.key)
        .agg(
            count("*").alias("detail_rows"),
            expr("count(DISTINCT if(is_known, ProductID, NULL))").alias(
                "product_count"
            ),
        )
    )
    return header_counts.join(line_counts, HEADERS.key, "left").fillna(0)


@job
def consistent_order_sample(
    spark: SparkSession,
    source: Source,
    target_folder: str | None = None,
    share: float = 0.05,
) -> DataFrame:
    """Write a deterministic sample of complete orders as three CSV datasets, and list its orders.

    Fails before any write if a sampled text or date value contains a line break, which the CSV
    datasets do not support.
    """
    target_folder = target_folder or scratch_folder(spark, "sample")
    sample = sample_orders(Layers(spark, source).all_raw(), share)
    sanitized = map_concurrently(
        spark, DATASETS, lambda d: sanitize_for_csv(sample[d], d)
    )
    map_concurrently(
        spark, DATASETS, lambda d: write_csv_dataset(sanitized[d], target_folder, d)
    )
    log.info("The sample is in %s", target_folder)
    return describe_sample(sample)


def _hash_to_unit_interval(value: Column) -> Column:
    """Hash a value to a deterministic, pseudo-random number between 0 and 1."""
    return xxhash64(value) / 2.0**64 + 0.5


def _semi_join_on_typed_id(
    raw_df: DataFrame, other_df: DataFrame, id_col: str
) -> DataFrame:
    """Return the raw rows whose parsed ID appears in `other_df`, regardless of its formatting."""
    typed_id = parse(id_col, ColumnType.BIGINT).alias("_id")
    return semi_join(
        raw_df.select("*", typed_id), other_df.select(typed_id), ["_id"]
    ).drop("_id")
