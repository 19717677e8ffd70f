"""Streaming jobs that incrementally maintain small aggregate tables.

Each batch adds its aggregates to the previous batch's totals and writes the result under its own
batch ID. Retries are therefore idempotent, and earlier input rows are never reprocessed.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit
from pyspark.sql.streaming import DataStreamWriter

from spokehouse.concurrency import run_concurrently
from spokehouse.datasets import HEADERS, LINES, PRODUCTS
from spokehouse.operators.changes import is_delete
from spokehouse.operators.schema import cast_columns
from spokehouse.plans.analysis import (
    TOP_COLORS,
    pick_top_colors,
    read_analysis,
    sum_color_revenue,
)
from spokehouse.plans.layers import Layers, cast_change_feed
from spokehouse.plans.sales import (
    MEASURES,
    aggregate_measures,
    count_headers,
    join_sales,
    add_line_measures,
    order_year,
)
from spokehouse.registry import job
from spokehouse.sources.keyed_table import Bucketing
from spokehouse.sources.warehouse import Warehouse
from spokehouse.streaming.logs import BatchLog, ChangeLog
from spokehouse.streaming.lookups import BucketedLookup
from spokehouse.streaming.runner import StreamRun

FEED_METRICS = "quality_header_feed"


def track_top_colors(
    lines: DataFrame,
    headers: DataFrame,
    products: DataFrame,
    warehouse: Warehouse,
    bucketing: Bucketing = Bucketing(),
) -> DataStreamWriter:
    """Refresh each year's top color after every batch of raw order lines.

    The stored `headers` and published `products` are static. Lookups built from them are reused
    until they change, and each batch reads only the buckets for its own orders.
    """
    years = count_headers(headers, order_year())
    colors = products.select(PRODUCTS.key, "Color")
    year_lookup = BucketedLookup(
        warehouse, "state_order_years", years, HEADERS.key, bucketing
    )
    color_lookup = BucketedLookup(
        warehouse, "state_product_colors", colors, PRODUCTS.key, bucketing
    )
    measures_ddl = ", ".join(
        f"{name} {sql_type}" for name, sql_type in MEASURES.items()
    )
    totals_log = BatchLog(
        warehouse, "state_color_revenue", f"OrderYear int, Color string, {measures_ddl}"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        typed_lines = cast_columns(batch_df, LINES)
        years, colors = run_concurrently(
            warehouse.spark, lambda: year_lookup.near(typed_lines), color_lookup.all
        )
        batch_revenue = sum_color_revenue(
            join_sales(years, add_line_measures(typed_lines)), colors
        )
        revenue = aggregate_measures(
            totals_log.of(batch_id - 1).unionByName(batch_revenue), "OrderYear", "Color"
        )
        saved_totals = totals_log.write(batch_id, revenue)
        warehouse.overwrite(TOP_COLORS, pick_top_colors(saved_totals, "line_count"))

    return lines.writeStream.foreachBatch(process_batch)


def track_feed_quality(
    header_feed: DataFrame, warehouse: Warehouse, late_after_hours: int = 24
) -> DataStreamWriter:
    """Count delivered records, and distinct changes by category, for each change date."""
    conditions = {
        "changes": lit(True),
        "deletes": is_delete(),
        "late_changes": expr(
            f"received_at > changed_at + INTERVAL {late_after_hours} HOURS"
        ),
        "null_keys": isnull(HEADERS.key),
        "undated_upserts": ~is_delete() & isnull("OrderDate"),
    }
    metric_names = ["deliveries", *conditions]
    flagged = cast_change_feed(header_feed, HEADERS).select(
        "update_id",
        "changed_at",
        *[cond.cast("int").alias(name) for name, cond in conditions.items()],
    )
    change_log = ChangeLog(
        warehouse, "state_counted_changes", flagged.schema, ["update_id"]
    )
    schema = ", ".join(
        ["change_date date", *[f"{name} bigint" for name in metric_names]]
    )
    totals_log = BatchLog(warehouse, "state_feed_counts", schema)
    change_date = col("changed_at").cast("date").alias("change_date")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_changes = change_log.add(
            batch_id, batch_df, change_log.earlier_near(batch_id, batch_df)
        )
        metrics = (
            totals_log.of(batch_id - 1)
            .unionByName(
                batch_df.select(change_date, lit(1).alias("deliveries")),
                allowMissingColumns=True,
            )
            .unionByName(
                new_changes.select(change_date, *conditions), allowMissingColumns=True
            )
            .groupBy("change_date")
            .agg(
                *[expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_names]
            )
        )
        warehouse.overwrite(FEED_METRICS, totals_log.write(batch_id, metrics))

    return flagged.writeStream.foreachBatch(process_batch)


@job
def stream_top_color_by_year(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    bucketing: Bucketing = Bucketing(),
) -> DataFrame:
    """Stream the order lines, keeping each year's top color up to date."""
    run = StreamRun(spark, data_dir, warehouse)
    layers = Layers(spark, data_dir)

    def build_writer(lines: DataFrame) -> DataStreamWriter:
        return track_top_colors(
            lines, layers.headers, layers.products, run.warehouse, bucketing
        )

    run.process(TOP_COLORS, [LINES.name], build_writer)
    return read_analysis(run.warehouse, TOP_COLORS)


@job
def stream_feed_quality(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the header feed, counting duplicate, late and invalid changes per day."""
    run = StreamRun(spark, data_dir, warehouse)
    run.process(
        FEED_METRICS,
        [HEADERS.feed],
        partial(track_feed_quality, warehouse=run.warehouse),
    )
    return run.warehouse.read(FEED_METRICS)
