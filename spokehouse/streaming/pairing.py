"""Stream-stream join of the line and header feeds, independent of arrival order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, floor, lit, sequence
from pyspark.sql.streaming import DataStreamWriter

from spokehouse.datasets import HEADERS, LINES
from spokehouse.functions.dates import hours_since_epoch, lead_time
from spokehouse.functions.money import extended_price
from spokehouse.operators.changes import is_delete
from spokehouse.operators.joins import skew_safe_join
from spokehouse.plans.layers import cast_change_feed
from spokehouse.registry import job
from spokehouse.sources.warehouse import Warehouse
from spokehouse.streaming.logs import BATCH, BatchLog, ChangeLog
from spokehouse.streaming.runner import StreamRun

PAIRED_LINES = "publish_new_order_lines"


def pair_lines_with_headers(
    line_feed: DataFrame,
    header_feed: DataFrame,
    warehouse: Warehouse,
    within_hours: int = 1,
) -> DataStreamWriter:
    """Join line upserts to their order's upserts made within `within_hours` and append the result.

    Each match is written by the batch in which its second side arrives, with no limit on lateness.
    """
    lines = cast_change_feed(line_feed, LINES).where(~is_delete())
    headers = cast_change_feed(header_feed, HEADERS).where(~is_delete())
    common_columns = ["update_id", "changed_at", HEADERS.key]
    changes = lines.select(
        *common_columns,
        lit(True).alias("is_line"),
        LINES.key,
        "ProductID",
        extended_price().alias("TotalLineExtendedPrice"),
    ).unionByName(
        headers.select(
            *common_columns,
            lit(False).alias("is_line"),
            "OrderDate",
            "CustomerID",
            lead_time().alias("LeadTimeInBusinessDays"),
        ),
        allowMissingColumns=True,
    )
    change_log = ChangeLog(
        warehouse, "state_paired_changes", changes.schema, ["is_line", "update_id"]
    )
    output_log = BatchLog(
        warehouse,
        PAIRED_LINES,
        _join_by_time_bucket(changes, changes, within_hours).schema,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history = change_log.earlier_near(batch_id, batch_df, within_hours)
        new_changes = change_log.add(batch_id, batch_df, history)
        new_line_matches = _join_by_time_bucket(
            new_changes, history.unionByName(new_changes), within_hours
        )
        prior_line_matches = _join_by_time_bucket(history, new_changes, within_hours)
        output_log.write(batch_id, new_line_matches.unionByName(prior_line_matches))

    return changes.writeStream.foreachBatch(process_batch)


@job
def stream_join_lines_to_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream both order feeds, joining lines to the headers changed within an hour of them."""
    run = StreamRun(spark, data_dir, warehouse)
    build_writer = partial(pair_lines_with_headers, warehouse=run.warehouse)
    run.process(PAIRED_LINES, [LINES.feed, HEADERS.feed], build_writer)
    return run.warehouse.read(PAIRED_LINES).drop(BATCH)


def _join_by_time_bucket(
    line_side: DataFrame, header_side: DataFrame, hours: int
) -> DataFrame:
    """Join on order key and time bucket to avoid comparing all pairs of changes for a hot key."""
    time_bucket = floor(hours_since_epoch("changed_at") / max(hours, 1))
    lines = line_side.where("is_line").select(
        col("update_id").alias("detail_update_id"),
        col("changed_at").alias("line_changed_at"),
        time_bucket.alias("slot"),
        HEADERS.key,
        LINES.key,
        "ProductID",
        "TotalLineExtendedPrice",
    )
    headers = header_side.where("NOT is_line").select(
        col("update_id").alias("header_update_id"),
        "changed_at",
        explode(sequence(time_bucket - 1, time_bucket + 1)).alias("slot"),
        HEADERS.key,
        "OrderDate",
        "CustomerID",
        "LeadTimeInBusinessDays",
    )
    interval = f"INTERVAL {hours} HOURS"
    in_range = expr(
        f"line_changed_at BETWEEN changed_at - {interval} AND changed_at + {interval}"
    )
    return skew_safe_join(
        lines, headers, [HEADERS.key, "slot"], condition=in_range
    ).select(
        "detail_update_id",
        "header_update_id",
        HEADERS.key,
        LINES.key,
        "ProductID",
        "OrderDate",
        "CustomerID",
        "LeadTimeInBusinessDays",
        "TotalLineExtendedPrice",
    )
