"""Streaming detection of orphan order lines, whose order header is missing or late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, isnull, lit, when
from pyspark.sql.streaming import DataStreamWriter

from spokehouse.datasets import HEADERS, LINES
from spokehouse.operators.changes import is_delete
from spokehouse.operators.joins import skew_safe_join, semi_join, anti_join_small_batch
from spokehouse.plans.layers import Layers, cast_change_feed
from spokehouse.registry import job
from spokehouse.sources.keyed_table import Bucketing
from spokehouse.sources.warehouse import Warehouse
from spokehouse.streaming.logs import BATCH, BatchLog
from spokehouse.streaming.lookups import BucketedLookup
from spokehouse.streaming.runner import StreamRun

ORPHANS = "quarantine_line_changes"
_UNMATCHED_LINES_TABLE = "state_uncovered_lines"

_LINE_SCHEMA = "update_id bigint, SalesOrderID bigint, SalesOrderDetailID bigint, received_at timestamp_ntz"
_ARRIVAL_SCHEMA = (
    "SalesOrderID bigint, first_received timestamp_ntz, last_received timestamp_ntz"
)


class OrphanDetector:
    """Quarantines line upserts whose order is neither stored nor received within `wait_hours`.

    The header feed drives the watermark and must be delivered in `received_at` order. A line is
    quarantined once the watermark passes its deadline. The line feed may lead or lag freely.
    """

    def __init__(
        self,
        stored_headers: DataFrame,
        warehouse: Warehouse,
        wait_hours: int = 1,
        bucketing: Bucketing = Bucketing(),
    ):
        stored_ids = stored_headers.select(HEADERS.key)
        self._stored = BucketedLookup(
            warehouse, "state_stored_orders", stored_ids, HEADERS.key, bucketing
        )
        self._warehouse = warehouse
        self._deadline = expr(f"received_at + INTERVAL {wait_hours} HOURS")
        self._arrivals = BatchLog(warehouse, "state_order_arrivals", _ARRIVAL_SCHEMA)
        self._uncovered = BatchLog(warehouse, _UNMATCHED_LINES_TABLE, _LINE_SCHEMA)
        self._orphans = BatchLog(warehouse, ORPHANS, f"{_LINE_SCHEMA}, reason string")

    def watch(self, line_feed: DataFrame, header_feed: DataFrame) -> DataStreamWriter:
        """Build the stream writer that checks lines against headers. Deletes are ignored."""
        lines = cast_change_feed(line_feed, LINES).where(~is_delete())
        headers = cast_change_feed(header_feed, HEADERS).where(~is_delete())
        changes = lines.selectExpr(
            "true AS is_line", "update_id", HEADERS.key, LINES.key, "received_at"
        ).unionByName(
            headers.selectExpr("false AS is_line", HEADERS.key, "received_at"),
            allowMissingColumns=True,
        )
        return changes.writeStream.foreachBatch(self._check_batch)

    def close(self) -> None:
        """Quarantine all remaining unmatched lines. Call this once the feeds have ended."""
        (last_batch_id,) = (
            self._warehouse.read(_UNMATCHED_LINES_TABLE).select(F.max(BATCH)).first()
        )
        if last_batch_id is not None:
            lines = self._uncovered.of(last_batch_id)
            self._report(
                last_batch_id, self._without_order(lines, self._orders_of(lines))
            )

    def _check_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        arrivals = (
            batch_df.where("NOT is_line")
            .groupBy(HEADERS.key)
            .agg(
                F.min("received_at").alias("first_received"),
                F.max("received_at").alias("last_received"),
            )
        )
        # A null-key row carries the watermark forward through batches with no headers.
        prev_watermark = self._arrivals.of(batch_id - 1).selectExpr(
            "max(last_received) AS last_received"
        )
        arrivals = arrivals.unionByName(prev_watermark, allowMissingColumns=True)
        saved_arrivals = self._arrivals.write(batch_id, arrivals)
        (watermark,) = saved_arrivals.selectExpr("string(max(last_received))").first()

        lines = self._uncovered.of(batch_id - 1).unionByName(
            batch_df.where("is_line").drop("is_line")
        )
        candidates = anti_join_small_batch(
            lines, self._orphans.before(batch_id), ["update_id"]
        )
        unmatched = self._without_order(candidates, self._orders_of(lines))
        pending = self._uncovered.write(batch_id, unmatched.distinct())

        is_overdue = self._deadline < lit(watermark).cast("timestamp_ntz")
        self._report(batch_id, pending.where(isnull(HEADERS.key) | is_overdue))

    def _orders_of(self, lines: DataFrame) -> DataFrame:
        """Return `is_stored` and `first_received` for each known order that `lines` references."""
        stored_orders = self._stored.near(lines).selectExpr(
            HEADERS.key, "true AS is_stored"
        )
        known_orders = stored_orders.unionByName(
            self._arrivals.all(), allowMissingColumns=True
        )
        return (
            semi_join(known_orders, lines, [HEADERS.key])
            .groupBy(HEADERS.key)
            .agg(
                bool_or("is_stored").alias("is_stored"),
                F.min("first_received").alias("first_received"),
            )
        )

    def _without_order(self, lines: DataFrame, orders: DataFrame) -> DataFrame:
        """Return the lines whose order was neither stored nor received by their deadline."""
        is_on_time = col("is_stored") | (col("first_received") <= self._deadline)
        return skew_safe_join(lines, orders, [HEADERS.key], "anti", is_on_time)

    def _report(self, batch_id: int, lines: DataFrame) -> None:
        reason = when(isnull(HEADERS.key), "null_key").otherwise("no_order")
        self._orphans.write(batch_id, lines.withColumn("reason", reason))


@job
def stream_orphan_lines(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    final: bool = True,
    bucketing: Bucketing = Bucketing(),
) -> DataFrame:
    """Stream both order feeds, quarantining lines whose order is over an hour late.

    If `final` is set, the feeds end with this run, so pending lines are quarantined too.
    Disable it for scheduled runs, where their orders may still arrive later.
    """
    run = StreamRun(spark, data_dir, warehouse)
    detector = OrphanDetector(
        Layers(spark, data_dir).headers, run.warehouse, bucketing=bucketing
    )
    # Files that arrive together are unordered, so the watermark needs all new headers in one batch.
    run.process(
        ORPHANS, [LINES.feed, HEADERS.feed], detector.watch, at_once=[HEADERS.feed]
    )
    if final:
        detector.close()
    return run.warehouse.read(ORPHANS).drop(BATCH)
