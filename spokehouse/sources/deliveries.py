"""Split saved feeds into deliveries to replay their incremental arrival."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from spokehouse.concurrency import map_concurrently
from spokehouse.functions.dates import hours_since_epoch
from spokehouse.operators.rows import union_all
from spokehouse.sources.exports import read_export
from spokehouse.sources.folders import Folder
from spokehouse.sources.scratch import scratch_folder

DELIVERY = "delivery"


def assign_deliveries(
    feeds: Sequence[DataFrame], num_deliveries: int
) -> list[DataFrame]:
    """Assign each feed row to one of `num_deliveries` similarly sized deliveries, numbered from 0.

    If all feeds have `received_at`, they are split at shared time boundaries, oldest rows first.
    Otherwise there is no arrival order, so rows are distributed by hash.
    """
    if not all("received_at" in feed.columns for feed in feeds):
        return [
            feed.withColumn(DELIVERY, pmod(F.hash(*feed.columns), num_deliveries))
            for feed in feeds
        ]
    hour = hours_since_epoch("received_at")
    hours_df = union_all(feed.select(hour.alias("hour")) for feed in feeds)
    cutoffs = hours_df.approxQuantile(
        "hour", [i / num_deliveries for i in range(1, num_deliveries)], 0.01
    )
    delivery_index = sum(((hour > cutoff).cast("int") for cutoff in cutoffs), lit(0))
    return [feed.withColumn(DELIVERY, delivery_index) for feed in feeds]


def split_into_deliveries(feed: DataFrame, num_deliveries: int) -> list[DataFrame]:
    """Split a feed into one DataFrame per delivery, in order. No rows are dropped."""
    (assigned_df,) = assign_deliveries([feed], num_deliveries)
    return [
        assigned_df.where(col(DELIVERY) == i).drop(DELIVERY)
        for i in range(num_deliveries)
    ]


def replay_exports(
    spark: SparkSession, data_dir: str, tables: Sequence[str], num_deliveries: int = 3
) -> Iterator[str]:
    """Replay full exports into a scratch folder, yielding its path after each delivery."""
    exports = [read_export(spark, data_dir, table) for table in tables]
    feeds = dict(zip(tables, assign_deliveries(exports, num_deliveries)))
    folder = Folder(spark, scratch_folder(spark, "deliveries"))
    staging_dir = f"{folder.name}/held"
    map_concurrently(
        spark,
        feeds,
        lambda t: feeds[t].write.partitionBy(DELIVERY).parquet(f"{staging_dir}/{t}"),
    )
    for delivery_index in range(num_deliveries):
        for table, df in zip(tables, exports):
            delivery_dir = f"held/{table}/{DELIVERY}={delivery_index}"
            for file in (files := folder.entries(delivery_dir)):
                folder.move(
                    f"{delivery_dir}/{file}", f"{table}.parquet/{delivery_index}-{file}"
                )
            if not files:
                df.limit(0).write.parquet(
                    f"{folder.name}/{table}.parquet", mode="append"
                )
        yield folder.name
