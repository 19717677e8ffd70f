"""Incremental streaming runs over the export files added since the previous run."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from spokehouse.sources.deliveries import replay_exports
from spokehouse.sources.exports import stream_export
from spokehouse.sources.warehouse import Warehouse

# Takes one streaming DataFrame per table and returns a stream writer.
StreamBuilder = Callable[..., DataStreamWriter]

# Session config key for the maximum bytes that a micro-batch reads from each export.
BATCH_BYTES_SETTING = "spark.spokehouse.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = 64 << 30


class StreamRun:
    """A single streaming run that processes the export files added since the previous run.

    The checkpoint is stored with the tables because neither is usable without the other. Without a
    warehouse there is no previous run, so the export history is replayed into scratch tables in
    several deliveries, each processed as it would be in a scheduled run.
    """

    def __init__(self, spark: SparkSession, data_dir: str, warehouse: Warehouse | None):
        self._spark = spark
        self._data_dir = data_dir
        self._plays_back = warehouse is None
        self.warehouse = warehouse or Warehouse.scratch(spark)

    def process(
        self,
        name: str,
        tables: Sequence[str],
        build_writer: StreamBuilder,
        at_once: Collection[str] = (),
    ) -> None:
        """Stream the tables through a writer, using the checkpoint identified by `name`.

        Backlogs are split into micro-batches, except that tables in `at_once` are read in one batch.
        """
        spark, writer = self._spark, None
        max_bytes = int(spark.conf.get(BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES)))
        limits = {table: None if table in at_once else max_bytes for table in tables}
        input_dirs = [self._data_dir]
        if self._plays_back:
            input_dirs = replay_exports(spark, self._data_dir, tables)
        for input_dir in input_dirs:
            writer = writer or build_writer(
                *[stream_export(spark, input_dir, t, limits[t]) for t in tables]
            )
            catch_up(writer, f"{self.warehouse.location}/checkpoints/{name}")


def catch_up(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Resume a stream from its checkpoint, process all available data, and stop."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
