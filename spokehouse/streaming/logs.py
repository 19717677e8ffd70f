"""Log tables with idempotent, exactly-once micro-batch writes."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, sequence
from pyspark.sql.types import IntegerType, StructType

from spokehouse.functions.dates import month_index
from spokehouse.operators.joins import anti_join_small_batch
from spokehouse.sources.table_folders import Partition
from spokehouse.sources.warehouse import Warehouse

BATCH = "batch_id"
_MONTH = "change_month"


class BatchLog:
    """A table partitioned by batch ID. A retried batch overwrites its own partitions.

    Batch IDs come from the stream's checkpoint, so always reset the table and the checkpoint
    together.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: str,
        columns: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self._warehouse = warehouse
        self._table = table
        schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
        table_schema = StructType(list(schema)).add(BATCH, IntegerType())
        warehouse.create_if_absent(table, table_schema, [*partition_by, BATCH])

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch and return its rows, read back from the table."""
        with_batch_id = df.withColumn(BATCH, lit(batch_id))
        written_partitions = self._warehouse.replace_partitions(
            self._table, with_batch_id
        )
        return self._warehouse.read(self._table, written_partitions).drop(BATCH)

    def all(self) -> DataFrame:
        return self._warehouse.read(self._table).drop(BATCH)

    def of(self, batch_id: int) -> DataFrame:
        """Read a single batch. The log must be partitioned by batch ID only."""
        return self._warehouse.read(self._table, [(batch_id,)]).drop(BATCH)

    def before(
        self, batch_id: int, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read earlier batches, optionally limited to the given `partition_by` values."""
        df = self._warehouse.read(self._table, partitions)
        return df.where(col(BATCH) < batch_id).drop(BATCH)


class ChangeLog:
    """A deduplicated log of a change feed, partitioned by the month of `changed_at`.

    Duplicates fall in the same month, so each batch is compared only with the months it touches
    rather than the full history.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: str,
        schema: StructType,
        dedup_keys: Sequence[str],
    ):
        log_schema = StructType(list(schema)).add(_MONTH, IntegerType())
        self._log = BatchLog(warehouse, table, log_schema, [_MONTH])
        self._identity = dedup_keys

    def earlier_near(
        self, batch_id: int, changes: DataFrame, hours: int = 0
    ) -> DataFrame:
        """Read earlier batches from every month partition within `hours` of a row in `changes`."""
        interval = expr(f"INTERVAL {hours} HOURS")
        changed_at = col("changed_at")
        months = sequence(
            month_index(changed_at - interval), month_index(changed_at + interval)
        )
        partitions = changes.select(explode(months)).distinct().collect()
        return self._log.before(batch_id, list(map(tuple, partitions))).drop(_MONTH)

    def add(self, batch_id: int, changes: DataFrame, history: DataFrame) -> DataFrame:
        """Write and return the distinct changes that are not already in `history`."""
        new_changes = anti_join_small_batch(changes, history, self._identity).distinct()
        with_month = new_changes.withColumn(_MONTH, month_index("changed_at"))
        return self._log.write(batch_id, with_month).drop(_MONTH)
