"""Lookup tables for stream-static joins."""

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, xxhash64

from spokehouse.sources.keyed_table import BUCKET, Bucketing
from spokehouse.sources.warehouse import Warehouse

# Table property identifying the source files and bucketing that a lookup was built from.
_SOURCE_PROPERTY = "spokehouse.built_from"


class BucketedLookup:
    """A static lookup table, bucketed by key and persisted across runs.

    The table is built lazily on first access. An existing table is reused if its source files and
    bucketing are unchanged.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: str,
        rows: DataFrame,
        key: str,
        bucketing: Bucketing,
    ):
        self._warehouse = warehouse
        self._table = table
        self._rows = rows
        self._key = key
        self._bucketing = bucketing
        self._is_current = False

    def all(self) -> DataFrame:
        self._build_if_stale()
        return self._warehouse.read(self._table).drop(BUCKET)

    def near(self, batch_df: DataFrame) -> DataFrame:
        """Read the buckets that the batch's keys map to, pruning all others."""
        self._build_if_stale()
        buckets = self._bucketing.touched_by(batch_df, self._key)
        return self._warehouse.read(self._table, buckets).drop(BUCKET)

    def _build_if_stale(self) -> None:
        if self._is_current:
            return
        fingerprint = f"{self._digest_of_files()} {self._bucketing}"
        if self._warehouse.get_property(self._table, _SOURCE_PROPERTY) != fingerprint:
            bucketed = self._rows.withColumn(BUCKET, self._bucketing.of(self._key))
            with self._warehouse.changes() as change:
                change.overwrite(
                    self._table, bucketed, [BUCKET], {_SOURCE_PROPERTY: fingerprint}
                )
        self._is_current = True

    def _digest_of_files(self) -> int:
        """Hash the source files' paths, sizes and modification times without opening them.

        If there are no source files, return a random value to force a rebuild.
        """
        if not (paths := self._rows.inputFiles()):
            return uuid.uuid4().int
        files = self._warehouse.spark.read.load(list(map(unquote, paths)), "binaryFile")
        return files.select(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()[0]
