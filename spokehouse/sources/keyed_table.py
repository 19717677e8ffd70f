"""A persisted table that supports upserts and deletes by key."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, expr, lit, struct
from pyspark.sql.types import StructType

from spokehouse.concurrency import run_concurrently
from spokehouse.operators.changes import VERSION_COLUMNS, is_delete, get_latest_changes
from spokehouse.operators.joins import skew_safe_join
from spokehouse.sources.changeset import Changeset
from spokehouse.sources.scratch import materialized
from spokehouse.sources.table_folders import Partition
from spokehouse.sources.warehouse import Warehouse

BUCKET = "key_bucket"

# The table property that stores the table's bucketing spec.
_BUCKETING = "spokehouse.bucketing"


@dataclass(frozen=True)
class Bucketing:
    """Maps integer keys to partitions by assigning runs of consecutive keys to buckets round-robin.

    Changes cluster on recent keys, so they touch few buckets. For a large table, set
    `keys_per_run` to roughly the size of the key range divided by `buckets`.
    """

    keys_per_run: int = 1_000_000
    buckets: int = 1024

    @classmethod
    def parse(cls, spec: str) -> "Bucketing":
        """Parse a `<keys per run>x<buckets>` spec, such as `50000x256`."""
        keys_per_run, buckets = map(int, spec.split("x"))
        if min(keys_per_run, buckets) < 1:
            raise ValueError(f"Both numbers of a bucketing must be positive: {spec}")
        return cls(keys_per_run, buckets)

    def of(self, key: str) -> Column:
        return expr(f"int(pmod(`{key}` DIV {self.keys_per_run}, {self.buckets}))")

    def touched_by(self, df: DataFrame, key: str) -> list[Partition]:
        return list(map(tuple, df.select(self.of(key)).distinct().collect()))


class KeyedTable:
    """Applies upserts and deletes to a file-based table, rewriting only the affected buckets.

    Each row stores the `version` columns of the change that wrote it, and deletes are recorded as
    tombstones in `<table>_deletions`. A change is applied only if it is newer than every stored
    version of its key, so merges are idempotent and can be reordered or batched in any way. If
    `bucketing` is omitted, the table keeps its existing bucketing.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: str,
        key: str,
        version: Sequence[str] = VERSION_COLUMNS,
        bucketing: Bucketing | None = None,
    ):
        self._warehouse = warehouse
        self._table = table
        self._deletions = f"{table}_deletions"
        self._key = key
        self._version = list(version)
        self._bucketing = bucketing or self._saved_bucketing() or Bucketing()

    def exists(self) -> bool:
        """Return whether the table exists and was saved with a bucketing spec."""
        return self._saved_bucketing() is not None

    def read(self) -> DataFrame:
        return self._warehouse.read(self._table).drop(BUCKET)

    def changed_keys(self, buckets: Sequence[Partition] | None = None) -> DataFrame:
        """Return the key and version of every upserted row and every tombstone."""
        versioned_df = self._warehouse.read(self._table, buckets).dropna(
            subset=self._version
        )
        tombstones = self._warehouse.read(self._deletions, buckets)
        return self._as_deletions(versioned_df).unionByName(tombstones)

    def load(self, df: DataFrame) -> None:
        """Overwrite the table. `df` needs the version columns; null is older than any change."""
        with self._warehouse.changes() as changeset:
            self.stage_load(changeset, df)

    def merge(self, changes: DataFrame) -> None:
        """Merge full-row changes with an optional `change_type`, creating the table if needed."""
        with self.news_in(
            changes
        ) as new_changes, self._warehouse.changes() as changeset:
            self.stage_merge(changeset, new_changes)

    @contextmanager
    def news_in(self, changes: DataFrame) -> Iterator[DataFrame]:
        """Yield the latest change per key, excluding stale ones, materialized until the context exits."""
        if "change_type" not in changes.columns:
            changes = changes.withColumn("change_type", lit("upsert"))
        latest_df = self._with_bucket(
            get_latest_changes(changes, [self._key], self._version)
        )
        self._create_or_check(latest_df.drop("change_type").schema)
        with materialized(latest_df) as latest_df:
            existing_df = self.changed_keys(
                self._bucketing.touched_by(latest_df, self._key)
            )
            matched_df = skew_safe_join(
                existing_df, latest_df, [self._key], "semi", nulls_match=True
            )
            version = struct(*self._version)
            matched_df = matched_df.select(self._key, version.alias("_known"))
            is_stale = version <= col("_known")
            new_changes = skew_safe_join(
                latest_df, matched_df, [self._key], "anti", is_stale, nulls_match=True
            )
            with materialized(new_changes) as new_changes:
                yield new_changes

    def stage_load(self, changeset: Changeset, df: DataFrame) -> None:
        df = self._with_bucket(df)
        self._stage_tables(changeset, df, df.schema)

    def stage_merge(self, changeset: Changeset, new_changes: DataFrame) -> None:
        """Stage a single rewrite of the buckets affected by the changes from `news_in`."""
        bucket_has_deletes = dict(
            new_changes.groupBy(BUCKET).agg(bool_or(is_delete())).collect()
        )
        if not bucket_has_deletes:
            return
        buckets = [(bucket,) for bucket in bucket_has_deletes]
        existing_df = self._warehouse.read(self._table, buckets)
        unchanged_df = skew_safe_join(
            existing_df, new_changes, [self._key], "anti", nulls_match=True
        )
        merged_df = unchanged_df.unionByName(
            new_changes.where(~is_delete()).drop("change_type")
        )
        writes = [lambda: changeset.replace_partitions(self._table, merged_df, buckets)]
        if any(bucket_has_deletes.values()):
            writes.append(
                lambda: self.stage_deletions(changeset, new_changes.where(is_delete()))
            )
        run_concurrently(self._warehouse.spark, *writes)

    def stage_deletions(self, changeset: Changeset, df: DataFrame) -> None:
        """Stage tombstones so that changes with the same or an older version cannot restore the rows."""
        changeset.append(
            self._deletions, self._as_deletions(df.dropna(subset=self._version))
        )

    def _stage_tables(
        self,
        changeset: Changeset,
        df_or_schema: DataFrame | StructType,
        schema: StructType,
    ) -> None:
        tombstone_schema = StructType(
            [schema[name] for name in (self._key, *self._version, BUCKET)]
        )
        changeset.overwrite(self._deletions, tombstone_schema, [BUCKET])
        properties = {_BUCKETING: json.dumps(asdict(self._bucketing))}
        changeset.overwrite(self._table, df_or_schema, [BUCKET], properties)

    def _create_or_check(self, schema: StructType) -> None:
        """Create the table or validate its bucketing. A mismatch would make merges miss stored rows."""
        if not self._warehouse.exists(self._table):
            with self._warehouse.changes() as changeset:
                self._stage_tables(changeset, schema, schema)
        elif (
            saved_bucketing := self._saved_bucketing() or "no buckets"
        ) != self._bucketing:
            raise ValueError(
                f"{self._table} was saved with {saved_bucketing}, not {self._bucketing}"
            )

    def _saved_bucketing(self) -> Bucketing | None:
        bucketing_json = self._warehouse.get_property(self._table, _BUCKETING)
        return Bucketing(**json.loads(bucketing_json)) if bucketing_json else None

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(BUCKET, self._bucketing.of(self._key))

    def _as_deletions(self, df: DataFrame) -> DataFrame:
        return df.select(self._key, *self._version, BUCKET)
