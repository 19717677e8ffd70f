"""Atomic commits across multiple tables.

New data is written to a staging directory next to the tables. Once all writes are complete, a
single manifest file lists the renames that move it into place. A failure before the manifest is
written leaves every table unchanged. After that, the next reader or writer completes the renames.

Replaced data is archived under `_replaced` rather than deleted.
"""

import json
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from spokehouse.sources.folders import Folder
from spokehouse.sources.scratch import temporary_folder
from spokehouse.sources.table_folders import Partition, TableFolders

_STAGING = "_staging"
_REPLACED = "_replaced"
_MARKER = "_changeover.json"


@dataclass
class CommitManifest:
    """Renames that archive old data and promote staged data, and the affected tables/partitions."""

    retired: list[tuple[str, str]] = field(default_factory=list)
    installed: list[tuple[str, str]] = field(default_factory=list)
    tables: list[str] = field(default_factory=list)
    partitions: dict[str, list[Partition]] = field(default_factory=dict)


def apply_pending_renames(live: Folder, renames: list[tuple[str, str]]) -> None:
    """Apply the renames, skipping any that have already been applied."""
    for source, target in renames:
        if live.has(source) and not live.has(target):
            live.move(source, target)


def iter_pending_commits(live: Folder) -> Iterator[CommitManifest]:
    """Yield each pending commit's manifest, marking it done when the caller requests the next."""
    for changeset_id in live.entries(_STAGING):
        manifest_path = f"{_STAGING}/{changeset_id}/{_MARKER}"
        if manifest_json := live.read_text(manifest_path):
            yield CommitManifest(**json.loads(manifest_json))
            live.move(manifest_path, f"{manifest_path}.done")


def property_file(table: str, key: str) -> str:
    return f"{table}/_{key}"


class Changeset:
    """A set of staged writes, one per table. Different tables may be written concurrently."""

    def __init__(self, live: TableFolders, staging_dir: str):
        self._live = live
        self._staged = TableFolders(live.spark, staging_dir, live.file_format)
        changeset_id = staging_dir.rpartition("/")[2]
        self._new = f"{_STAGING}/{changeset_id}"
        self._old = f"{_REPLACED}/{datetime.now(UTC):%Y-%m-%d}/{changeset_id}"
        self._changeover = CommitManifest()
        self._served_as: dict[str, str] = {}

    @classmethod
    @contextmanager
    def begin(cls, live: TableFolders) -> Iterator["Changeset"]:
        """Open a changeset in a new directory, deleted on exit unless renames are still pending."""
        parent_dir = f"{live.name}/{_STAGING}"
        with temporary_folder(
            live.spark, "change", parent_dir, keep_with=_MARKER
        ) as staging_dir:
            yield cls(live, staging_dir)

    def overwrite(
        self,
        table: str,
        data: DataFrame | StructType,
        partition_by: Sequence[str] = (),
        properties: Mapping[str, str] | None = None,
    ) -> None:
        """Stage a full overwrite of a table, including its schema and properties.

        Passing a schema as `data` produces an empty table.
        """
        write = (
            self._staged.describe
            if isinstance(data, StructType)
            else self._staged.write
        )
        write(table, data, partition_by)
        for key, value in (properties or {}).items():
            self._staged.write_text(property_file(table, key), value)
        self._served_as[table] = table

    def serve_as(self, table: str, target_table: str) -> None:
        """Redirect the staged `overwrite` of `table` so that it replaces `target_table` instead."""
        self._served_as[table] = target_table

    def replace_partitions(
        self, table: str, df: DataFrame, partitions: Collection[Partition] = ()
    ) -> set[Partition]:
        """Overwrite and return the partitions present in `df`, and drop any others in `partitions`.

        An unpartitioned table has its data files replaced but keeps its schema and properties.
        """
        written = self._write_like(table, df)
        layout = self._live.layout(table)
        self._changeover.partitions[table] = list(written.union(partitions))
        for partition in written.union(partitions):
            folder = f"{table}/{layout.folder_of(partition)}"
            if partition:
                self._swap(folder, folder if partition in written else None)
            else:
                for file in self._live.entries(table):
                    self._swap(f"{table}/{file}", None)
                self._add_files(table)
        return written

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows to a table. `partition_by` applies only if the table has to be created."""
        if not self._live.has(table):
            self.overwrite(table, df, partition_by)
            return
        written = self._write_like(table, df)
        layout = self._live.layout(table)
        self._changeover.partitions[table] = list(written)
        for partition in written:
            self._add_files(f"{table}/{layout.folder_of(partition)}")

    def read(self, table: str) -> DataFrame:
        """Read a table with its staged changes applied.

        The result is only valid until the commit. Tables with staged appends are not supported.
        """
        if table in self._served_as:
            return self._staged.read(table)
        if table not in self._changeover.partitions:
            return self._live.read(table)
        unchanged = self._live.partitions(table).difference(
            self._changeover.partitions[table]
        )
        return self._live.read(table, unchanged).unionByName(self._staged.read(table))

    def commit(self) -> None:
        """Write the commit manifest, after which the changes are guaranteed to take effect."""
        for staged_table, target_table in self._served_as.items():
            self._changeover.tables.append(target_table)
            self._swap(target_table, staged_table)
        self._staged.write_text(
            f"{_MARKER}.draft", json.dumps(asdict(self._changeover))
        )
        self._staged.move(f"{_MARKER}.draft", _MARKER)

    def _write_like(self, table: str, df: DataFrame) -> set[Partition]:
        """Stage `df` with the table's schema and partitioning; return the partitions written."""
        layout = self._live.layout(table)
        aligned_df = df.select(*layout.schema.names).to(layout.schema)
        self._staged.write(table, aligned_df, layout.partition_by)
        return self._staged.partitions(table)

    def _add_files(self, folder: str) -> None:
        for file in self._staged.entries(folder):
            self._swap(f"{folder}/{file}", f"{folder}/{file}")

    def _swap(self, live_path: str, staged_path: str | None) -> None:
        if self._live.has(live_path):
            self._changeover.retired.append((live_path, f"{self._old}/{live_path}"))
        if staged_path:
            self._changeover.installed.append((f"{self._new}/{staged_path}", live_path))
