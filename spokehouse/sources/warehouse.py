"""Store tables in a warehouse folder and register them in a Spark catalog schema."""

import logging
import threading
import uuid
import zlib
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokehouse.concurrency import map_concurrently
from spokehouse.operators.rows import union_all
from spokehouse.sources.changeset import (
    Changeset,
    apply_pending_renames,
    property_file,
    iter_pending_commits,
)
from spokehouse.sources.folders import Folder
from spokehouse.sources.scratch import scratch_folder
from spokehouse.sources.table_folders import Partition, TableFolders

log = logging.getLogger(__name__)

FILE_FORMATS = ("parquet", "orc", "avro", "json")

# The catalog table property that stores a checksum of the registered schema and partitioning.
_DEFINITION = "spokehouse.definition"


@dataclass(frozen=True)
class Warehouse:
    """A set of tables, each in a subfolder of `location`. Create one with `open` or `scratch`.

    A table's folder holds all of its data and metadata, so later applications need only the
    location. Tables are registered in the catalog as external tables for SQL access.
    A failed write leaves the existing table intact. Only one application may write at a time.
    """

    spark: SparkSession
    schema: str | None = None
    catalog: str | None = None
    location: str | None = None
    table_format: str = "parquet"

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        schema: str | None = None,
        catalog: str | None = None,
        location: str | None = None,
        table_format: str = "parquet",
    ) -> "Warehouse":
        """Open a warehouse, creating its schema if needed. Defaults to the session's current schema.

        `location` defaults to the schema's location.
        """
        warehouse_cls = cls if table_format in FILE_FORMATS else ManagedWarehouse
        warehouse = warehouse_cls(spark, schema, catalog, None, table_format)
        if schema:
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {warehouse._namespace}")
        location = location or warehouse._default_location()
        return replace(warehouse, location=location and Folder(spark, location).name)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create a schema in the shared folder. Its files are deleted when the application exits."""
        return cls(spark, location=scratch_folder(spark, "tables")).reopened()

    def reopened(self) -> "Warehouse":
        """Reopen this location under a new schema, as an application without a metastore would."""
        warehouse = replace(
            self, schema=f"spokehouse_scratch_{uuid.uuid4().hex}", catalog=None
        )
        quoted_path = _quote_literal(scratch_folder(self.spark, "schema"))
        self.spark.sql(f"CREATE SCHEMA {warehouse._namespace} LOCATION {quoted_path}")
        return warehouse

    def name(self, table: str) -> str:
        """Return the quoted, qualified table name. The catalog is ignored unless a schema is set."""
        return (
            f"{self._namespace}.{_quote_identifier(table)}"
            if self.schema
            else _quote_identifier(table)
        )

    def use(self) -> None:
        """Make this the session's current schema, so that SQL can use unqualified table names."""
        for table in self._settled().tables():
            self._list_in_catalog(table)
        self.spark.sql(f"USE {self._namespace}")

    def exists(self, table: str) -> bool:
        return self._settled().has(table)

    def read(
        self, table: str, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read the current table. If `partitions` is given, only those folders are listed and scanned."""
        return self._settled().read(table, partitions)

    def partition_columns(self, table: str) -> list[str]:
        return self._settled().layout(table).partition_by

    def row_counts(self, tables: Iterable[str]) -> DataFrame:
        """Return `table_name` and `row_count` for the given tables in a single query."""
        return union_all(
            self.read(table).selectExpr(
                f"{_quote_literal(table)} AS table_name", "count(*) AS row_count"
            )
            for table in tables
        )

    @contextmanager
    def changes(self) -> Iterator[Changeset]:
        """Stage writes and commit them atomically on exit. Nothing is committed if the block fails."""
        with Changeset.begin(self._settled()) as changeset:
            yield changeset
            changeset.commit()
            self._settled()

    def create_if_absent(
        self,
        table: str,
        schema_or_ddl: StructType | str,
        partition_by: Sequence[str] = (),
    ) -> None:
        if not self.exists(table):
            schema = (
                StructType.fromDDL(schema_or_ddl)
                if isinstance(schema_or_ddl, str)
                else schema_or_ddl
            )
            with self.changes() as changeset:
                changeset.overwrite(table, schema, partition_by)

    def overwrite(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite a table, including its schema and properties. `df` may read from that table."""
        with self.changes() as changeset:
            changeset.overwrite(table, df, partition_by)

    def overwrite_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write several tables concurrently and replace them in a single commit."""
        with self.changes() as changeset:
            map_concurrently(
                self.spark,
                tables,
                lambda table: changeset.overwrite(table, tables[table]),
            )

    def replace_partitions(
        self, table: str, df: DataFrame, partitions: Collection[Partition] = ()
    ) -> set[Partition]:
        """Overwrite and return the partitions in `df`, and drop any others listed in `partitions`."""
        with self.changes() as changeset:
            return changeset.replace_partitions(table, df, partitions)

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""
        with self.changes() as changeset:
            changeset.append(table, df)

    def save(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table, log its row count and return the saved table."""
        self.overwrite(table, df)
        saved_df = self.read(table)
        if log.isEnabledFor(logging.INFO):
            log.info("%s holds %d rows", self.name(table), saved_df.count())
        return saved_df

    def get_property(self, table: str, key: str) -> str | None:
        """Return the value of a table property, or None if the table or property does not exist."""
        return self._settled().read_text(property_file(table, key)) or None

    def set_property(self, table: str, key: str, value: str | None) -> None:
        """Set a table property, or unset it with None."""
        self._settled().write_text(property_file(table, key), value or "")

    def _settled(self) -> TableFolders:
        """Apply any pending commits and return the table folders."""
        with _get_lock(self.location):
            for commit in iter_pending_commits(self._folders):
                apply_pending_renames(self._folders, commit.retired)
                for table in commit.tables:
                    self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
                apply_pending_renames(self._folders, commit.installed)
                for table in (*commit.tables, *commit.partitions):
                    self._list_in_catalog(
                        table, map(tuple, commit.partitions.get(table, ()))
                    )
        return self._folders

    def _list_in_catalog(
        self, table: str, changed_partitions: Iterable[Partition] = ()
    ) -> None:
        name = self.name(table)
        layout = self._folders.layout(table)
        catalog = self.spark.catalog
        partition_cols = ", ".join(map(_quote_identifier, layout.partition_by))
        definition = f"({layout.schema.toDDL()}) USING {self.table_format}"
        definition += partition_cols and f" PARTITIONED BY ({partition_cols})"
        checksum = str(zlib.crc32(definition.encode()))

        # A catalog entry is stale if the table has since been replaced through another catalog.
        is_registered = catalog.tableExists(name)
        is_stale = (
            is_registered and self._catalog_property(table, _DEFINITION) != checksum
        )
        if is_stale and catalog.getTable(name).tableType == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {name}")
            is_registered = False
        if is_registered:
            catalog.refreshTable(name)
        else:
            quoted_path = _quote_literal(f"{self.location}/{table}")
            self.spark.sql(
                f"CREATE TABLE {name} {definition} LOCATION {quoted_path}"
                f" TBLPROPERTIES ('{_DEFINITION}' = '{checksum}')"
            )
            changed_partitions = self._folders.partitions(table)

        specs_to_add, specs_to_drop = [], []
        for partition in filter(None, changed_partitions):
            values = ("NULL" if value is None else value for value in partition)
            spec = ", ".join(
                f"{_quote_identifier(c)} = {v}"
                for c, v in zip(layout.partition_by, values)
            )
            partition_exists = self._folders.has(
                f"{table}/{layout.folder_of(partition)}"
            )
            (specs_to_add if partition_exists else specs_to_drop).append(
                f"PARTITION ({spec})"
            )
        if specs_to_add:
            self.spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(specs_to_add)}"
            )
        if specs_to_drop:
            self.spark.sql(
                f"ALTER TABLE {name} DROP IF EXISTS {', '.join(specs_to_drop)}"
            )

    def _catalog_property(self, table: str, key: str) -> str | None:
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect()
        ).get(key)

    def _default_location(self) -> str | None:
        return self.spark.catalog.getDatabase(self._namespace).locationUri

    @cached_property
    def _folders(self) -> TableFolders:
        return TableFolders(self.spark, self.location, self.table_format)

    @property
    def _namespace(self) -> str:
        if not self.schema:
            return _quote_identifier(self.spark.catalog.currentDatabase())
        return ".".join(
            _quote_identifier(part) for part in (self.catalog, self.schema) if part
        )


class ManagedWarehouse(Warehouse):
    """Tables in a transactional format, such as Delta, managed by a persistent catalog.

    Supports reads, per-table overwrites and appends, which is all that a full load needs.
    """

    def use(self) -> None:
        self.spark.sql(f"USE {self._namespace}")

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def read(self, table: str, partitions: None = None) -> DataFrame:
        return self.spark.table(self.name(table))

    def overwrite(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        writer = self._writer(table, df).partitionBy(*partition_by)
        writer = writer.options(partitionOverwriteMode="static", overwriteSchema=True)
        writer.saveAsTable(self.name(table), mode="overwrite")

    def overwrite_all(self, tables: Mapping[str, DataFrame]) -> None:
        map_concurrently(
            self.spark, tables, lambda table: self.overwrite(table, tables[table])
        )

    def append(self, table: str, df: DataFrame) -> None:
        self._writer(table, df).saveAsTable(self.name(table), mode="append")

    def get_property(self, table: str, key: str) -> str | None:
        return self.exists(table) and self._catalog_property(table, key) or None

    def set_property(self, table: str, key: str, value: str | None) -> None:
        assignment = f"{_quote_literal(key)} = {_quote_literal(value or '')}"
        self.spark.sql(
            f"ALTER TABLE {self.name(table)} SET TBLPROPERTIES ({assignment})"
        )

    def _writer(self, table: str, df: DataFrame):
        writer = df.write.format(self.table_format)
        return (
            writer.option("path", f"{self.location}/{table}")
            if self.location
            else writer
        )

    def _default_location(self) -> None:
        return None

    def _settled(self) -> TableFolders:
        raise ValueError(
            f"This job needs tables in a file format: {', '.join(FILE_FORMATS)}"
        )


@cache
def _get_lock(location: str) -> threading.Lock:
    return threading.Lock()


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
