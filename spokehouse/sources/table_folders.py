"""Tables stored as folders with their own schema metadata, readable without a catalog."""

import json
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokehouse.operators.rows import create_empty_df
from spokehouse.sources.folders import Folder

# The values of all partition columns, or of a prefix of them. Each is an integer or null.
Partition = tuple[int | None, ...]

_WRITE_OPTIONS = {"parquet": {"compression": "zstd"}}
_LAYOUT_FILE = "_layout.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TableLayout(NamedTuple):
    """A table's schema and partitioning. Partition columns come last in the schema."""

    schema: StructType
    partition_by: list[str]

    def folder_of(self, partition: Partition) -> str:
        values = (_NULL_PARTITION if value is None else value for value in partition)
        return "/".join(
            f"{column}={value}" for column, value in zip(self.partition_by, values)
        )


class TableFolders(Folder):
    """A root folder with one subfolder per table."""

    def __init__(self, spark: SparkSession, name: str, file_format: str):
        super().__init__(spark, name)
        self.file_format = file_format

    def tables(self) -> list[str]:
        return [name for name in self.entries("") if self.has(f"{name}/{_LAYOUT_FILE}")]

    def write(self, table: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        """Write a new table, rebalancing to avoid small files and split large partitions across tasks."""
        rebalanced_df = df.hint("rebalance", *partition_by) if partition_by else df
        writer = rebalanced_df.write.options(**_WRITE_OPTIONS.get(self.file_format, {}))
        writer.partitionBy(*partition_by).save(f"{self.name}/{table}", self.file_format)
        self.describe(table, df.schema, partition_by)

    def describe(
        self, table: str, schema: StructType, partition_by: Sequence[str]
    ) -> None:
        data_fields = [field for field in schema if field.name not in partition_by]
        schema = StructType(
            data_fields + [schema[name] for name in partition_by]
        ).toNullable()
        layout = {"schema": schema.jsonValue(), "partition_by": list(partition_by)}
        self.write_text(f"{table}/{_LAYOUT_FILE}", json.dumps(layout))

    def layout(self, table: str) -> TableLayout:
        """Return the saved table layout, or infer it from the files of an externally written table."""
        if layout_json := self.read_text(f"{table}/{_LAYOUT_FILE}"):
            layout = json.loads(layout_json)
            return TableLayout(
                StructType.fromJson(layout["schema"]), layout["partition_by"]
            )
        partition_by, folder = [], table
        while partition_dir := next(
            (name for name in self.entries(folder) if "=" in name), None
        ):
            partition_by.append(partition_dir.partition("=")[0])
            folder += f"/{partition_dir}"
        df = self.spark.read.load(f"{self.name}/{table}", self.file_format)
        return TableLayout(df.schema, partition_by)

    def read(
        self, table: str, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read a table. If `partitions` is given, only those folders are listed and scanned."""
        layout = self.layout(table)
        root = f"{self.name}/{table}"
        reader = self.spark.read.format(self.file_format).schema(layout.schema)
        if partitions is None:
            return reader.load(root)
        folders = [layout.folder_of(partition) for partition in partitions]
        paths = [
            f"{root}/{folder}" for folder in folders if self.has(f"{table}/{folder}")
        ]
        if not paths:
            return create_empty_df(self.spark, layout.schema.toDDL())
        return reader.load(paths, basePath=root)

    def partitions(self, table: str) -> set[Partition]:
        """Discover partitions from the table's folders. Returns `{()}` for an unpartitioned table."""
        layout, discovered = self.layout(table), {()}
        for _ in layout.partition_by:
            discovered = {
                (*parent, None if value == _NULL_PARTITION else int(value))
                for parent in discovered
                for name in self.entries(f"{table}/{layout.folder_of(parent)}")
                for value in name.split("=")[1:]
            }
        return discovered
