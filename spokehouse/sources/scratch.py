"""Working space in the cluster's shared folder, `spark.checkpoint.dir`.

What is written there outlives the loss of any executor. Only folders that this module has named
and made itself are ever removed.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from spokehouse.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder that is deleted when the application exits."""
    folder = _create_folder(spark, purpose)
    folder.file_system.deleteOnExit(folder.path())
    return folder.name


@contextmanager
def temporary_folder(
    spark: SparkSession,
    purpose: str,
    parent: str | None = None,
    keep_with: str | None = None,
) -> Iterator[str]:
    """Create an empty folder that is deleted when the context exits.

    `parent` defaults to the shared folder. Cleanup is skipped if the marker file `keep_with` exists.
    """
    folder = _create_folder(spark, purpose, parent)
    try:
        yield folder.name
    finally:
        if not (keep_with and folder.has(keep_with)):
            folder.file_system.delete(folder.path(), True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back, truncating its lineage.

    Unlike a checkpoint, Parquet supports column pruning and gives Spark accurate size statistics
    for planning broadcast joins.
    """
    return _write_and_read(rows, scratch_folder(rows.sparkSession, "rows"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but clean up on exit so long-running streams do not accumulate files."""
    with temporary_folder(rows.sparkSession, "rows") as folder:
        yield _write_and_read(rows, folder)


def _write_and_read(rows: DataFrame, empty_folder: str) -> DataFrame:
    rows.write.mode("append").parquet(empty_folder, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(empty_folder)


def _create_folder(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> Folder:
    name = f"spokehouse-{purpose}-{uuid.uuid4().hex}"
    folder = Folder(spark, f"{parent or _get_shared_folder(spark)}/{name}")
    folder.make()
    return folder


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokehouse-"))
    return sc.getCheckpointDir()
