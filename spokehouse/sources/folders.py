"""Folder operations on any Spark-accessible file system. PySpark has no wrapper for Hadoop's API."""

from pyspark.sql import SparkSession


class Folder:
    """A folder whose files and subfolders are addressed by relative path."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.file_system = self._new_path(name).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        # Use an absolute URI, because the catalog and the readers resolve relative paths differently.
        self.name: str = self.file_system.makeQualified(self._new_path(name)).toString()

    def path(self, relative_path: str = ""):
        """Return the Hadoop `Path` for a path relative to this folder."""
        return self._new_path(f"{self.name}/{relative_path}")

    def has(self, relative_path: str) -> bool:
        return self.file_system.exists(self.path(relative_path))

    def make(self, relative_path: str = "") -> None:
        """Create a folder and its parents if they do not exist."""
        self.file_system.mkdirs(self.path(relative_path))

    def entries(self, relative_path: str) -> list[str]:
        """List the names in a folder, if it exists, excluding hidden entries that Spark ignores."""
        statuses = (
            self.file_system.listStatus(self.path(relative_path))
            if self.has(relative_path)
            else []
        )
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move(self, source: str, target: str) -> None:
        """Move a file or folder to `target`, which must not already exist."""
        self.file_system.mkdirs(self.path(target).getParent())
        if not self.file_system.rename(self.path(source), self.path(target)):
            raise OSError(f"Cannot rename {source} to {target} in {self.name}")

    def read_text(self, relative_path: str) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        if not self.has(relative_path):
            return None
        stream = self.file_system.open(self.path(relative_path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, relative_path: str, text: str) -> None:
        stream = self.file_system.create(self.path(relative_path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
