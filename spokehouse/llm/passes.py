"""Run a large shuffle in multiple passes, keeping one pass's shuffle files on disk at a time."""

from pyspark.sql import DataFrame

from spokehouse.sources.scratch import materialize

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and have Spark delete its shuffle files without waiting for GC."""
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        return materialize(df)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_SETTING)
