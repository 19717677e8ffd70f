"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Defaults that can only be set at session startup. The caller may override them.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Share the codegen cache across streaming micro-batches and load stages.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Applied only if not already set by the cluster or the caller.
RECOMMENDED_SETTINGS = {
    # Hash joins need no sort, and are safe once a task's build side is known to be this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "128m",
    # Casting costs far more than opening a file, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # Keep streaming state (one row per product) off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the given settings, using the defaults above for unset keys."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
