"""Spark session setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has Parquet statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams that never drop late messages accumulate more state than fits on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Without this, the checkpoints created in each micro-batch would need manual cleanup.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams reuse generated code across micro-batches, and the default cache is too small to hold it all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column doubles the JVM calls needed to build each batch's plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "cellgauge", conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended configuration. These defaults do not affect job results."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(conf_overrides or {})})
        .getOrCreate()
    )
