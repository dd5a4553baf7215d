"""Schemas and readers for the input tables.

A table is a single Parquet file or a directory tree of them. All columns are stored in the files;
partition discovery is not used.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from cellgauge.operators.frames import empty_dataframe
from cellgauge.sinks.folders import Location
from cellgauge.sources.export_columns import EXPORT_SCHEMA

# On-disk bytes per core in each micro-batch. Splitting up a large backlog limits reprocessing after a crash.
BATCH_BYTES_PER_CORE = 256 * 2**20

# By default, the file source skips files more than a week older than the newest one, such as a restored part file.
_UNLIMITED_FILE_AGE = f"{10_000 * 366}d"
_DELIVERY_DDL = "file_name string, arrived_at timestamp"
# `is_raw` marks a body that holds a file's original bytes. All other text bodies are UTF-8 encoded.
_DOCUMENT_DDL = "body string, is_raw boolean"
_STORED_FILE_DDL = "folder string, stored_name string, stored_at timestamp"
_RECORD_DDL = "record_id bigint, arrived_at timestamp"
_MEASUREMENT_DDL = "meas_info_id string, job_id string, gran_period string, begin_time string, end_time string, meas_obj_ldn string"
_COUNTER_DDL = "kpi_id string, kpi_name string, kpi_value string, source_file string"

SCHEMAS = {
    "network_xml_files": f"file_id bigint, {_DELIVERY_DDL}, {_DOCUMENT_DDL}",
    "hardware_xml_files": f"file_id bigint, {_DELIVERY_DDL}, {_DOCUMENT_DDL}",
    "gzip_xml_files": f"file_id bigint, {_DELIVERY_DDL}, body binary",
    "lte_csv_files": f"file_id bigint, {_DELIVERY_DDL}, body string",
    "staged_json_files": f"file_id bigint, feed string, {_DELIVERY_DDL}, body string",
    "backup_files": f"backup_id bigint, {_STORED_FILE_DDL}, body binary, is_raw boolean",
    "done_files": f"entry_id bigint, {_STORED_FILE_DDL}",
    "topic_messages": (
        "topic string, msg_partition bigint, msg_offset bigint, sent_at timestamp, msg_key string, msg_value string"
    ),
    "radio_counters": f"{_RECORD_DDL}, feed string, {_MEASUREMENT_DDL}, node_id string, {_COUNTER_DDL}",
    "hardware_counters": f"{_RECORD_DDL}, {_MEASUREMENT_DDL}, local_dn string, {_COUNTER_DDL}",
    "cell_kpis": f"row_id bigint, arrived_at timestamp, {EXPORT_SCHEMA}",
    "alert_rules": (
        "rule_id bigint, kpi_name string, applies_to string, comparator string, threshold double, "
        "min_periods int, severity string, is_enabled boolean"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` in `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir` with its declared schema."""
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether table `name` exists in `data_dir`."""
    return Location(spark, table_path(data_dir, name)).exists()


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name`, or return an empty DataFrame if it does not exist (e.g. for an unused feed)."""
    return (
        read_table(spark, data_dir, name)
        if has_table(spark, data_dir, name)
        else empty_dataframe(spark, SCHEMAS[name])
    )


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file, or a directory of them recursively."""
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read table `name` as a stream that picks up new part files as they are added."""
    return stream_parquet(
        spark, table_path(data_dir, name), SCHEMAS[name], files_per_batch
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet file or directory tree, oldest file first, with no limit on file age.

    Each micro-batch reads at most `files_per_batch` files if set, otherwise about `BATCH_BYTES_PER_CORE` per core.
    """
    if Location(spark, path).is_file():
        # The file source accepts only directories and globs, so turn the path into a glob that matches this file.
        path = re.sub(r".\Z", r"[\g<0>]", path)
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE
    )
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)
