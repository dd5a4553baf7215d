"""Flatten measurement documents into staged JSON files for a separately run downstream publisher."""

import logging
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cellgauge.catalog import job
from cellgauge.feeds import COUNTER_FEEDS, RECORD_FIELDS, Feed
from cellgauge.functions.jsontext import build_object_schema
from cellgauge.functions.times import format_filename_timestamp
from cellgauge.operators.frames import union_all
from cellgauge.sinks.batches import BatchLog, store
from cellgauge.sources.landing import ACCEPTED, read_deliveries
from cellgauge.sources.measurements import judge_documents, record_array
from cellgauge.sources.staged import STAGED_SUFFIX, STAGED_TABLE
from cellgauge.sources.tables import SCHEMAS, table_path
from cellgauge.workspace import new_workspace

logger = logging.getLogger(__name__)

STAGED_FIELDS = RECORD_FIELDS | {"source_file": "sourceFile"}


def stage_documents(
    spark: SparkSession, deliveries: Mapping[Feed, DataFrame], output_dir: str
) -> dict[str, int]:
    """Append to the staging table in `output_dir` and return the number of newly accepted files per feed.

    Each accepted, non-empty document is staged once, as a JSON array of raw values in document order.
    Writing one array for the whole run would force all data through a single task.
    """
    staging_log = _open_staging_log(spark, output_dir)
    already_staged = staging_log.read()
    documents = union_all(
        _to_staged_files(
            files.join(
                already_staged.where(F.col("feed") == feed.name), "file_id", "left_anti"
            ),
            feed,
        )
        for feed, files in deliveries.items()
    )
    # The JSON is many times larger than the XML. Unlike a cache, a table is compressed and is read in even splits.
    accepted = store(documents, new_workspace(spark, "accepted-documents"))
    feed_stats = (
        accepted.groupBy("feed").agg(F.count("*"), F.sum("record_count")).collect()
    )
    if any(record_count for _, _, record_count in feed_stats):
        staging_log.append(accepted.where(F.col("record_count") > 0), uuid.uuid4().hex)
    file_counts = {feed.name: 0 for feed in deliveries} | {
        name: file_count for name, file_count, _ in feed_stats
    }
    logger.info("Accepted files per feed: %s", file_counts)
    return file_counts


def read_staged_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """Explode the staged files into records, numbered from 1 within each file."""
    records = F.from_json(
        "body", ArrayType(build_object_schema(list(STAGED_FIELDS.values())))
    )
    return (
        _open_staging_log(spark, output_dir)
        .read()
        .select("feed", "file_id", F.posexplode(records).alias("at", "record"))
        .select("feed", "file_id", (F.col("at") + 1).cast("bigint"), "record.*")
        .toDF("feed", "file_id", "record_no", *STAGED_FIELDS)
    )


def _to_staged_files(deliveries: DataFrame, feed: Feed) -> DataFrame:
    accepted = judge_documents(deliveries, feed).where(F.col("verdict") == ACCEPTED)
    return accepted.select(
        "file_id",
        F.lit(feed.name).alias("feed"),
        F.to_json(
            record_array(feed, STAGED_FIELDS), {"ignoreNullFields": "false"}
        ).alias("body"),
        F.format_string(
            f"combined_%s_%d{STAGED_SUFFIX}",
            format_filename_timestamp("arrived_at"),
            "file_id",
        ).alias("file_name"),
        "arrived_at",
        "record_count",
    )


def _open_staging_log(spark: SparkSession, output_dir: str) -> BatchLog:
    return BatchLog(spark, table_path(output_dir, STAGED_TABLE), SCHEMAS[STAGED_TABLE])


@job
def xml_to_json_staging(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Flatten the three XML feeds into staged JSON records, preserving raw values, order and source file.

    The staged-file publishers use `state_dir` as their input table directory. Returns one row per
    staged record.
    """
    state_dir = state_dir or new_workspace(spark, "staging")
    stage_documents(
        spark,
        {feed: read_deliveries(spark, data_dir, feed) for feed in COUNTER_FEEDS},
        state_dir,
    )
    return read_staged_records(spark, state_dir)
