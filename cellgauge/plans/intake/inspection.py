"""Inspect landed measurement files without publishing them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.catalog import job
from cellgauge.feeds import COUNTER_FEEDS, GZIP, HARDWARE, NETWORK, Feed
from cellgauge.functions.filenames import unpacked_name
from cellgauge.functions.times import SECONDS_PER_MINUTE, period_start, add_seconds
from cellgauge.ledger.reports import warn_about_files
from cellgauge.operators.frames import union_all
from cellgauge.sinks.batches import store
from cellgauge.sources.archives import unpack
from cellgauge.sources.documents import ANY_NAMESPACE, parse_documents
from cellgauge.sources.landing import ACCEPTED, IGNORED, is_rejected, read_deliveries
from cellgauge.sources.measurements import judge_documents, result_count, total_size
from cellgauge.workspace import truncate_lineage, new_workspace

RUN_INTERVAL_SECONDS = {
    NETWORK: SECONDS_PER_MINUTE,
    GZIP: 15 * SECONDS_PER_MINUTE,
    HARDWARE: SECONDS_PER_MINUTE,
}


def unpack_archives(deliveries: DataFrame, output_dir: str) -> DataFrame:
    """Write each archive's decompressed content and XML name, and return a manifest that includes corrupt archives."""
    content = F.col("content")
    documents = unpack(
        deliveries.where(F.col("file_name").endswith(GZIP.suffix))
    ).select(
        "file_id",
        "file_name",
        unpacked_name("file_name").alias("xml_name"),
        content.isNotNull().alias("unpacked"),
        F.length(content).cast("bigint").alias("xml_bytes"),
        F.md5(content).alias("xml_md5"),
        content,
    )
    manifest = store(documents, output_dir).drop("content")
    warn_about_files(manifest.where(~F.col("unpacked")), "archives are damaged")
    return manifest


def validate_documents(
    deliveries_by_feed: Mapping[Feed, DataFrame], quarantine_dir: str
) -> DataFrame:
    """Return each delivery's validation result. Quarantine rejected files with their full content and reason."""
    validation_results = truncate_lineage(
        union_all(
            judge_documents(files, feed, keep_body=True).select(
                F.lit(feed.name).alias("feed"),
                "file_id",
                "file_name",
                "verdict",
                "record_count",
                F.when(is_rejected(), F.col("body")).alias("body"),
            )
            for feed, files in deliveries_by_feed.items()
        )
    )
    store(validation_results.where(is_rejected()).drop("record_count"), quarantine_dir)
    return validation_results.drop("body")


def summarize_scheduled_runs(
    deliveries_by_feed: Mapping[Feed, DataFrame],
    run_interval_seconds: Mapping[Feed, int] = RUN_INTERVAL_SECONDS,
) -> DataFrame:
    """Count files and records per scheduled run. A run publishes if any file is accepted, and skips otherwise."""
    verdict = F.col("verdict")
    validation_results = union_all(
        judge_documents(files, feed).select(
            F.lit(feed.name).alias("feed"),
            add_seconds(
                period_start("arrived_at", run_interval_seconds[feed]),
                run_interval_seconds[feed],
            ).alias("run_at"),
            "verdict",
            "record_count",
        )
        for feed, files in deliveries_by_feed.items()
    )
    return (
        validation_results.groupBy("feed", "run_at")
        .agg(
            F.count_if(verdict == ACCEPTED).alias("files_accepted"),
            F.count_if(is_rejected()).alias("files_rejected"),
            F.count_if(verdict == IGNORED).alias("files_ignored"),
            F.coalesce(F.sum("record_count"), F.lit(0)).alias("record_count"),
        )
        .withColumn(
            "decision", F.when(F.col("files_accepted") > 0, "publish").otherwise("skip")
        )
    )


def describe_documents(deliveries: DataFrame, feed: Feed) -> DataFrame:
    """Summarize each document's structure. Accepts any namespace so that rejected files are also described."""
    document = F.col("document")
    blocks = F.col("document.blocks")
    matching_files = deliveries.where(F.col("file_name").endswith(feed.suffix))
    return parse_documents(matching_files, feed.packed, ANY_NAMESPACE).select(
        F.lit(feed.name).alias("feed"),
        "file_id",
        document["fault"].isNull().alias("well_formed"),
        F.nullif(
            F.regexp_extract(document["root_tag"], r"(?s)\A\{(.*)\}", 1), F.lit("")
        ).alias("root_namespace"),
        "document.header.begin_time",
        "document.local_dn",
        document["n_data"].cast("bigint").alias("n_data"),
        F.array_size(blocks).cast("bigint").alias("n_blocks"),
        total_size(blocks["types"]).alias("n_types"),
        total_size(blocks["objects"]).alias("n_objects"),
        result_count(blocks).alias("n_values"),
    )


@job
def gzip_unpack(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decompress landed archives into named XML documents and report corrupt archives.

    The feeds decompress on read; this job serves tools that need the extracted documents. Returns one
    row per archive, with the size and MD5 of its content.
    """
    return unpack_archives(
        read_deliveries(spark, data_dir, GZIP),
        output_dir or new_workspace(spark, "unpacked"),
    )


@job
def xml_file_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every landed measurement file and quarantine rejected files in full.

    Returns one row per delivery. `verdict` is the first that applies: `ignored` (wrong suffix), `gzip`
    (corrupt archive), `parse` (malformed XML), `header`, `job` or `granPeriod` (that element is missing),
    `ldn` (an object has no node identifier), or `accepted`.
    """
    deliveries_by_feed = {
        feed: read_deliveries(spark, data_dir, feed) for feed in COUNTER_FEEDS
    }
    return validate_documents(
        deliveries_by_feed, output_dir or new_workspace(spark, "quarantine")
    )


@job
def scheduled_run_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input files of each scheduled run and report whether it publishes or skips.

    Plain XML is ingested every minute and archives every 15 minutes. Returns one row per feed and
    non-empty run, which shows whether the schedule matches the arrival pattern.
    """
    return summarize_scheduled_runs(
        {feed: read_deliveries(spark, data_dir, feed) for feed in COUNTER_FEEDS}
    )


@job
def xml_document_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landed document's namespace, header, first managed element and counts per nesting level.

    Use this to profile files from a new vendor or software release. Returns one row per document.
    """
    return union_all(
        describe_documents(read_deliveries(spark, data_dir, feed), feed)
        for feed in (NETWORK, HARDWARE)
    )
