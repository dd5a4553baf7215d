"""Rebuild counter records from XML backups after an index is lost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.catalog import job
from cellgauge.feeds import HARDWARE, NETWORK
from cellgauge.functions.filenames import XML_BACKUP
from cellgauge.functions.times import iso_time, utc_date
from cellgauge.functions.values import counter_value
from cellgauge.ledger.reports import warn_about_files
from cellgauge.operators.frames import broadcast_if_small, union_all
from cellgauge.operators.windows import MergeableAggregate, with_group_aggregates
from cellgauge.sinks.snapshots import SnapshotTable
from cellgauge.sources.landing import is_rejected
from cellgauge.sources.measurements import flatten_documents, judge_documents
from cellgauge.sources.tables import read_table
from cellgauge.workspace import truncate_lineage, new_workspace, run_concurrently

_FEEDS = (NETWORK, HARDWARE)


def deduplicate_backups(backups_df: DataFrame) -> DataFrame:
    """Return uncompressed XML backups as deliveries, deduplicated by folder, original name and content.

    Duplicates are detected by digest. File bodies are shuffled only if there are too many duplicate IDs to broadcast.
    """
    files_df = (
        backups_df.where(F.col("folder").isin([feed.folder for feed in _FEEDS]))
        .withColumns(
            {"file_id": F.col("backup_id"), "file_name": XML_BACKUP.original()}
        )
        .where(F.col("file_name").endswith(NETWORK.suffix))
    )
    digests_df = truncate_lineage(
        files_df.select(
            "folder", "file_name", "file_id", F.sha2("body", 256).alias("digest")
        )
    )
    min_file_id = MergeableAggregate(F.min, F.col("file_id"))
    with_min_id_df = with_group_aggregates(
        digests_df, ["folder", "file_name", "digest"], "file_id", first=min_file_id
    )
    duplicate_ids_df = truncate_lineage(
        with_min_id_df.where(F.col("file_id") != F.col("first")).select("file_id")
    )
    return files_df.join(broadcast_if_small(duplicate_ids_df), "file_id", "left_anti")


def replay_backups(backups_df: DataFrame, output_dir: str) -> DataFrame:
    """Parse the backups, overwrite the `records` and `unreadable` tables in `output_dir`, and return the records."""
    files_df = deduplicate_backups(backups_df)
    validated_df = truncate_lineage(
        union_all(
            judge_documents(files_df.where(F.col("folder") == f.folder), f)
            for f in _FEEDS
        )
    )
    unreadable_df = validated_df.where(is_rejected()).select(
        "folder", "file_id", "file_name", "verdict"
    )
    records_df = union_all(
        flatten_documents(
            validated_df.where(F.col("folder") == feed.folder),
            feed,
            "folder",
            "file_id",
        )
        for feed in _FEEDS
    ).withColumns(
        {
            "kpi_value": counter_value("kpi_value"),
            "event_day": utc_date(iso_time("begin_time")),
        }
    )

    rebuilt_df, _ = run_concurrently(
        backups_df.sparkSession,
        lambda: _overwrite_table(records_df, f"{output_dir}/records"),
        lambda: warn_about_files(
            _overwrite_table(unreadable_df, f"{output_dir}/unreadable"),
            "backups cannot be read",
        ),
    )
    return rebuilt_df


def _overwrite_table(df: DataFrame, path: str) -> DataFrame:
    table = SnapshotTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


@job
def replay_from_backups(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Rebuild counter records from the XML backups and aggregate them by day and counter.

    Use this to recover from a lost index. Duplicate backups are read once, and truncated backups are
    reported as unreadable. The returned totals can be used to validate the rebuilt table.
    """
    records_df = replay_backups(
        read_table(spark, data_dir, "backup_files"),
        state_dir or new_workspace(spark, "replay"),
    )
    return records_df.groupBy("folder", "event_day", "kpi_name").agg(
        F.count_distinct("file_id").alias("file_count"),
        F.count("*").alias("record_count"),
        F.sum("kpi_value").alias("value_sum"),
    )
