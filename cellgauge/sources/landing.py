"""Landing tables and folders. Both provide deliveries with `file_id`, `file_name`, `arrived_at` and `body`."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.feeds import Feed
from cellgauge.operators.frames import spread
from cellgauge.sinks.batches import BatchLog
from cellgauge.sinks.snapshots import SnapshotTable
from cellgauge.sources.plain_files import STAMP, STAMP_SCHEMA, PlainFolder
from cellgauge.sources.tables import (
    SCHEMAS,
    read_parquet,
    read_table,
    stream_parquet,
    table_path,
)
from cellgauge.workspace import truncate_lineage

# Non-error values of a delivery's `verdict`; any other value is a rejection reason.
ACCEPTED = "accepted"
IGNORED = "ignored"
# How often a long-running stream polls for raw files.
POLL_INTERVAL_SECONDS = 10


def is_rejected() -> Column:
    """Return whether a delivery's `verdict` is a rejection reason."""
    return ~F.col("verdict").isin(ACCEPTED, IGNORED)


def read_deliveries(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's deliveries from `data_dir`, distributed across all cores for parsing."""
    return spread(read_table(spark, data_dir, feed.table), "file_id")


@dataclass(frozen=True)
class LandingTable:
    """An append-only Parquet table with one row per delivered file, populated by a collector.

    Suited to large networks: a few large part files replace millions of small ones, and a file name
    can be redelivered. If `feed` is set, only that feed's rows are read.
    """

    path: str
    schema: str
    feed: str | None = None

    @classmethod
    def named(cls, data_dir: str, name: str, feed: str | None = None) -> "LandingTable":
        """Return the landing table `name` in `data_dir`."""
        return cls(table_path(data_dir, name), SCHEMAS[name], feed)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all deliveries."""
        return self._deliveries(read_parquet(spark, self.path, self.schema))

    def stream(
        self, spark: SparkSession, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the deliveries as a stream; `files_per_batch` counts the table's part files."""
        return self._deliveries(
            stream_parquet(spark, self.path, self.schema, files_per_batch)
        )

    def collect(self, spark: SparkSession, files_per_batch: int | None = None) -> int:
        """No-op: the table is populated by an external collector."""
        return 0

    def archive(self, processed_df: DataFrame) -> None:
        """No-op: rows are recorded in the processed listing and never moved."""

    def has_files_to_archive(self, unprocessed_df: DataFrame) -> bool:
        """Return False, since a landing table has no files to move."""
        return False

    def still_there(self, deliveries_df: DataFrame) -> DataFrame:
        """Return the deliveries unchanged, since rows are never removed."""
        return deliveries_df

    def _deliveries(self, df: DataFrame) -> DataFrame:
        return df.where(F.col("feed") == self.feed).drop("feed") if self.feed else df


@dataclass(frozen=True)
class LandingFolder:
    """A drop folder for raw files. Files ending in `suffix` are ingested byte for byte into `table`.

    A file is a new delivery unless it has been present, with the same timestamp and size, since the
    last ingestion. If `archive_dir` is set, processed files are moved there, and the few that remain
    are also compared by checksum. Only one process may use a folder at a time.
    """

    path: str
    table: LandingTable
    suffix: str = ""
    archive_dir: str | None = None

    def stream(
        self, spark: SparkSession, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the ingested deliveries. With the same `files_per_batch` as `collect`, each part file is one batch."""
        return self.table.stream(spark, 1 if files_per_batch else None)

    def collect(self, spark: SparkSession, files_per_batch: int | None = None) -> int:
        """Append new deliveries to the table, at most `files_per_batch` per part file, and return their count."""
        folder = PlainFolder(spark, self.path)
        ingestion_log = _IngestionLog(spark, self)
        listing_df = truncate_lineage(folder.listing(spark, self.suffix))
        tracked_df = ingestion_log.present.read()
        candidates_df = (
            listing_df
            if self.archive_dir
            else listing_df.join(tracked_df, STAMP, "left_anti")
        )
        if candidates_df.isEmpty():
            return 0
        files_df = folder.with_bodies(candidates_df).withColumn(
            "content_md5", F.md5("body")
        )
        new_df = truncate_lineage(
            files_df.join(tracked_df, [*STAMP, "content_md5"], "left_anti")
            if self.archive_dir
            else files_df
        )
        if count := new_df.count():
            ingestion_log.add(
                new_df, tracked_df.join(listing_df, STAMP, "left_semi"), files_per_batch
            )
        return count

    def archive(self, processed_df: DataFrame) -> None:
        """Move the files listed in `processed_df` to `archive_dir`, renaming each to its `stored_name`."""
        if not self.archive_dir:
            return
        spark = processed_df.sparkSession
        tracking_table = _IngestionLog(spark, self).present
        to_archive_df = truncate_lineage(
            tracking_table.read()
            .join(processed_df.select("file_id", "stored_name"), "file_id")
            .distinct()
        )
        if not to_archive_df.isEmpty():
            PlainFolder(spark, self.path).move(
                to_archive_df, PlainFolder(spark, self.archive_dir)
            )
            tracking_table.replace(
                tracking_table.read().join(to_archive_df, "file_id", "left_anti")
            )

    def has_files_to_archive(self, unprocessed_df: DataFrame) -> bool:
        """Return whether archiving is enabled and the folder holds ingested files that are not in `unprocessed_df`."""
        tracked_df = _IngestionLog(unprocessed_df.sparkSession, self).present.read()
        return (
            bool(self.archive_dir)
            and not tracked_df.join(unprocessed_df, "file_id", "left_anti").isEmpty()
        )

    def still_there(self, deliveries_df: DataFrame) -> DataFrame:
        """Keep the deliveries whose files have not been moved or overwritten."""
        return deliveries_df.join(
            _IngestionLog(deliveries_df.sparkSession, self).present.read(),
            "file_id",
            "left_semi",
        )


Landing = LandingTable | LandingFolder


class _IngestionLog:
    """Tracks the batches ingested from a landing folder and which of their files are still `present` in it."""

    def __init__(self, spark: SparkSession, folder: LandingFolder):
        table, self.feed = folder.table, folder.table.feed
        self.name = hashlib.sha256(
            PlainFolder(spark, folder.path).uri.encode()
        ).hexdigest()[:16]
        self.batches = BatchLog(
            spark, table.path, table.schema.replace("body string", "body binary")
        )
        schema = f"file_id bigint, {STAMP_SCHEMA}, content_md5 string"
        self.present = SnapshotTable(
            spark, f"{table.path}/_present/{self.name}", schema
        )
        self.batches.root.create()
        # `present` is committed last, so an existing batch with the next label means an ingestion was interrupted.
        if self._next_label() in self.batches:
            self._note_batch(self.present.read())

    def add(
        self, files_df: DataFrame, tracked_df: DataFrame, files_per_part: int | None
    ) -> None:
        label = self._next_label()
        columns = {
            "file_id": F.xxhash64(F.lit(label), "file_name"),
            "feed": F.lit(self.feed),
            "is_raw": F.lit(True),
        }
        self.batches.append(files_df.withColumns(columns), label, files_per_part)
        self._note_batch(tracked_df)

    def _next_label(self) -> str:
        return f"{self.present.version():010d}-{self.name}"

    def _note_batch(self, tracked_df: DataFrame) -> None:
        metadata_cols = {"size_bytes": F.length("body"), "content_md5": F.md5("body")}
        new_df = (
            self.batches.read_batch(self._next_label())
            .withColumns(metadata_cols)
            .select(*self.present.schema.names)
        )
        self.present.replace(
            tracked_df.join(new_df, "file_name", "left_anti").unionByName(new_df)
        )
