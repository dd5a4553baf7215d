"""Load landed files into the three row tables used by reports and models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.catalog import job
from cellgauge.feeds import CSV, FEEDS, GZIP, HARDWARE, NETWORK, Feed
from cellgauge.functions.times import SECONDS_PER_MINUTE, period_index, utc_date
from cellgauge.ledger.reports import QUARANTINE_SCHEMA, tally_verdicts
from cellgauge.operators.frames import spread, union_all
from cellgauge.operators.windows import MergeableAggregate, with_preceding_aggregates
from cellgauge.sinks.batches import BatchLog
from cellgauge.sinks.folders import Location
from cellgauge.sources.counters import read_all_counters
from cellgauge.sources.exports import read_exports
from cellgauge.sources.landing import (
    ACCEPTED,
    POLL_INTERVAL_SECONDS,
    Landing,
    is_rejected,
)
from cellgauge.sources.measurements import flatten_documents
from cellgauge.sources.tables import SCHEMAS, read_table, table_path
from cellgauge.streaming.intakes import RAW_INTAKES
from cellgauge.streaming.queries import Batch, run_streams, start_foreach_batch
from cellgauge.workspace import cached, new_workspace

TARGET_TABLES = {
    NETWORK: "radio_counters",
    GZIP: "radio_counters",
    HARDWARE: "hardware_counters",
    CSV: "cell_kpis",
}


class FeedLoader:
    """A running stream that appends rows from a feed's accepted files exactly once to its table in `output_dir`.

    Raw counter values are preserved so that reports can distinguish missing values from 0. A redelivered
    file produces new rows, which reports treat as corrections. Rejected files are quarantined.
    """

    def __init__(
        self,
        spark: SparkSession,
        feed: Feed,
        landing: Landing,
        output_dir: str,
        checkpoint_dir: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ):
        self.spark = spark
        self.feed = feed
        self.landing = landing
        self.keeps_running = interval is not None
        self.table = BatchLog(
            spark,
            table_path(output_dir, TARGET_TABLES[feed]),
            SCHEMAS[TARGET_TABLES[feed]],
        )
        self.quarantine = BatchLog(
            spark, f"{output_dir}/quarantine/{feed.folder}", QUARANTINE_SCHEMA
        )
        self.row_counts = Location(spark, f"{checkpoint_dir}/row_counts")
        self.table.root.create()
        landing.collect(spark, files_per_batch)
        self.query = start_foreach_batch(
            landing.stream(spark, files_per_batch), self._load, checkpoint_dir, interval
        )

    def wait(self) -> None:
        """Block until the query terminates, polling for new files if it is long-running."""
        while not self.query.awaitTermination(POLL_INTERVAL_SECONDS):
            if self.keeps_running:
                self.landing.collect(self.spark)

    def _load(self, batch: Batch) -> None:
        feed = self.feed
        validated = (
            RAW_INTAKES[feed]
            .judge(spread(batch.rows, "file_id"))
            .withColumn("folder", F.lit(feed.folder))
        )
        with cached(validated) as files:
            counts = tally_verdicts(files, f"{feed.folder} batch {batch.number}")
            row_offset = self._count_rows(batch.number, counts.records)
            if counts.rejected:
                self.quarantine.append(files.where(is_rejected()), batch.label)
            if counts.records:
                accepted = files.where(F.col("verdict") == ACCEPTED)
                self.table.append(
                    _extract_numbered_rows(accepted, feed, row_offset), batch.label
                )

    def _count_rows(self, batch_id: int, row_count: int) -> int:
        """Persist the cumulative row count including this batch, and return the previous total."""
        previous_total = (
            int((self.row_counts / f"{batch_id - 1}/total").read_text())
            if batch_id
            else 0
        )
        if not (self.row_counts / str(batch_id)).exists():
            with self.row_counts.publishing(str(batch_id)) as staging_dir:
                (staging_dir / "total").write_text(str(previous_total + row_count))
        return previous_total


def load_tables(
    spark: SparkSession,
    landings: Mapping[Feed, Landing],
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> None:
    """Run the feed loaders concurrently, each with its own checkpoint, until all terminate."""

    def start_loader(feed: Feed) -> FeedLoader:
        feed_checkpoint_dir = f"{checkpoint_dir}/load_{feed.folder}"
        return FeedLoader(
            spark,
            feed,
            landings[feed],
            output_dir,
            feed_checkpoint_dir,
            files_per_batch,
            interval,
        )

    run_streams(spark, start_loader, landings, keep_running=interval is not None)


def _extract_numbered_rows(files: DataFrame, feed: Feed, row_offset: int) -> DataFrame:
    """Extract rows from the files and assign IDs in arrival order. Only the file listing is sorted."""
    file_offsets = with_preceding_aggregates(
        files.select("folder", "file_id", "arrived_at", "record_count"),
        ["folder"],
        period_index("arrived_at", SECONDS_PER_MINUTE),
        ["arrived_at", "file_id"],
        ahead=MergeableAggregate(F.sum, F.col("record_count")),
    )
    files = files.join(file_offsets.select("file_id", "ahead"), "file_id")
    # Interleave IDs across feeds so that each feed can number its rows independently without collisions.
    row_id = (row_offset + F.coalesce("ahead", F.lit(0)) + F.col("record_no")) * len(
        FEEDS
    ) + FEEDS.index(feed)
    if feed is CSV:
        return read_exports(files, "arrived_at", "ahead").withColumn("row_id", row_id)
    return flatten_documents(files, feed, "arrived_at", "ahead").withColumns(
        {
            "record_id": row_id,
            "feed": F.lit(feed.name),
            "kpi_value": F.coalesce("raw_value", F.lit("")),
        }
    )


@job
def load_row_tables(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Load all four feeds into the tables `radio_counters`, `hardware_counters` and `cell_kpis`.

    Reports and models can then use `state_dir` as their data directory. Returns the stored row count
    per feed and arrival day.
    """
    state_dir = state_dir or new_workspace(spark, "row-tables")
    landings = {
        feed: intake.landing_in(data_dir) for feed, intake in RAW_INTAKES.items()
    }
    load_tables(spark, landings, state_dir, f"{state_dir}/checkpoints")
    cells = read_table(spark, state_dir, "cell_kpis").withColumn(
        "feed", F.lit(CSV.name)
    )
    loaded = union_all(
        table.select("feed", "arrived_at")
        for table in (read_all_counters(spark, state_dir), cells)
    )
    return loaded.groupBy("feed", utc_date("arrived_at").alias("arrival_day")).agg(
        F.count("*").alias("row_count")
    )
