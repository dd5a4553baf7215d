"""Time-based retention for stored radio counters."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.catalog import job
from cellgauge.functions.times import to_utc, timestamp_literal, iso_time, utc_date
from cellgauge.operators.frames import union_all, with_columns_evaluated_once
from cellgauge.sinks.snapshots import MergingLog, SnapshotTable
from cellgauge.sources.tables import SCHEMAS
from cellgauge.streaming.queries import process_new_part_files
from cellgauge.workspace import new_workspace

RETENTION_DAYS = 7


class RetainedCounters:
    """Radio counters partitioned for retention by period end date, falling back to arrival date."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{SCHEMAS['radio_counters']}, ages_from timestamp"
        self.table = SnapshotTable(spark, f"{path}/counters", schema, "ages_from")
        self.received = MergingLog(
            spark,
            f"{path}/received",
            "feed string, end_day date, n_rows bigint",
            _sum_row_counts,
        )

    def add(self, counters: DataFrame, label: str) -> None:
        """Append a batch, unless the previous batch had the same label.

        The input is already roughly clustered by day, so it is not shuffled.
        """
        batch_df = with_columns_evaluated_once(
            counters, ages_from=F.coalesce(iso_time("end_time"), "arrived_at")
        )
        self.received.append(
            batch_df.withColumns(
                {"end_day": utc_date("ages_from"), "n_rows": F.lit(1)}
            ),
            label,
        )
        if self.table.last_label() != label:
            self.table.merge(batch_df, lambda df: df, label=label)

    def purge(self, as_of: datetime, days_to_keep: int = RETENTION_DAYS) -> DataFrame:
        """Remove expired rows and return all-time kept and purged row counts per feed and day.

        Fully expired day partitions are dropped without being read; only the cutoff day is rewritten.
        To reclaim storage, the table's owner must delete the folders returned by `list_obsolete_folders`.
        """
        cutoff = to_utc(as_of) - timedelta(days=days_to_keep)
        is_retained = F.col("ages_from") >= timestamp_literal(cutoff)
        expired_days = [day for day in self.table.days() if day < cutoff.date()]
        days_to_rewrite = (
            []
            if self.table.read([cutoff.date()]).where(~is_retained).isEmpty()
            else [cutoff.date()]
        )
        if expired_days or days_to_rewrite:
            self.table.replace(
                self.table.read(days_to_rewrite).where(is_retained),
                expired_days + days_to_rewrite,
                self.table.last_label(),
            )
        retained = self.table.read().select(
            "feed", utc_date("ages_from").alias("end_day"), "ages_from"
        )
        combined = union_all([self.received.read(), retained])
        return combined.groupBy("feed", "end_day").agg(
            F.count("ages_from").alias("kept_rows"),
            (F.sum("n_rows") - F.count("ages_from")).alias("purged_rows"),
            F.min("ages_from").alias("oldest_kept"),
        )

    def read(self) -> DataFrame:
        """Return the retained rows with their original schema."""
        return self.table.read().drop("ages_from")


def _sum_row_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("feed", "end_day").agg(F.sum("n_rows").alias("n_rows"))


@job
def counter_retention(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    as_of: datetime = datetime(2025, 3, 13, 6, tzinfo=UTC),
    days_to_keep: int = RETENTION_DAYS,
) -> DataFrame:
    """Apply the retention policy to a stored copy of the radio counters and report kept and purged counts.

    Each run first copies any new part files; the input is never modified. Returns one row per feed
    and day, with counts that add up to the input row count.
    """
    state_dir = state_dir or new_workspace(spark, "retained-counters")
    counters = RetainedCounters(spark, state_dir)
    process_new_part_files(
        spark,
        data_dir,
        "radio_counters",
        state_dir,
        lambda batch: counters.add(batch.rows, batch.label),
    )
    return counters.purge(as_of, days_to_keep)
