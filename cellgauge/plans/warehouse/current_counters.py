"""The current value of every radio counter, maintained by incremental upserts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.catalog import job
from cellgauge.functions.times import iso_time, utc_date
from cellgauge.functions.values import counter_value
from cellgauge.sinks.batches import BatchLog, store
from cellgauge.sinks.snapshots import SnapshotTable
from cellgauge.sources.counters import LOAD_ORDER, filter_timestamped_records
from cellgauge.sources.tables import SCHEMAS
from cellgauge.streaming.queries import process_new_part_files
from cellgauge.workspace import cached, new_workspace, run_concurrently

_MERGE_KEYS = ["begin_at", "meas_obj_ldn", "kpi_name"]


class CurrentCounters:
    """A table of the most recently loaded record per object, counter and period, even if its value is invalid.

    Merges use only max and min aggregates per key, so they are idempotent and order-independent.
    Each merge rewrites only the affected day partitions and commits them atomically. Rows with an
    incomplete key are quarantined.
    """

    SCHEMA = (
        "meas_obj_ldn string, kpi_name string, begin_at timestamp, arrived_at timestamp, "
        "record_id bigint, node_id string, kpi_value double, first_arrived timestamp"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = SnapshotTable(spark, f"{path}/counters", self.SCHEMA, "begin_at")
        self.quarantine = BatchLog(
            spark, f"{path}/quarantine", SCHEMAS["radio_counters"]
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert one batch of radio counters."""
        with cached(self._candidates(batch_df)) as candidates:
            run_concurrently(
                self.spark,
                lambda: self._set_aside(batch_df),
                lambda: self.table.merge(candidates, _merge_latest_records),
            )

    def apply_day_by_day(self, backlog: DataFrame) -> None:
        """Upsert a backlog in one batch per arrival day, partitioning it once to avoid a full scan per day."""

        def merge_daily_batches() -> None:
            candidates = self._candidates(backlog).withColumn(
                "load_day", utc_date("arrived_at")
            )
            staged = store(candidates, new_workspace(self.spark, "loads"), "load_day")
            affected_partitions = staged.groupBy("load_day").agg(
                F.collect_set(self.table.day)
            )
            for load_day, days in sorted(affected_partitions.collect()):
                self.table.merge(
                    staged.where(F.col("load_day") == load_day),
                    _merge_latest_records,
                    days,
                )

        run_concurrently(
            self.spark, lambda: self._set_aside(backlog), merge_daily_batches
        )

    def read(self) -> DataFrame:
        """Return the current records, with each key's earliest arrival time in `first_arrived`."""
        return self.table.read().drop("arrived_at")

    def _candidates(self, batch_df: DataFrame) -> DataFrame:
        return (
            filter_timestamped_records(
                batch_df.where(_has_object_and_counter_name()),
                counter_value("kpi_value"),
            )
            .withColumns(
                {"kpi_value": F.col("value"), "first_arrived": F.col("arrived_at")}
            )
            .select(*self.table.schema.names)
        )

    def _set_aside(self, batch_df: DataFrame) -> None:
        self.quarantine.append_missing(
            batch_df.where(
                ~_has_object_and_counter_name() | iso_time("begin_time").isNull()
            ),
            ["record_id"],
        )


def _has_object_and_counter_name() -> Column:
    return (
        F.coalesce(F.col("meas_obj_ldn") != "", F.lit(False))
        & F.col("kpi_name").isNotNull()
    )


def _merge_latest_records(candidates: DataFrame) -> DataFrame:
    latest = F.max(F.struct(*LOAD_ORDER, "node_id", "kpi_value"))
    merged = candidates.groupBy(*_MERGE_KEYS).agg(
        latest.alias("latest"), F.min("first_arrived").alias("first_arrived")
    )
    return merged.select(*_MERGE_KEYS, "latest.*", "first_arrived")


@job
def counter_upsert(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Upsert the radio counters into a table of current values in daily batches.

    Consumers of the table do not need to handle replays, corrections or late-arriving rows. Subsequent
    runs read only new part files. Returns the table, with one row per object, counter and period.
    """
    state_dir = state_dir or new_workspace(spark, "current-counters")
    counters = CurrentCounters(spark, state_dir)
    process_new_part_files(
        spark,
        data_dir,
        "radio_counters",
        state_dir,
        lambda batch: counters.apply_day_by_day(batch.rows),
    )
    return counters.read()
