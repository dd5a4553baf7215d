"""Incremental hourly counter rollups per node that handle late-arriving rows and corrections."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.catalog import job
from cellgauge.functions.times import (
    SECONDS_PER_HOUR,
    hour_start,
    timestamp_literal,
    period_index,
)
from cellgauge.functions.values import counter_value
from cellgauge.operators.ranking import latest_per_key
from cellgauge.sinks.snapshots import SnapshotTable
from cellgauge.sources.counters import LOAD_ORDER, filter_valid_records
from cellgauge.sources.tables import read_table
from cellgauge.workspace import cached, new_workspace

_SERIES_KEYS = ["node_id", "meas_obj_ldn", "kpi_name"]


class HourlySummary:
    """A rollup of count, sum, minimum and maximum per node, counter and hour.

    A minimum cannot be retracted when its sample is corrected, so the current samples are stored
    alongside the summary and used to recompute every hour affected by new rows.
    """

    SAMPLE_SCHEMA = (
        "node_id string, meas_obj_ldn string, kpi_name string, "
        "begin_at timestamp, arrived_at timestamp, record_id bigint, value double"
    )
    SUMMARY_SCHEMA = (
        "node_id string, kpi_name string, hour_start timestamp, "
        "samples bigint, value_sum double, value_min double, value_max double"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.samples = SnapshotTable(
            spark, f"{path}/samples", self.SAMPLE_SCHEMA, "begin_at"
        )
        self.summary = SnapshotTable(
            spark, f"{path}/summary", self.SUMMARY_SCHEMA, "hour_start"
        )

    def refresh(self, counters: DataFrame) -> None:
        """Update the summary with newly loaded counters. Idempotent, even after an interrupted refresh."""
        records = filter_valid_records(
            counters.dropna(subset=_SERIES_KEYS), counter_value("kpi_value")
        )
        with cached(records.select(*self.samples.schema.names)) as new_samples:
            days, hours = new_samples.agg(
                F.collect_set(self.samples.day),
                F.collect_set(period_index("begin_at", SECONDS_PER_HOUR)),
            ).first()
            self.samples.merge(new_samples, _get_current_samples, days)
        if days:
            is_affected = period_index("hour_start", SECONDS_PER_HOUR).isin(hours)
            samples = (
                self.samples.read(days)
                .withColumn("hour_start", hour_start("begin_at"))
                .where(is_affected)
            )
            self.summary.replace(
                self.summary.read(days)
                .where(~is_affected)
                .unionByName(_aggregate_hourly(samples)),
                days,
            )

    def read(self) -> DataFrame:
        """Return the summary as of the last completed refresh."""
        return self.summary.read()


def _get_current_samples(records: DataFrame) -> DataFrame:
    return latest_per_key(
        records, ["begin_at", *_SERIES_KEYS], LOAD_ORDER, [*LOAD_ORDER, "value"]
    )


def _aggregate_hourly(samples: DataFrame) -> DataFrame:
    return samples.groupBy("node_id", "kpi_name", "hour_start").agg(
        F.count("*").alias("samples"),
        F.sum("value").alias("value_sum"),
        F.min("value").alias("value_min"),
        F.max("value").alias("value_max"),
    )


@job
def counter_rollup_refresh(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    built_at: datetime = datetime(2025, 3, 11, tzinfo=UTC),
) -> DataFrame:
    """Build hourly counter summaries from rows that arrived before a cutoff, then refresh them with the rest.

    The initial build is skipped if the summary exists, so scheduled runs should pass the previous run's
    time as `built_at`. Returns one row per node, counter and hour, matching a full rebuild.
    """
    counters = read_table(spark, data_dir, "radio_counters")
    is_before_cutoff = F.col("arrived_at") < timestamp_literal(built_at)
    rollup = HourlySummary(spark, state_dir or new_workspace(spark, "hourly-summary"))
    if not rollup.summary.exists():
        rollup.refresh(counters.where(is_before_cutoff))
    rollup.refresh(counters.where(~is_before_cutoff))
    return rollup.read()
