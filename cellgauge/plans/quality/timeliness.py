"""Data timeliness checks: reporting gaps and arrival lag."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.catalog import job
from cellgauge.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_MINUTE,
    timestamp_literal,
    iso_time,
    seconds_between,
    utc_date,
)
from cellgauge.operators.frames import with_columns_evaluated_once
from cellgauge.operators.windows import MergeableAggregate, with_preceding_aggregates
from cellgauge.sources.counters import read_all_counters
from cellgauge.workspace import truncate_lineage

# Period start times earlier than this are caused by clock resets.
MIN_VALID_TIME = datetime(2025, 1, 1, tzinfo=UTC)


def find_coverage_gaps(
    counters: DataFrame, not_before: datetime = MIN_VALID_TIME
) -> DataFrame:
    """Return the intervals with no records between each sender's first and last reporting period."""
    sender_keys = ["family", "sender"]
    # Thousands of records share a period, so deduplicate before parsing the timestamps.
    raw_periods = (
        counters.where(F.col("sender").isNotNull())
        .select(*sender_keys, "begin_time", "end_time")
        .distinct()
    )
    periods = with_columns_evaluated_once(
        raw_periods, begin_at=iso_time("begin_time"), end_at=iso_time("end_time")
    ).where(
        (F.col("begin_at") >= timestamp_literal(not_before))
        & (F.col("end_at") > F.col("begin_at"))
    )
    return (
        with_preceding_aggregates(
            periods,
            sender_keys,
            utc_date("begin_at"),
            ["begin_at"],
            gap_start=MergeableAggregate(F.max, F.col("end_at")),
        )
        .where(F.col("gap_start") < F.col("begin_at"))
        .select(*sender_keys, "gap_start", F.col("begin_at").alias("gap_end"))
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
    )


def compute_arrival_lags(
    counters: DataFrame, late_after_seconds: int = 15 * SECONDS_PER_MINUTE
) -> DataFrame:
    """Compute exact percentiles of arrival lag (seconds from period end to load) per feed and day.

    Percentiles come from a cumulative histogram of lags, so no single task holds a full day of reports.
    """
    group_keys = ["feed", "arrival_day"]
    raw_reports = counters.select(
        "feed", "source_file", "arrived_at", "end_time"
    ).distinct()
    histogram = truncate_lineage(
        with_columns_evaluated_once(raw_reports, end_at=iso_time("end_time"))
        .where(F.col("end_at").isNotNull())
        .drop("end_time")
        .distinct()
        .withColumns(
            {
                "arrival_day": utc_date("arrived_at"),
                "lag": seconds_between("end_at", "arrived_at"),
            }
        )
        .groupBy(*group_keys, "lag")
        .agg(F.count("*").alias("n"))
    )
    lag, report_count = F.col("lag"), F.col("n")
    totals = histogram.groupBy(*group_keys).agg(F.sum(report_count).alias("reports"))
    cumulative_count = F.coalesce("below", F.lit(0)) + report_count
    return (
        with_preceding_aggregates(
            histogram,
            group_keys,
            F.floor(lag / SECONDS_PER_DAY),
            ["lag"],
            below=MergeableAggregate(F.sum, report_count),
        )
        .join(totals, group_keys)
        .groupBy(*group_keys, "reports")
        .agg(
            F.sum(F.when(lag > late_after_seconds, report_count).otherwise(0)).alias(
                "late_reports"
            ),
            *(
                F.min(
                    F.when(cumulative_count * 100 >= F.col("reports") * p, lag)
                ).alias(f"lag_p{p}")
                for p in (50, 95, 99)
            ),
            F.max(lag).alias("lag_max"),
        )
    )


@job
def reporting_gaps(
    spark: SparkSession, data_dir: str, not_before: datetime = MIN_VALID_TIME
) -> DataFrame:
    """Find the periods for which a node or managed element delivered no counters.

    Identifies the files to backfill. Returns one row per sender and gap between two covered intervals.
    """
    return find_coverage_gaps(read_all_counters(spark, data_dir), not_before)


@job
def feed_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between the end of a report's period and its load time.

    Indicates dashboard freshness. Returns one row per feed and arrival day, with lags in seconds
    and the number of reports whose lag exceeds 15 minutes.
    """
    return compute_arrival_lags(read_all_counters(spark, data_dir))
