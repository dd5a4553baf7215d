"""Detection of congested, sleeping and degraded cells."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellgauge.catalog import job
from cellgauge.functions.times import SECONDS_PER_HOUR, add_seconds, utc_date
from cellgauge.functions.values import or_zero, present
from cellgauge.operators.ranking import top_n_per_group
from cellgauge.operators.runs import assign_run_numbers
from cellgauge.sources.cells import (
    CONGESTION_THRESHOLD,
    is_congested,
    get_latest_readings,
)
from cellgauge.sources.tables import read_table


def find_congestion_episodes(
    cells: DataFrame, threshold: float = CONGESTION_THRESHOLD, min_hours: int = 2
) -> DataFrame:
    """Find runs of at least `min_hours` consecutive congested hours for each cell."""
    congested = get_latest_readings(cells, "congested_rate", "rrc_users").where(
        is_congested(threshold)
    )
    return (
        assign_run_numbers(
            congested, ["cell_name"], "hour_start", max_gap_seconds=SECONDS_PER_HOUR
        )
        .groupBy("cell_name", "run_no")
        .agg(
            F.min("hour_start").alias("start_hour"),
            add_seconds(F.max("hour_start"), SECONDS_PER_HOUR).alias("end_hour"),
            F.count("*").alias("duration_hours"),
            F.max("congested_rate").alias("peak_rate"),
            F.min_by(
                "hour_start", F.struct(-F.col("congested_rate"), "hour_start")
            ).alias("peak_hour"),
            F.sum(or_zero("rrc_users")).alias("user_hours"),
        )
        .where(F.col("duration_hours") >= min_hours)
        .drop("run_no")
    )


def find_sleeping_cells(cells: DataFrame, active_within_hours: int = 24) -> DataFrame:
    """Find the hours in which a recently active cell reports zero users and zero traffic.

    `active_siblings` distinguishes a single-cell fault from a station-wide outage.
    """
    users = F.col("rrc_users")
    traffic = present("total_gb")
    is_idle = (users == 0) & (traffic == 0)
    is_active = (users > 0) & (traffic > 0)
    readings = get_latest_readings(cells, "enodeb_name", "rrc_users", "total_gb")
    preceding_window = (
        Window.partitionBy("cell_name")
        .orderBy("hour_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sleeping_hours = (
        readings.withColumns(
            {
                "last_active": F.last(
                    F.when(is_active, F.col("hour_start")), ignorenulls=True
                ).over(preceding_window),
                "last_users": F.last(F.when(is_active, users), ignorenulls=True).over(
                    preceding_window
                ),
            }
        )
        .where(
            is_idle
            & (
                F.col("hour_start")
                <= add_seconds("last_active", active_within_hours * SECONDS_PER_HOUR)
            )
        )
        .select("cell_name", "hour_start", "enodeb_name", "last_active", "last_users")
    )
    active_counts = (
        readings.where(is_active)
        .groupBy("enodeb_name", "hour_start")
        .agg(F.count("*").alias("active_siblings"))
    )
    return sleeping_hours.join(
        active_counts, ["enodeb_name", "hour_start"], "left"
    ).select(
        *sleeping_hours.columns,
        F.coalesce("active_siblings", F.lit(0)).alias("active_siblings")
    )


def rank_degraded_cells(
    cells: DataFrame, count: int = 20, baseline_days: int = 7, min_attempts: int = 100
) -> DataFrame:
    """Return each day's top `count` cells by increase in bearer setup failure rate over the trailing baseline."""
    failures = F.col("init_erab_fail")
    successes = F.col("init_erab_succ")
    baseline_window = (
        Window.partitionBy("cell_name")
        .orderBy(F.unix_date("report_day"))
        .rangeBetween(-baseline_days, -1)
    )
    ratio_increase = F.col("fail_ratio") - F.col("base_ratio")
    degraded = (
        get_latest_readings(cells, "init_erab_fail", "init_erab_succ")
        .where((failures >= 0) & (successes >= 0))
        .groupBy("cell_name", utc_date("hour_start").alias("report_day"))
        .agg(
            F.sum(failures).alias("failures"),
            (F.sum(failures) + F.sum(successes)).alias("attempts"),
        )
        .withColumns(
            {
                "fail_ratio": F.try_divide("failures", "attempts"),
                "base_attempts": F.sum("attempts").over(baseline_window),
                "base_ratio": F.try_divide(
                    F.sum("failures").over(baseline_window),
                    F.sum("attempts").over(baseline_window),
                ),
            }
        )
        .where(
            (F.col("attempts") >= min_attempts)
            & (F.col("base_attempts") >= min_attempts)
            & (ratio_increase > 0)
        )
    )
    return top_n_per_group(
        degraded, ["report_day"], [ratio_increase.desc(), "cell_name"], count
    ).select(
        "report_day",
        "rank_no",
        "cell_name",
        "attempts",
        "fail_ratio",
        "base_attempts",
        "base_ratio",
    )


@job
def congestion_episodes(
    spark: SparkSession,
    data_dir: str,
    threshold: float = CONGESTION_THRESHOLD,
    min_hours: int = 2,
) -> DataFrame:
    """Find episodes in which a cell is congested for consecutive hours.

    Returns one row per episode, with its peak and `user_hours` for ranking by impact. A missing hourly
    reading ends an episode, but episodes can span midnight.
    """
    return find_congestion_episodes(
        read_table(spark, data_dir, "cell_kpis"), threshold, min_hours
    )


@job
def sleeping_cells(
    spark: SparkSession, data_dir: str, active_within_hours: int = 24
) -> DataFrame:
    """Detect cells that still report but have stopped carrying traffic.

    Sleeping cells raise no alarms of their own. Returns one row per cell and idle hour.
    """
    return find_sleeping_cells(
        read_table(spark, data_dir, "cell_kpis"), active_within_hours
    )


@job
def degraded_cells(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Rank cells each day by the increase in bearer setup failure rate over their previous week.

    A per-cell baseline keeps chronically poor cells from masking new faults. Returns one row per day and
    rank, limited to cells with at least 100 attempts both on that day and in the baseline window.
    """
    return rank_degraded_cells(read_table(spark, data_dir, "cell_kpis"), count)
