"""Detect memory leaks on boards and forecast time to exhaustion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.catalog import job
from cellgauge.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    add_seconds,
    utc_date,
)
from cellgauge.functions.values import all_non_empty, number
from cellgauge.operators.windows import MergeableAggregate, with_group_aggregates
from cellgauge.sources.counters import BOARD, MEMORY_USED, get_latest_samples
from cellgauge.sources.tables import read_table
from cellgauge.workspace import truncate_lineage


def compute_memory_trends(
    hardware_counters: DataFrame,
    window_hours: int = 72,
    min_samples: int = 12,
    daily_leak_threshold: float = 2.0,
) -> DataFrame:
    """Fit a least-squares line to each board's memory usage percentage over its last `window_hours`."""
    records = hardware_counters.where(
        (F.col("kpi_name") == MEMORY_USED) & all_non_empty(*BOARD)
    )
    samples = get_latest_samples(
        records,
        BOARD,
        number("kpi_value"),
        (F.col("value") > 0) & (F.col("value") <= 100),
    )
    # Measure time in days relative to the latest sample, so the intercept is the current usage.
    days = (F.unix_micros("begin_at") - F.unix_micros("last_at")) / (
        SECONDS_PER_DAY * 1e6
    )
    intercept = F.regr_intercept("value", days)
    slope = F.regr_slope("value", days)
    return (
        with_group_aggregates(
            truncate_lineage(samples),
            BOARD,
            utc_date("begin_at"),
            last_at=MergeableAggregate(F.max, F.col("begin_at")),
        )
        .where(
            add_seconds("begin_at", window_hours * SECONDS_PER_HOUR) >= F.col("last_at")
        )
        .groupBy(*BOARD, "last_at")
        .agg(
            F.count("*").alias("samples"),
            intercept.alias("fitted_pct"),
            (intercept + slope).alias("next_day_pct"),
            (slope > daily_leak_threshold).alias("is_leaking"),
            F.when(
                slope > daily_leak_threshold,
                F.greatest((100 - intercept) / slope, F.lit(0.0)),
            ).alias("days_left"),
        )
        .where(F.col("samples") >= min_samples)
    )


@job
def memory_exhaustion_forecast(
    spark: SparkSession, data_dir: str, window_hours: int = 72
) -> DataFrame:
    """Fit a memory usage trend per board and predict when leaking boards will run out of memory.

    This lets operators schedule an overnight restart before a board crashes. Returns one row per board
    with enough recent samples. A board is leaking if usage grows by over two percentage points a day.
    """
    return compute_memory_trends(
        read_table(spark, data_dir, "hardware_counters"), window_hours
    )
