"""Board load metrics derived from hardware counters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.catalog import job
from cellgauge.functions.times import hour_start, utc_date
from cellgauge.functions.values import all_non_empty, number
from cellgauge.operators.windows import MergeableAggregate, with_preceding_aggregates
from cellgauge.sources.cells import get_latest_readings
from cellgauge.sources.counters import (
    BOARD,
    CPU_LOAD,
    ICMP_TOTAL,
    get_latest_samples,
    extract_station_name,
    filter_valid_records,
)
from cellgauge.sources.tables import read_table

# A series whose range is below this is treated as constant, so its correlation is undefined.
_MIN_SPAN = 1e-6


def compute_hourly_increases(
    hardware_counters: DataFrame, counter: str = ICMP_TOTAL
) -> DataFrame:
    """Compute the hourly increase of a cumulative counter for each board.

    A decrease is treated as a counter reset to 0. Zeros are skipped because the feed uses 0 for missing values.
    """
    cumulative_records = hardware_counters.where(
        (F.col("kpi_name") == counter) & all_non_empty(*BOARD)
    )
    samples = get_latest_samples(
        cumulative_records, BOARD, number("kpi_value"), F.col("value") > 0
    )
    last_sample = MergeableAggregate(F.max, F.struct("begin_at", "value"))
    value = F.col("value")
    prev_value = F.col("previous.value")
    return (
        with_preceding_aggregates(
            samples, BOARD, utc_date("begin_at"), ["begin_at"], previous=last_sample
        )
        .where(prev_value.isNotNull())
        .groupBy(*BOARD, hour_start("begin_at").alias("hour_start"))
        .agg(
            F.count("*").alias("step_count"),
            F.sum(
                F.when(value < prev_value, value).otherwise(value - prev_value)
            ).alias("messages"),
            F.count_if(value < prev_value).alias("resets"),
        )
    )


def correlate_cpu_with_users(
    cells: DataFrame, hardware_counters: DataFrame, min_hours: int = 6
) -> DataFrame:
    """Compute the correlation and regression slope of hourly CPU load against connected users per station."""
    hourly_users = (
        get_latest_readings(cells, "enodeb_name", "rrc_users")
        .where(F.col("rrc_users").isNotNull())
        .groupBy("enodeb_name", "hour_start")
        .agg(F.sum("rrc_users").cast("double").alias("users"))
    )
    hourly_cpu = (
        filter_valid_records(
            hardware_counters.where(F.col("kpi_name") == CPU_LOAD), number("kpi_value")
        )
        .select(
            "record_id",
            extract_station_name("local_dn").alias("enodeb_name"),
            "begin_at",
            "value",
        )
        .distinct()
        .groupBy("enodeb_name", hour_start("begin_at").alias("hour_start"))
        .agg(F.avg("value").alias("cpu"))
    )

    def has_variation(col_name: str) -> Column:
        return F.max(col_name) - F.min(col_name) >= _MIN_SPAN

    covariance = F.when(
        (F.count("*") >= min_hours) & has_variation("users") & has_variation("cpu"),
        F.covar_pop("users", "cpu"),
    )
    return (
        hourly_users.join(hourly_cpu, ["enodeb_name", "hour_start"])
        .groupBy("enodeb_name")
        .agg(
            F.count("*").alias("paired_hours"),
            F.avg("users").alias("mean_users"),
            F.avg("cpu").alias("mean_cpu"),
            F.try_divide(covariance, F.stddev_pop("users") * F.stddev_pop("cpu")).alias(
                "correlation"
            ),
            F.try_divide(covariance, F.var_pop("users")).alias("cpu_per_user"),
        )
    )


@job
def icmp_counter_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each board's cumulative ICMP message count to hourly deltas, handling counter resets.

    Unlike cumulative values, deltas can be charted and summed. Returns one row per board and hour.
    """
    return compute_hourly_increases(read_table(spark, data_dir, "hardware_counters"))


@job
def hardware_radio_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the hardware and cell feeds to correlate each station's CPU load with its user count.

    The slope indicates how many more users the hardware can support. A weak correlation suggests another
    source of load. Returns one row per station.
    """
    return correlate_cpu_with_users(
        read_table(spark, data_dir, "cell_kpis"),
        read_table(spark, data_dir, "hardware_counters"),
    )
