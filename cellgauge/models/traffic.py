"""Per-cell models of daily traffic seasonality, for anomaly detection and next-day forecasting.

The models have rows for every cell, so they are stored as tables and joined rather than held in memory.
Exact medians are safe to compute because each cell has at most one reading per hour.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellgauge.catalog import job
from cellgauge.functions.times import (
    SECONDS_PER_HOUR,
    hour_of_day,
    timestamp_literal,
    is_weekend,
    add_seconds,
)
from cellgauge.functions.values import present
from cellgauge.models import TRAIN_UNTIL
from cellgauge.sources.cells import get_latest_readings, filter_reported_since
from cellgauge.sources.tables import read_table
from cellgauge.workspace import new_workspace

# Converts median absolute deviation (MAD) to standard deviation for normally distributed data.
MAD_TO_SD = 1.4826


def get_traffic_readings(cells: DataFrame) -> DataFrame:
    """Return readings with a valid `total_gb`, adding the hour of day as `hour`."""
    readings = get_latest_readings(cells, "total_gb").where(present("total_gb") >= 0)
    return readings.withColumn("hour", hour_of_day("hour_start"))


def fit_traffic_baseline(
    cells: DataFrame,
    until: datetime,
    path: str,
    min_readings: int = 3,
    min_spread: float = 0.05,
) -> None:
    """Save the median log traffic per cell and hour of day, along with each cell's MAD-based spread."""
    log_gb = F.log1p("total_gb")
    cell_hour_window = Window.partitionBy("cell_name", "hour")
    (
        get_traffic_readings(cells)
        .where(F.col("hour_start") < timestamp_literal(until))
        .repartition("cell_name")
        .withColumns(
            {
                "level": F.median(log_gb).over(cell_hour_window),
                "readings": F.count("*").over(cell_hour_window),
            }
        )
        .where(F.col("readings") >= min_readings)
        .groupBy("cell_name")
        .agg(
            F.map_from_entries(F.collect_set(F.struct("hour", "level"))).alias(
                "levels"
            ),
            F.greatest(
                MAD_TO_SD * F.median(F.abs(log_gb - F.col("level"))), F.lit(min_spread)
            ).alias("spread"),
        )
        .write.parquet(path)
    )


def score_traffic(
    cells: DataFrame, since: datetime, path: str, threshold: float = 3.5
) -> DataFrame:
    """Compute each reading's robust z-score against its cell's hourly baseline, or null if there is no baseline."""
    level = F.try_element_at("levels", "hour")
    score = (F.log1p("total_gb") - level) / F.col("spread")
    return (
        get_traffic_readings(filter_reported_since(cells, since))
        .where(F.col("hour_start") >= timestamp_literal(since))
        .join(cells.sparkSession.read.parquet(path), "cell_name", "left")
        .select(
            "cell_name",
            "hour_start",
            "total_gb",
            F.expm1(level).alias("expected_gb"),
            score.alias("score"),
            (F.abs(score) > threshold).alias("is_anomaly"),
        )
    )


def fit_forecast(
    cells: DataFrame, until: datetime, path: str, min_readings: int = 24
) -> None:
    """Save each cell's median traffic by hour of day, separately for workdays and weekends.

    Medians are robust to occasional spikes and outages. A day type with no data falls back to the other.
    """
    traffic = F.col("total_gb")
    on_weekend = is_weekend("hour_start")
    levels = F.struct(
        F.coalesce("workday", "weekend").alias("workday"),
        F.coalesce("weekend", "workday").alias("weekend"),
    )
    (
        get_traffic_readings(cells)
        .where(F.col("hour_start") < timestamp_literal(until))
        .repartition("cell_name")
        .groupBy("cell_name", "hour")
        .agg(
            F.median(F.when(~on_weekend, traffic)).alias("workday"),
            F.median(F.when(on_weekend, traffic)).alias("weekend"),
            F.count("*").alias("readings"),
            F.sum(traffic).alias("total_gb"),
        )
        .groupBy("cell_name")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", levels))).alias(
                "levels"
            ),
            (F.sum(traffic) / F.sum("readings")).alias("history_mean"),
            F.sum("readings").alias("readings"),
        )
        .where(F.col("readings") >= min_readings)
        .write.parquet(path)
    )


def forecast_traffic(
    spark: SparkSession, since: datetime, path: str, horizon_hours: int = 24
) -> DataFrame:
    """Forecast each cell's hourly traffic, falling back to its overall mean for hours with no history."""
    levels = F.try_element_at("levels", hour_of_day("hour_start"))
    level = F.when(is_weekend("hour_start"), levels["weekend"]).otherwise(
        levels["workday"]
    )
    return (
        spark.read.parquet(path)
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(horizon_hours - 1))))
        .withColumn(
            "hour_start",
            add_seconds(timestamp_literal(since), F.col("ahead") * SECONDS_PER_HOUR),
        )
        .select(
            "cell_name",
            "hour_start",
            F.coalesce(level, "history_mean").alias("forecast_gb"),
            "history_mean",
        )
    )


@job
def seasonal_anomaly_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    train_until: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Fit a traffic baseline per cell and hour of day, and flag later hours that deviate from it.

    A fixed threshold ignores seasonality: traffic that is normal at night indicates an outage at noon.
    Returns one row per reading from `train_until` onwards.
    """
    cells = read_table(spark, data_dir, "cell_kpis")
    model_dir = model_dir or new_workspace(spark, "usual-traffic")
    fit_traffic_baseline(cells, train_until, model_dir)
    return score_traffic(cells, train_until, model_dir)


@job
def cell_traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    train_until: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Forecast each cell's hourly traffic for the next day to find low-traffic maintenance windows.

    Returns one row per cell and hour for the 24 hours from `train_until`, for cells with at least a day
    of history. Each row includes the cell's historical mean and, where available, the actual traffic.
    """
    cells = read_table(spark, data_dir, "cell_kpis")
    model_dir = model_dir or new_workspace(spark, "traffic-forecast")
    fit_forecast(cells, train_until, model_dir)
    actuals = (
        get_traffic_readings(filter_reported_since(cells, train_until))
        .where(F.col("hour_start") >= timestamp_literal(train_until))
        .select("cell_name", "hour_start", F.col("total_gb").alias("actual_gb"))
    )
    return forecast_traffic(spark, train_until, model_dir).join(
        actuals, ["cell_name", "hour_start"], "left"
    )
