"""Approximate metrics from mergeable sketches, whose size is independent of the row count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.catalog import job
from cellgauge.functions.times import iso_time, utc_date
from cellgauge.functions.values import all_non_empty, present
from cellgauge.operators.frames import with_columns_evaluated_once
from cellgauge.sources.cells import with_report_hour
from cellgauge.sources.tables import read_table

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def estimate_throughput_percentiles(
    cells: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Estimate user downlink throughput percentiles per band and day, with rank error at most `relative_error`."""
    percentiles = F.percentile_approx(
        "dl_user_kbps", list(_QUANTILES.values()), int(1 / relative_error)
    )
    return (
        with_report_hour(cells.where(present("dl_user_kbps") > 0))
        .groupBy(utc_date("hour_start").alias("report_day"), "frequency_band")
        .agg(
            F.count("*").alias("samples"),
            *(percentiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def estimate_feed_cardinalities(
    radio_counters: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """Estimate each feed's distinct object and data point counts, per day and overall.

    The counts are HyperLogLog estimates with a standard error of 1.04 / sqrt(2 ** lg_config_k), by
    default 0.8%. The overall rows merge the daily sketches, so the counters are scanned once.
    """
    distinct_keys = {
        "objects": ["meas_obj_ldn"],
        "points": ["meas_obj_ldn", "kpi_name", "begin_at"],
    }
    daily_sketches = (
        with_columns_evaluated_once(
            radio_counters.where(all_non_empty("meas_obj_ldn", "kpi_name")),
            begin_at=iso_time("begin_time"),
        )
        .where(F.col("begin_at").isNotNull())
        .groupBy("feed", utc_date("begin_at").alias("event_day"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.hll_sketch_agg(F.xxhash64(*key_cols), lg_config_k).alias(name)
                for name, key_cols in distinct_keys.items()
            ),
        )
    )
    return (
        daily_sketches.groupingSets(
            [["feed", "event_day"], ["feed"]], "feed", "event_day"
        )
        .agg(
            F.when(F.grouping("event_day") == 1, "all").otherwise("day").alias("grain"),
            F.sum("row_count").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in distinct_keys
            ),
        )
        .select("feed", "grain", "event_day", "row_count", *distinct_keys)
    )


@job
def approx_throughput_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of user downlink throughput.

    A mean hides the worst-served users. Returns one row per day and band, using only throughput
    values above 0.
    """
    return estimate_throughput_percentiles(read_table(spark, data_dir, "cell_kpis"))


@job
def approx_distinct_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's distinct object and data point counts for index sizing.

    Returns one row per feed and day, plus an overall row per feed. The difference between `row_count`
    and `points` reflects duplicates and corrections.
    """
    return estimate_feed_cardinalities(read_table(spark, data_dir, "radio_counters"))
