"""Counter quality reports: source lineage, position-to-name mappings, and the impact of casts and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.catalog import job
from cellgauge.feeds import GZIP
from cellgauge.functions.times import iso_time, seconds_between, utc_date
from cellgauge.functions.values import all_non_empty, counter_value, whole_counter_value
from cellgauge.operators.frames import with_columns_evaluated_once
from cellgauge.operators.windows import MergeableAggregate, with_group_aggregates
from cellgauge.sources.counters import (
    LOAD_ORDER,
    read_all_counters,
    filter_valid_records,
)
from cellgauge.sources.measurements import UNDECLARED
from cellgauge.sources.tables import read_table
from cellgauge.workspace import truncate_lineage


def build_name_catalog(counters: DataFrame) -> DataFrame:
    """List the counter names seen at each block position, with the number of declared names sharing it."""
    position_keys = ["family", "meas_info_id", "kpi_id"]
    kpi_name = F.col("kpi_name")
    name_state = (
        F.when(kpi_name.isNull(), "unnamed")
        .when(kpi_name.startswith(UNDECLARED), "undeclared")
        .otherwise("named")
    )
    name_stats = (
        counters.select(
            *position_keys,
            "kpi_name",
            "record_id",
            "sender",
            iso_time("begin_time").alias("begin_at")
        )
        .distinct()
        .groupBy(*position_keys, "kpi_name")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("sender").alias("senders"),
            F.min("begin_at").alias("first_seen"),
            F.max("begin_at").alias("last_seen"),
        )
        .withColumn("name_state", name_state)
    )
    is_named = (F.col("name_state") == "named").cast("bigint")
    return with_group_aggregates(
        truncate_lineage(name_stats),
        position_keys,
        "kpi_name",
        names_at_position=MergeableAggregate(F.sum, is_named),
    )


def summarize_file_lineage(counters: DataFrame) -> DataFrame:
    """Compute load statistics per source file. More rows than distinct records indicates a replayed load."""
    file_stats = counters.groupBy("feed", "source_file").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("record_id").alias("record_count"),
        F.count_distinct("arrived_at").alias("loads"),
        F.min("arrived_at").alias("first_loaded"),
        F.max("arrived_at").alias("last_loaded"),
        F.count_distinct(F.nullif("meas_obj_ldn", F.lit(""))).alias("objects"),
    )
    return with_group_aggregates(
        truncate_lineage(file_stats),
        ["feed"],
        "source_file",
        feed_files=MergeableAggregate(F.sum, F.lit(1)),
    )


def measure_integer_cast_loss(records: DataFrame) -> DataFrame:
    """Count the values per counter that are nulled, truncated or unchanged when published as 32-bit integers."""
    true_value = F.col("true_value")
    published_value = F.col("published")
    distinct_records = records.select("record_id", "kpi_name", "kpi_value").distinct()
    return (
        with_columns_evaluated_once(
            distinct_records,
            true_value=counter_value("kpi_value"),
            published=whole_counter_value("kpi_value"),
        )
        .groupBy("kpi_name")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(true_value.isNull()).alias("unreadable"),
            F.count_if(true_value.isNotNull() & published_value.isNull()).alias("lost"),
            F.count_if(true_value != published_value).alias("truncated"),
            F.count_if(true_value == published_value).alias("unchanged"),
            F.coalesce(F.sum(true_value), F.lit(0.0)).alias("true_sum"),
            F.coalesce(F.sum(published_value), F.lit(0)).alias("published_sum"),
        )
    )


def measure_correction_impact(counters: DataFrame) -> DataFrame:
    """Measure the count, size and delay of corrections after the initial load, per counter and day."""
    series_keys = ["sender", "meas_obj_ldn", "kpi_name"]
    load = F.struct(*LOAD_ORDER, "value")
    first_load = F.col("first")
    last_load = F.col("last")
    is_corrected = first_load["value"] != last_load["value"]
    return (
        filter_valid_records(
            counters.where(all_non_empty(*series_keys)), counter_value("kpi_value")
        )
        .groupBy("begin_at", "family", *series_keys)
        .agg(F.min(load).alias("first"), F.max(load).alias("last"))
        .groupBy("family", "kpi_name", utc_date("begin_at").alias("event_day"))
        .agg(
            F.count("*").alias("samples"),
            F.count_if(is_corrected).alias("corrected"),
            F.sum(first_load["value"]).alias("first_sum"),
            F.sum(last_load["value"]).alias("final_sum"),
            F.max(
                F.when(
                    is_corrected,
                    seconds_between(first_load["arrived_at"], last_load["arrived_at"]),
                )
            ).alias("longest_wait"),
        )
    )


@job
def kpi_name_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each position to its counter names, exposing undeclared and conflicting positions.

    Senders number their counters independently, so a chart grouped by `kpi_id` mixes counters wherever
    `names_at_position` is above 1. Returns one row per family, block, position and name.
    """
    return build_name_catalog(read_all_counters(spark, data_dir))


@job
def source_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace loaded counters back to their source files and identify files loaded more than once.

    Useful for assessing the impact of a bad file. Returns one row per feed and file.
    """
    return summarize_file_lineage(read_all_counters(spark, data_dir))


@job
def integer_cast_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the data loss from casting the gzip feed's values to integers.

    Shows which counters are unreliable in that feed's index. Returns one row per counter.
    """
    return measure_integer_cast_loss(
        read_table(spark, data_dir, "radio_counters").where(F.col("feed") == GZIP.name)
    )


@job
def counter_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much corrections change each counter after its initial load.

    Indicates how long to wait before reporting daily figures as final. Returns one row per family,
    counter and day; `longest_wait` is in seconds since the initial load.
    """
    return measure_correction_impact(read_all_counters(spark, data_dir))
