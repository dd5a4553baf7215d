"""Readers and filters for ingested counter records, whose timestamps and values are stored as strings."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.feeds import HARDWARE
from cellgauge.functions.times import in_range, iso_range_pushdown_filter, iso_time
from cellgauge.operators.frames import with_columns_evaluated_once
from cellgauge.operators.ranking import latest_per_key
from cellgauge.sources.tables import read_table

# Hardware counter names referenced by the jobs.
CPU_LOAD = "Cpu.Load.Pct"
CPU_PEAK = "Cpu.Peak.Pct"
MEMORY_USED = "Mem.Used.Pct"
BOARD_TEMPERATURE = "Board.Temp.C"
ICMP_ERRORS = "Icmp.Errors"
ICMP_TOTAL = "Icmp.Msgs.Total"

# A station's managed element name is this prefix followed by the station name.
ELEMENT_PREFIX = "ME="
BOARD = ("local_dn", "meas_obj_ldn")
LOAD_ORDER = ("arrived_at", "record_id")


def combine_counters(radio_df: DataFrame, hardware_df: DataFrame) -> DataFrame:
    """Union radio and hardware records, with common `family`, `feed` and `sender` columns."""
    radio_df = radio_df.withColumnRenamed("node_id", "sender").withColumn(
        "family", F.lit("radio")
    )
    hardware_df = hardware_df.withColumnRenamed("local_dn", "sender")
    return radio_df.unionByName(
        hardware_df.withColumns(
            {"family": F.lit("hardware"), "feed": F.lit(HARDWARE.name)}
        )
    )


def read_all_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the radio and hardware counter tables in `data_dir`."""
    return combine_counters(
        *(
            read_table(spark, data_dir, name)
            for name in ("radio_counters", "hardware_counters")
        )
    )


def filter_by_period(
    counters_df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Keep records whose period begins in `[start, end)`, or all records if both bounds are None."""
    return counters_df.where(
        iso_range_pushdown_filter("begin_time", start, end)
        & in_range(iso_time("begin_time"), start, end)
    )


def filter_timestamped_records(counters_df: DataFrame, value: Column) -> DataFrame:
    """Add `begin_at` and `value` columns, dropping records whose `begin_time` cannot be parsed."""
    return with_columns_evaluated_once(
        counters_df, begin_at=iso_time("begin_time"), value=value
    ).where(F.col("begin_at").isNotNull())


def filter_valid_records(counters_df: DataFrame, value: Column) -> DataFrame:
    """Apply `filter_timestamped_records` and drop records with a null `value`."""
    return filter_timestamped_records(counters_df, value).where(
        F.col("value").isNotNull()
    )


def get_latest_samples(
    counters_df: DataFrame,
    series_keys: Sequence[str],
    value: Column,
    is_plausible: Column | None = None,
) -> DataFrame:
    """Return the most recently ingested valid `value` for each series and `begin_at`.

    This deduplicates replays and applies corrections. Records that fail `is_plausible` are dropped
    first, so they never override an earlier value.
    """
    valid_df = filter_valid_records(counters_df, value)
    valid_df = valid_df if is_plausible is None else valid_df.where(is_plausible)
    return latest_per_key(valid_df, [*series_keys, "begin_at"], LOAD_ORDER, ["value"])


def extract_station_name(local_dn_col: str) -> Column:
    """Extract the base station name from a managed element name, or return null if the prefix is absent."""
    element_name = F.col(local_dn_col)
    return F.when(
        element_name.startswith(ELEMENT_PREFIX),
        F.substr(element_name, F.lit(len(ELEMENT_PREFIX) + 1)),
    )
