"""Correlate low call setup success rates in a cell with CPU overload on its station."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.catalog import job
from cellgauge.functions.times import hour_start
from cellgauge.functions.values import number, present
from cellgauge.operators.frames import union_all
from cellgauge.operators.windows import MergeableAggregate, with_group_aggregates
from cellgauge.sources.cells import with_report_hour
from cellgauge.sources.counters import (
    CPU_LOAD,
    extract_station_name,
    filter_valid_records,
)
from cellgauge.sources.tables import stream_table
from cellgauge.streaming.live import MergingView
from cellgauge.workspace import new_workspace

_STATION_HOUR_KEYS = ["enodeb_name", "hour_start"]
_POOR_SETUP_DDL = "row_id bigint, enodeb_name string, cell_name string, hour_start timestamp, call_setup_sr double"


def union_overload_signals(
    cells: DataFrame, hardware: DataFrame, poor_below: float, overload_above: float
) -> DataFrame:
    """Union export rows with poor call setup and CPU overload records into a single stream."""
    poor_setups = with_report_hour(
        cells.where(present("call_setup_sr") < poor_below)
    ).select(*_STATION_HOUR_KEYS, "row_id", "cell_name", "call_setup_sr")
    overloads = (
        filter_valid_records(
            hardware.where(F.col("kpi_name") == CPU_LOAD), number("kpi_value")
        )
        .where(F.col("value") > overload_above)
        .select(
            extract_station_name("local_dn").alias("enodeb_name"),
            hour_start("begin_at").alias("hour_start"),
            "record_id",
            F.col("value").alias("cpu"),
        )
    )
    return union_all([poor_setups, overloads]).where(F.col("enodeb_name").isNotNull())


class OverloadMatches(MergingView):
    """Poor call setup rows from `union_overload_signals` whose station was overloaded in the same hour.

    Either side may arrive first, with any delay. A stream-stream join would pair every poor setup row with
    every overload; this view aggregates overloads per station and hour and attaches the result to those rows.
    """

    SCHEMA = f"{_POOR_SETUP_DDL}, record_id bigint, cpu double"

    def prepare(self, df: DataFrame) -> DataFrame:
        return df

    def combine(self, partials: DataFrame) -> DataFrame:
        return partials.distinct()

    def read(self) -> DataFrame:
        with_totals = with_group_aggregates(
            super().read(),
            _STATION_HOUR_KEYS,
            "row_id",
            overloads=MergeableAggregate(
                F.sum, F.col("record_id").isNotNull().cast("bigint")
            ),
            peak_cpu=MergeableAggregate(F.max, F.col("cpu")),
        )
        return with_totals.where(
            F.col("row_id").isNotNull() & (F.col("overloads") > 0)
        ).drop("record_id", "cpu")


@job
def stream_cpu_failure_join(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    poor_below: float = 99.0,
    overload_above: float = 80.0,
) -> DataFrame:
    """Match poor call setup in a cell with CPU overload on its station as both feeds arrive.

    A match suggests a hardware problem rather than a radio problem. Returns one row per export row
    with poor call setup whose station was overloaded in that hour.
    """
    cells = stream_table(spark, data_dir, "cell_kpis")
    hardware = stream_table(spark, data_dir, "hardware_counters")
    matches = OverloadMatches(spark, state_dir or new_workspace(spark, "overloads"))
    return matches.catch_up(
        union_overload_signals(cells, hardware, poor_below, overload_above)
    )
