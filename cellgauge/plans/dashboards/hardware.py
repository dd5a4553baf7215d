"""Hardware dashboard panels and their filters. Duplicate rows are counted, as in the index."""

from collections.abc import Collection, Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.catalog import job
from cellgauge.functions.times import hour_start, in_range, iso_range_pushdown_filter
from cellgauge.functions.values import all_of, counter_value
from cellgauge.sources.counters import (
    BOARD,
    BOARD_TEMPERATURE,
    CPU_LOAD,
    CPU_PEAK,
    ICMP_ERRORS,
    MEMORY_USED,
    filter_by_period,
    filter_timestamped_records,
)
from cellgauge.sources.tables import read_table

HEALTH_COUNTERS = (CPU_LOAD, MEMORY_USED, ICMP_ERRORS)
FILTER_COLUMNS = ("local_dn", "meas_obj_ldn", "kpi_name")

# Maps each board overview column to its source counter and hourly aggregate function.
_OVERVIEW_METRICS = {
    "cpu_mean": (CPU_LOAD, F.avg),
    "cpu_peak": (CPU_PEAK, F.max),
    "mem_mean": (MEMORY_USED, F.avg),
    "temp_max": (BOARD_TEMPERATURE, F.max),
    "icmp_errors": (ICMP_ERRORS, F.sum),
}

Selections = Mapping[str, Collection[str]]


def passes(selections: Selections) -> Column:
    """Build a predicate requiring each filter column to match a selected value. Empty selections match all rows."""
    return all_of(
        F.col(filter_col).isin(*values)
        for filter_col, values in selections.items()
        if values
    )


def element_health(
    hardware: DataFrame,
    start: datetime | None,
    end: datetime | None,
    counters: Collection[str] = HEALTH_COUNTERS,
    elements: Collection[str] = (),
) -> DataFrame:
    """Aggregate `counters` per element and hour over [`start`, `end`). Includes all elements by default."""
    filtered = hardware.where(passes({"kpi_name": counters, "local_dn": elements}))
    return (
        filter_timestamped_records(
            filtered.where(iso_range_pushdown_filter("begin_time", start, end)),
            counter_value("kpi_value"),
        )
        .where(in_range("begin_at", start, end))
        .groupBy("local_dn", "kpi_name", hour_start("begin_at").alias("hour_start"))
        .agg(
            F.count("value").alias("samples"),
            F.avg("value").alias("mean_value"),
            F.max("value").alias("max_value"),
        )
    )


def board_overview(hardware: DataFrame) -> DataFrame:
    """Pivot health counters into columns, with one row per board and hour."""
    filtered = hardware.where(
        F.col("kpi_name").isin(*(counter for counter, _ in _OVERVIEW_METRICS.values()))
    )
    agg_exprs = [
        agg_func(F.when(F.col("kpi_name") == counter, F.col("value"))).alias(column)
        for column, (counter, agg_func) in _OVERVIEW_METRICS.items()
    ]
    records = filter_timestamped_records(filtered, counter_value("kpi_value"))
    return records.groupBy(*BOARD, hour_start("begin_at").alias("hour_start")).agg(
        *agg_exprs
    )


def get_filter_options(hardware: DataFrame, selections: Selections) -> DataFrame:
    """Return the available values for each filter, given the selections in the other filters."""
    options = [
        F.struct(
            F.lit(filter_col).alias("control_name"),
            F.when(passes({**selections, filter_col: ()}), F.col(filter_col)).alias(
                "option_value"
            ),
            F.col(filter_col)
            .isin(list(selections.get(filter_col, ())))
            .alias("is_selected"),
        )
        for filter_col in FILTER_COLUMNS
    ]
    return (
        hardware.select(F.inline(F.array(*options)))
        .where(F.col("option_value").isNotNull())
        .groupBy("control_name", "option_value")
        .agg(
            F.count("*").alias("row_count"),
            F.bool_or("is_selected").alias("is_selected"),
        )
    )


@job
def hardware_health(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 3, 3, tzinfo=UTC),
    end: datetime = datetime(2025, 3, 13, tzinfo=UTC),
    counters: Collection[str] = HEALTH_COUNTERS,
    elements: Collection[str] = (),
) -> DataFrame:
    """Report hourly CPU, memory and ICMP error levels for each managed element.

    The parameters correspond to the dashboard filters. Returns one row per element, counter and hour,
    with the mean and maximum across the element's boards.
    """
    return element_health(
        read_table(spark, data_dir, "hardware_counters"), start, end, counters, elements
    )


@job
def hardware_pivot(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
    elements: Collection[str] = (),
    boards: Collection[str] = (),
) -> DataFrame:
    """Pivot each board's health counters into columns to show which are correlated.

    The parameters correspond to the dashboard filters. Returns one row per board and hour. Unreported
    counters are null, not 0.
    """
    hardware = filter_by_period(
        read_table(spark, data_dir, "hardware_counters"), start, end
    )
    return board_overview(hardware.where(passes(dict(zip(BOARD, (elements, boards))))))


@job
def hardware_filter_options(
    spark: SparkSession,
    data_dir: str,
    elements: Collection[str] = ("ME=METROHUB_100001",),
    boards: Collection[str] = (),
    counters: Collection[str] = (CPU_LOAD, MEMORY_USED),
) -> DataFrame:
    """List the options for each hardware drop-down filter, restricted by the other selections.

    This ensures that no option yields an empty panel. Returns one row per filter and value, with its row count.
    """
    selections = dict(zip(FILTER_COLUMNS, (elements, boards, counters)))
    return get_filter_options(
        read_table(spark, data_dir, "hardware_counters"), selections
    )
