"""Traffic by location and time, for capacity planning. Readings are deduplicated by cell and hour.

Each job applies the dashboard time filter: report times in [`start`, `end`).
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.catalog import job
from cellgauge.functions.times import utc_date
from cellgauge.functions.values import or_zero, present
from cellgauge.sources.cells import (
    MISSING_NAME,
    is_congested,
    has_valid_position,
    get_latest_readings,
    read_cells,
)

_GRAINS = ["network", "band", "enodeb", "cell"]
_HIERARCHY_COLUMNS = ["frequency_band", "enodeb_name", "cell_name"]


def find_busy_hours(cells: DataFrame) -> DataFrame:
    """Return each cell's daily peak traffic hour with its load and throughput. Ties go to the earliest hour."""
    metric_cols = ["rrc_users", "prb_load_dl", "dl_user_kbps"]
    reading = F.struct(
        F.col("hour_start").alias("busy_hour"),
        F.col("total_gb").alias("busy_gb"),
        *(present(name).alias(name) for name in metric_cols),
    )
    return (
        get_latest_readings(cells, "total_gb", *metric_cols)
        .where(present("total_gb").isNotNull())
        .groupBy("cell_name", utc_date("hour_start").alias("report_day"))
        .agg(
            F.min_by(reading, F.struct(-F.col("total_gb"), "hour_start")).alias(
                "busiest"
            ),
            F.count("*").alias("readings"),
            F.sum("total_gb").alias("day_gb"),
        )
        .select("cell_name", "report_day", "busiest.*", "readings", "day_gb")
        .withColumn("busy_share", F.try_divide("busy_gb", "day_gb"))
    )


def rollup_traffic(cells: DataFrame) -> DataFrame:
    """Roll up daily traffic by cell, station, band and network, with each node's share of its parent's total."""
    cell_totals = (
        get_latest_readings(cells, "frequency_band", "enodeb_name", "total_gb")
        .fillna(MISSING_NAME, _HIERARCHY_COLUMNS)
        .groupBy(utc_date("hour_start").alias("report_day"), *_HIERARCHY_COLUMNS)
        .agg(
            F.sum(or_zero("total_gb")).alias("total_gb"), F.count("*").alias("readings")
        )
    )
    grouping_sets = [
        ["report_day", *_HIERARCHY_COLUMNS[:depth]] for depth in range(len(_GRAINS))
    ]
    node_totals = (
        cell_totals.groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(
            F.sum("total_gb").alias("total_gb"),
            F.sum("readings").alias("readings"),
            F.count_distinct("cell_name").alias("cells"),
        )
        .withColumn("path", F.array_compact(F.array(*_HIERARCHY_COLUMNS)))
    )
    depth = F.array_size("path")
    parent_totals = node_totals.where(F.col("cell_name").isNull()).select(
        "report_day",
        F.col("path").alias("parent"),
        F.col("total_gb").alias("parent_gb"),
    )
    return (
        node_totals.withColumn(
            "parent", F.when(depth > 0, F.slice("path", 1, depth - 1))
        )
        .join(parent_totals, ["report_day", "parent"], "left")
        .select(
            "report_day",
            F.get(F.lit(_GRAINS), depth).alias("grain"),
            *_HIERARCHY_COLUMNS,
            "total_gb",
            "readings",
            "cells",
            F.try_divide("total_gb", "parent_gb").alias("parent_share"),
        )
    )


def aggregate_map_tiles(cells: DataFrame, tiles_per_degree: int = 20) -> DataFrame:
    """Aggregate traffic and congestion per map tile. Readings without valid coordinates share a null tile."""

    def to_tile_index(coordinate_col: str) -> Column:
        return F.when(
            has_valid_position(),
            F.floor(F.col(coordinate_col) * tiles_per_degree).cast("int"),
        )

    return (
        get_latest_readings(
            cells, "latitude", "longitude", "total_gb", "congested_rate"
        )
        .groupBy(
            to_tile_index("latitude").alias("tile_y"),
            to_tile_index("longitude").alias("tile_x"),
        )
        .agg(
            F.count_distinct("cell_name").alias("cells"),
            F.count("*").alias("readings"),
            F.sum(or_zero("total_gb")).alias("total_gb"),
            F.avg(is_congested().cast("int")).alias("congested_share"),
        )
    )


@job
def cell_busy_hour(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Find each cell's daily busy hour, with its load and throughput during that hour.

    Capacity is planned for the busy hour, not the mean. Returns one row per cell and day.
    """
    return find_busy_hours(read_cells(spark, data_dir, start, end))


@job
def traffic_rollup(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Break down daily network traffic by band, base station and cell.

    Helps trace a change in the total to its source. Returns one row per day and hierarchy node, with
    its share of the parent's traffic.
    """
    return rollup_traffic(read_cells(spark, data_dir, start, end))


@job
def cell_map_grid(
    spark: SparkSession,
    data_dir: str,
    tiles_per_degree: int = 20,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Aggregate traffic and congestion into tiles for a heat map.

    Returns one row per tile, plus one for all cells without valid coordinates, so that the map total
    can be reconciled with the network total.
    """
    return aggregate_map_tiles(
        read_cells(spark, data_dir, start, end), tiles_per_degree
    )
