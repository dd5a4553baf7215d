"""Two views of ingested export rows: cleaned for publishing, and deduplicated to one reading per cell and hour."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.functions.times import hour_start, report_time, report_time_in_range
from cellgauge.functions.values import or_zero, present
from cellgauge.operators.frames import with_columns_evaluated_once
from cellgauge.operators.ranking import latest_per_key
from cellgauge.sources.export_columns import EXPORT_COLUMNS
from cellgauge.sources.tables import read_table

# Sentinel values that the feed writes for missing names and coordinates.
MISSING_NAME = "N/A"
MISSING_COORDINATE = 999.0
# A cell is congested when its `congested_rate` is at or above this value.
CONGESTION_THRESHOLD = 20.0
# The natural key of an export row.
EXPORT_KEY = ("cell_name", "report_time")

_COLUMN_TYPES = {column.name: column.type for column in EXPORT_COLUMNS}
CLEAN_COLUMNS = tuple(name for name in _COLUMN_TYPES if name != "integrity")
CLEAN_SCHEMA = ", ".join(
    f"{name} {'timestamp' if name == 'report_time' else _COLUMN_TYPES[name]}"
    for name in CLEAN_COLUMNS
)


def read_cells(
    spark: SparkSession, data_dir: str, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Read the `cell_kpis` rows with a report time in `[start, end)`, or all rows if both bounds are None."""
    return read_table(spark, data_dir, "cell_kpis").where(
        report_time_in_range("report_time", start, end)
    )


def filter_reported_since(cells_df: DataFrame, since: datetime) -> DataFrame:
    """Keep rows with a report time at or after `since`, using a predicate that is pushed down to the scan."""
    return cells_df.where(report_time_in_range("report_time", since, None))


def clean_column(name: str) -> Column:
    """Clean an export column for publishing: parse the report time, or fill missing names and numbers."""
    if name == "report_time":
        return report_time(name)
    if name in ("enodeb_name", "cell_name"):
        return F.coalesce(name, F.lit(MISSING_NAME))
    if name in ("latitude", "longitude"):
        return F.coalesce(present(name), F.lit(MISSING_COORDINATE))
    if _COLUMN_TYPES[name] == "double":
        return or_zero(name)
    return F.coalesce(name, F.lit(0)) if _COLUMN_TYPES[name] == "int" else F.col(name)


def clean_cells(cells_df: DataFrame) -> DataFrame:
    """Clean the export columns present in the DataFrame and drop `integrity`."""
    return cells_df.withColumns(
        {name: clean_column(name) for name in cells_df.columns if name in CLEAN_COLUMNS}
    ).drop("integrity")


def has_export_key() -> Column:
    """Return whether a raw row has a cell name and a parseable report time."""
    return clean_column("report_time").isNotNull() & (
        clean_column("cell_name") != MISSING_NAME
    )


def with_report_hour(cells_df: DataFrame) -> DataFrame:
    """Replace the `report_time` string with `hour_start`, dropping rows where it cannot be parsed."""
    hourly_df = with_columns_evaluated_once(
        cells_df, hour_start=hour_start(report_time("report_time"))
    )
    return hourly_df.where(F.col("hour_start").isNotNull()).drop("report_time")


def get_latest_readings(cells_df: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from the most recently ingested row for each `cell_name` and `hour_start`.

    This deduplicates replays and applies corrections. It also caps each cell at 24 rows per day,
    however many it sent, so the size of a per-cell window partition is bounded by the date range.
    """
    hourly_df = with_report_hour(cells_df.where(F.col("cell_name").isNotNull()))
    return latest_per_key(
        hourly_df, ["cell_name", "hour_start"], ["arrived_at", "row_id"], columns
    )


def is_congested(threshold: float = CONGESTION_THRESHOLD) -> Column:
    """Return whether `congested_rate` is at or above the threshold, or null if the rate is missing."""
    return present("congested_rate") >= threshold


def has_valid_position() -> Column:
    """Return whether the coordinates are in range and not the (0, 0) reported by an unconfigured receiver."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )
