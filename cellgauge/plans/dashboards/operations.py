"""Refresh all operations dashboard panels from the stored indices using shared filters."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.catalog import job
from cellgauge.feeds import CSV, HARDWARE, Feed
from cellgauge.operators.frames import union_all
from cellgauge.plans.dashboards import cells
from cellgauge.plans.dashboards.hardware import HEALTH_COUNTERS, element_health, passes
from cellgauge.plans.warehouse.typed import decode_cell_messages
from cellgauge.sinks.batches import store
from cellgauge.sources.cells import clean_column
from cellgauge.sources.counters import BOARD, extract_station_name
from cellgauge.sources.messages import decode_counter_fields
from cellgauge.streaming.router import read_indices, route_table, stored_indices
from cellgauge.workspace import new_workspace

# Maps each cell panel to its builder function and the metric columns shown on the dashboard.
CELL_PANELS = {
    "top_congested_cells": (cells.most_congested_cells, ("rank_no", "mean_rate")),
    "top_enodeb_users": (cells.busiest_stations, ("rank_no", "mean_users")),
    "cssr_by_enodeb": (cells.call_setup_success, ("mean_sr",)),
    "erab_fail_traffic": (
        cells.bearer_failures_and_traffic,
        ("erab_fail", "dl_gb", "ul_gb"),
    ),
    "rrc_vs_congestion": (
        cells.connection_success_and_congestion,
        ("mean_rrc_sr", "mean_congestion"),
    ),
    "handover_by_interface": (cells.handover_outcomes, ("succ", "fail")),
}

_CELL_COLUMNS = (
    "report_time enodeb_name cell_name congested_rate rrc_users call_setup_sr erab_fail init_erab_fail "
    "dl_gb ul_gb total_gb rrc_sr rrc_congestion_rate x2_ho_succ x2_ho_fail s1_ho_succ s1_ho_fail"
).split()
_DISPLAY_ALIASES = dict.fromkeys(
    ["enodeb_name", "local_dn"], "station"
) | dict.fromkeys(["cell_name", "iface", "kpi_name"], "detail")
_DIMENSION_COLUMNS = ["hour_start", "station", "detail"]


@dataclass(frozen=True)
class DashboardFilters:
    """Dashboard filter values. A `None` bound or an empty selection applies no restriction.

    The time range and `stations` apply to all panels; the other filters apply only to the hardware panel.
    """

    start: datetime | None = None
    end: datetime | None = None
    stations: Collection[str] = ()
    elements: Collection[str] = ()
    boards: Collection[str] = ()
    counters: Collection[str] = HEALTH_COUNTERS


def refresh_dashboard(
    spark: SparkSession, index_dir: str, filters: DashboardFilters = DashboardFilters()
) -> DataFrame:
    """Return one row per `panel`, dimension combination and `metric`. Reads only days in range and decodes them once."""
    documents = read_indices(spark, index_dir, filters.start, filters.end).where(
        ~F.col("decode_error")
    )
    station_filter = passes({"station": filters.stations})

    cell_reports = decode_cell_messages(
        _as_messages(documents, CSV), _CELL_COLUMNS
    ).withColumn("station", clean_column("enodeb_name"))
    cell_reports = store(
        cell_reports.where(station_filter), new_workspace(spark, "dashboard-cells")
    )
    panels = [
        _unpivot_panel(name, build_panel(cell_reports), metrics)
        for name, (build_panel, metrics) in CELL_PANELS.items()
    ]

    hardware = decode_counter_fields(
        _as_messages(documents, HARDWARE), *BOARD, "kpi_name", "begin_time", "kpi_value"
    )
    hardware = hardware.withColumns(
        {
            "station": extract_station_name("local_dn"),
            "kpi_value": F.col("kpi_value").cast("string"),
        }
    )
    filtered_hardware = hardware.where(
        station_filter & passes({"meas_obj_ldn": filters.boards})
    )
    health = element_health(
        filtered_hardware,
        filters.start,
        filters.end,
        filters.counters,
        filters.elements,
    )
    panels.append(
        _unpivot_panel("hardware_health", health, ("mean_value", "max_value"))
    )
    return union_all(panels).select(
        "panel", *_DIMENSION_COLUMNS, "metric", "metric_value"
    )


def _as_messages(documents: DataFrame, feed: Feed) -> DataFrame:
    column_mapping = {
        "kafka_topic": "topic",
        "document": "msg_value",
        "event_time": "sent_at",
    }
    return documents.where(F.col("index_name") == feed.index).withColumnsRenamed(
        column_mapping
    )


def _unpivot_panel(
    panel_name: str, df: DataFrame, metrics: Collection[str]
) -> DataFrame:
    df = df.withColumnsRenamed(_DISPLAY_ALIASES).withColumns(
        {name: F.col(name).cast("double") for name in metrics}
    )
    dimension_cols = [name for name in _DIMENSION_COLUMNS if name in df.columns]
    return df.unpivot(
        dimension_cols, list(metrics), "metric", "metric_value"
    ).withColumn("panel", F.lit(panel_name))


@job
def index_dashboard(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    start: datetime | None = datetime(2025, 3, 9, 12, tzinfo=UTC),
    end: datetime | None = datetime(2025, 3, 11, 12, tzinfo=UTC),
    stations: Collection[str] = (),
    elements: Collection[str] = (),
    boards: Collection[str] = (),
    counters: Collection[str] = HEALTH_COUNTERS,
) -> DataFrame:
    """Refresh the cell and hardware panels from the stored indices using shared filters.

    Filters apply before ranking and aggregation. If `data_dir` has no `indices`, its messages are
    first routed into `state_dir`. Returns one row per panel, dimension combination and metric.
    """
    index_dir = stored_indices(spark, data_dir) or route_table(
        spark, data_dir, state_dir
    )
    return refresh_dashboard(
        spark,
        index_dir,
        DashboardFilters(start, end, stations, elements, boards, counters),
    )
