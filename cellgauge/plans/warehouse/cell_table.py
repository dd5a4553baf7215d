"""The warehouse table of cleaned cell reports, and the cell configuration history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellgauge.catalog import job
from cellgauge.feeds import CSV
from cellgauge.operators.frames import spread
from cellgauge.operators.ranking import latest_per_key
from cellgauge.operators.runs import assign_run_numbers
from cellgauge.sinks.batches import BatchLog, store
from cellgauge.sinks.snapshots import SnapshotTable
from cellgauge.sources.cells import (
    CLEAN_COLUMNS,
    CLEAN_SCHEMA,
    EXPORT_KEY,
    clean_cells,
    has_export_key,
    get_latest_readings,
)
from cellgauge.sources.export_columns import EXPORT_SCHEMA
from cellgauge.sources.exports import LINE_ORDER, read_exports
from cellgauge.sources.tables import read_table
from cellgauge.streaming.queries import process_new_part_files
from cellgauge.workspace import truncate_lineage, new_workspace, run_concurrently

CELL_CONFIG_COLUMNS = ("frequency_band", "dl_earfcn", "dl_bandwidth", "txrx_mode")

_VALUE_COLUMNS = [
    "arrived_at",
    *(name for name in CLEAN_COLUMNS if name not in EXPORT_KEY),
]
# Deduplication keeps the last row per key in this order. Rows loaded from `cell_kpis` have a null
# `file_id`, so an export line with the same arrival time takes precedence.
_ORDER_COLUMNS = [*LINE_ORDER, "row_id"]


class CellTable:
    """A table of all 66 cleaned columns, with one row per cell and report time.

    Each row also tracks its source and the arrival times of the latest loaded row and export line for
    its key, which makes merges idempotent and order-independent. Rows with a missing key are
    quarantined unchanged, with their `origin`.
    """

    SCHEMA = (
        f"arrived_at timestamp, {CLEAN_SCHEMA}, "
        "row_id bigint, file_id bigint, record_no int, loaded_at timestamp, offered_at timestamp"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = SnapshotTable(spark, f"{path}/cells", self.SCHEMA, "report_time")
        self.quarantine = BatchLog(
            spark,
            f"{path}/quarantine",
            f"origin string, arrived_at timestamp, {EXPORT_SCHEMA}",
        )

    def merge_loaded(self, cells: DataFrame) -> None:
        """Upsert rows with the `cell_kpis` schema, keeping the most recently loaded row per key."""
        self._merge(
            cells.withColumn("loaded_at", F.col("arrived_at")),
            F.format_string("row %d", "row_id"),
        )

    def merge_exports(self, exports: DataFrame) -> None:
        """Upsert lines from landed exports. A line replaces the entire stored row unless that row arrived later."""
        lines = truncate_lineage(
            read_exports(spread(exports, "file_id"), "arrived_at", "file_id")
        )
        origin = F.format_string("file %d, line %d", "file_id", "record_no")
        self._merge(lines.withColumn("offered_at", F.col("arrived_at")), origin)

    def read(self) -> DataFrame:
        """Return the table with each row's merge `outcome`.

        The outcome is `inserted` or `updated` if an export line was applied, `stale` if the line was
        older than the loaded row, and `kept` if the key has no export line.
        """
        outcome = (
            F.when(F.col("offered_at").isNull(), "kept")
            .when(F.col("loaded_at").isNull(), "inserted")
            .when(F.col("offered_at") >= F.col("loaded_at"), "updated")
            .otherwise("stale")
        )
        return self.table.read().select(
            "arrived_at", *CLEAN_COLUMNS, outcome.alias("outcome")
        )

    def _merge(self, rows: DataFrame, origin: Column) -> None:
        valid_rows = clean_cells(rows.where(has_export_key()))
        invalid_rows = rows.where(~has_export_key())
        run_concurrently(
            self.table.spark,
            lambda: self.quarantine.append_missing(
                invalid_rows.withColumn("origin", origin), ["origin"]
            ),
            lambda: self.table.merge(valid_rows, _get_latest_rows),
        )


def _get_latest_rows(rows: DataFrame) -> DataFrame:
    latest = latest_per_key(
        rows, EXPORT_KEY, _ORDER_COLUMNS, [*_VALUE_COLUMNS, *_ORDER_COLUMNS[1:]]
    )
    arrival_times = rows.groupBy(*EXPORT_KEY).agg(
        *(F.max(name).alias(name) for name in ("loaded_at", "offered_at"))
    )
    return latest.join(arrival_times, list(EXPORT_KEY))


def settings_history(cells: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each cell's radio settings.

    Each version is valid from its first hour until the next version starts.
    """
    readings = get_latest_readings(cells, *CELL_CONFIG_COLUMNS).dropna(
        subset=CELL_CONFIG_COLUMNS
    )
    return (
        assign_run_numbers(
            readings, ["cell_name"], "hour_start", same=CELL_CONFIG_COLUMNS
        )
        .groupBy(
            "cell_name",
            F.col("run_no").cast("int").alias("version_no"),
            *CELL_CONFIG_COLUMNS,
        )
        .agg(F.min("hour_start").alias("valid_from"), F.count("*").alias("readings"))
        .withColumn(
            "valid_to",
            F.lead("valid_from").over(
                Window.partitionBy("cell_name").orderBy("version_no")
            ),
        )
        .select(
            "cell_name",
            "version_no",
            *CELL_CONFIG_COLUMNS,
            "valid_from",
            "valid_to",
            "readings",
        )
    )


@job
def cell_kpi_merge(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Upsert the landed CSV exports into the stored cell table.

    The table is seeded from `cell_kpis`, and subsequent runs read only new part files. Returns
    one row per cell and report time, with the merge outcome and selected value columns.
    """
    state_dir = state_dir or new_workspace(spark, "cell-table")
    cell_table = CellTable(spark, state_dir)
    process_new_part_files(
        spark,
        data_dir,
        "cell_kpis",
        state_dir,
        lambda batch: cell_table.merge_loaded(batch.rows),
    )
    process_new_part_files(
        spark,
        data_dir,
        CSV.table,
        state_dir,
        lambda batch: cell_table.merge_exports(batch.rows),
    )
    output_columns = [
        "outcome",
        "arrived_at",
        "enodeb_name",
        "rrc_users",
        "total_gb",
        "call_setup_sr",
    ]
    return cell_table.read().select(*EXPORT_KEY, *output_columns)


@job
def cell_config_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history of each cell's radio settings, with a validity interval for each version.

    Shows whether a change in a cell's KPIs followed a reconfiguration. Returns one row per cell and
    version; reverting to earlier settings creates a new version.
    """
    history = settings_history(read_table(spark, data_dir, "cell_kpis"))
    return store(history, output_dir or new_workspace(spark, "settings-history"))
