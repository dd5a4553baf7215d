"""Streaming view of the latest value per board and counter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellgauge.catalog import job
from cellgauge.functions.values import all_non_empty, counter_value
from cellgauge.operators.ranking import latest_per_key
from cellgauge.sinks.snapshots import SnapshotTable
from cellgauge.sources.counters import BOARD, LOAD_ORDER, filter_valid_records
from cellgauge.streaming.live import LiveView
from cellgauge.streaming.queries import Batch, start_foreach_batch

_COUNTER_KEYS = [*BOARD, "kpi_name"]
_RECENCY_ORDER = ["begin_at", *LOAD_ORDER]


class HardwareStatus(LiveView):
    """Upsert the latest value per counter, applying corrections to the latest period and ignoring older periods."""

    SCHEMA = (
        "local_dn string, meas_obj_ldn string, kpi_name string, "
        "begin_at timestamp, arrived_at timestamp, record_id bigint, value double"
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = SnapshotTable(spark, f"{path}/status", self.SCHEMA)

    def start(
        self, stream_df: DataFrame, checkpoint_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        valid_df = filter_valid_records(
            stream_df.where(all_non_empty(*_COUNTER_KEYS)), counter_value("kpi_value")
        )
        return start_foreach_batch(
            valid_df.select(*self.table.schema.names),
            self._merge,
            checkpoint_dir,
            interval,
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            *_COUNTER_KEYS, "begin_at", F.col("value").alias("kpi_value"), "record_id"
        )

    def _merge(self, batch: Batch) -> None:
        self.table.merge(
            batch.rows,
            lambda df: latest_per_key(
                df, _COUNTER_KEYS, _RECENCY_ORDER, [*_RECENCY_ORDER, "value"]
            ),
        )


@job
def stream_hardware_status(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Maintain a status table with the latest value per board and counter.

    Dashboards can query it without scanning the history. Returns one row per board and counter.
    """
    return HardwareStatus.of_table(spark, data_dir, "hardware_counters", state_dir)
