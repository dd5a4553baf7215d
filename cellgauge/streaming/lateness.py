"""Route late-arriving counters to a separate output using per-node high-water marks."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellgauge.catalog import job
from cellgauge.functions.times import (
    SECONDS_PER_HOUR,
    iso_time,
    period_index,
    add_seconds,
    seconds_between,
)
from cellgauge.operators.frames import union_all, with_columns_evaluated_once
from cellgauge.operators.ranking import latest_per_key
from cellgauge.operators.windows import MergeableAggregate, with_preceding_aggregates
from cellgauge.sinks.batches import BatchLog
from cellgauge.sinks.snapshots import MergingLog, SnapshotTable
from cellgauge.sources.tables import SCHEMAS
from cellgauge.streaming.live import LiveView, find_out_of_order_state
from cellgauge.streaming.queries import Batch, start_foreach_batch
from cellgauge.workspace import cached, truncate_lineage, run_concurrently

logger = logging.getLogger(__name__)

_LOAD_KEYS = ["node_id", "arrived_at"]
_PERIOD_KEYS = [*_LOAD_KEYS, "begin_time"]


class _TimelyRecords(BatchLog):
    """Records stored as on time, excluding those reclassified as late after an out-of-order load."""

    def __init__(self, spark: SparkSession, path: str, late_log: BatchLog):
        super().__init__(spark, path, SCHEMAS["radio_counters"])
        self.late = late_log

    def read(self) -> DataFrame:
        late_periods = self.late.read().select(*_PERIOD_KEYS).distinct()
        return (
            super()
            .read()
            .join(late_periods, _PERIOD_KEYS, "left_anti")
            .select(*self.schema.names)
        )


class LateRecords(LiveView):
    """Splits radio counters into `late` and `timely` outputs.

    A record is late if its period begins more than `grace_seconds` before its node's high-water mark:
    the latest period among the node's earlier arrivals. Spark's watermark is unsuitable because it is
    global and advances only between batches. A record with no node or an unparseable timestamp is
    never late, so every record ends up in one of the two outputs.

    Arrival order comes from the row itself, regardless of batch boundaries. An out-of-order load can
    only raise the high-water mark of its node's later loads, whose records are then re-evaluated.
    """

    # Each node's last load: its latest period and the preceding high-water mark. The next batch may
    # contain more rows with the same arrival time, and these must not be compared with each other.
    STATE_SCHEMA = (
        "node_id string, arrived_at timestamp, newest timestamp, high_water timestamp"
    )
    LATE_SCHEMA = (
        f"{SCHEMAS['radio_counters']}, begin_at timestamp, high_water timestamp"
    )

    def __init__(
        self, spark: SparkSession, path: str, grace_seconds: int = SECONDS_PER_HOUR
    ):
        super().__init__(spark, path)
        self.grace_seconds = grace_seconds
        self.nodes = SnapshotTable(spark, f"{path}/nodes", self.STATE_SCHEMA)
        self.history = MergingLog(
            spark, f"{path}/loads", self.STATE_SCHEMA, _aggregate_load_maxima
        )
        self.late = BatchLog(spark, f"{path}/late", self.LATE_SCHEMA)
        self.timely = _TimelyRecords(spark, f"{path}/timely", self.late)

    def start(
        self, df: DataFrame, checkpoint_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        return start_foreach_batch(df, self._divert, checkpoint_dir, interval)

    def read(self) -> DataFrame:
        records = (
            self.late.read().select("record_id", *_LOAD_KEYS, "begin_at").distinct()
        )
        lag_seconds = seconds_between("begin_at", "high_water").alias("behind_seconds")
        late_records = records.join(
            _aggregate_load_maxima(self.history.read()), _LOAD_KEYS
        )
        return late_records.select(
            "record_id", "node_id", "begin_at", "high_water", lag_seconds
        )

    def _divert(self, batch: Batch) -> None:
        # The state is committed last, so if it includes this batch, all outputs do too.
        if self.nodes.last_label() == batch.label:
            return
        nodes = self.nodes.read()
        periods = truncate_lineage(_get_load_periods(batch.rows))
        out_of_order_nodes = (
            find_out_of_order_state(nodes, periods, ["node_id"], "arrived_at")
            if self.nodes.exists()
            else nodes
        )
        replayed = self.history.read().join(out_of_order_nodes, "node_id", "left_semi")
        loads = truncate_lineage(
            _with_high_water_mark(
                [periods.withColumnRenamed("begin_at", "newest"), nodes, replayed]
            )
        )
        to_recheck = self.timely.read().join(
            loads.join(out_of_order_nodes, "node_id", "left_semi"), _LOAD_KEYS
        )
        reclassified = with_columns_evaluated_once(
            to_recheck, begin_at=iso_time("begin_time")
        ).where(self._is_late())

        with cached(
            periods.join(loads, _LOAD_KEYS).where(self._is_late())
        ) as late_periods:
            # Counting materializes the cache, so Spark knows its size and can broadcast it if small, avoiding a shuffle.
            logger.info(
                "Batch %d: %d periods came late", batch.number, late_periods.count()
            )
            run_concurrently(
                self.spark,
                lambda: self.late.append(
                    union_all(
                        [batch.rows.join(late_periods, _PERIOD_KEYS), reclassified]
                    ),
                    batch.label,
                ),
                lambda: self.timely.append(
                    batch.rows.join(late_periods, _PERIOD_KEYS, "left_anti"),
                    batch.label,
                ),
                lambda: self.history.append(
                    loads.join(replayed, loads.columns, "left_anti"), batch.label
                ),
            )
        last_loads = latest_per_key(
            loads, ["node_id"], ["arrived_at"], ["arrived_at", "newest", "high_water"]
        )
        self.nodes.replace(last_loads, label=batch.label)

    def _is_late(self) -> Column:
        return add_seconds("begin_at", self.grace_seconds) < F.col("high_water")


def _aggregate_load_maxima(loads: DataFrame) -> DataFrame:
    return loads.groupBy(*_LOAD_KEYS).agg(
        F.max("newest").alias("newest"), F.max("high_water").alias("high_water")
    )


def _with_high_water_mark(load_dfs: list[DataFrame]) -> DataFrame:
    """Return one row per node and arrival time with its high-water mark, in the state schema."""
    loads = _aggregate_load_maxima(union_all(load_dfs))
    running_max = MergeableAggregate(F.max, F.greatest("newest", "high_water"))
    with_prior_max = with_preceding_aggregates(
        loads,
        ["node_id"],
        period_index("arrived_at", SECONDS_PER_HOUR),
        ["arrived_at"],
        earlier=running_max,
    )
    return with_prior_max.select(
        *_LOAD_KEYS, "newest", F.greatest("high_water", "earlier").alias("high_water")
    )


def _get_load_periods(records: DataFrame) -> DataFrame:
    """Return each load's distinct periods. Records with the same load and period need only one lateness check."""
    raw_periods = (
        records.where(F.col("node_id").isNotNull()).select(*_PERIOD_KEYS).distinct()
    )
    return with_columns_evaluated_once(
        raw_periods, begin_at=iso_time("begin_time")
    ).where(F.col("begin_at").isNotNull())


@job
def stream_late_records(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    grace_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Separate radio counters that arrive late for their node, so that closed hours can be refreshed.

    Late and on-time records go to separate tables. Returns one row per late record, with its lag
    behind the node's high-water mark.
    """
    return LateRecords.of_table(
        spark, data_dir, "radio_counters", state_dir, grace_seconds=grace_seconds
    )
