"""Track CPU overload incidents with hysteresis: open above one threshold and close below a lower one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellgauge.catalog import job
from cellgauge.functions.times import SECONDS_PER_HOUR, period_index
from cellgauge.functions.values import all_non_empty, number
from cellgauge.operators.frames import union_all
from cellgauge.operators.windows import MergeableAggregate, with_preceding_aggregates
from cellgauge.sinks.batches import BatchLog
from cellgauge.sinks.snapshots import MergingLog, SnapshotTable
from cellgauge.sources.counters import BOARD, CPU_LOAD, LOAD_ORDER, filter_valid_records
from cellgauge.streaming.live import LiveView, find_out_of_order_state
from cellgauge.streaming.queries import Batch, start_foreach_batch
from cellgauge.workspace import truncate_lineage, run_concurrently

_BOARD_DDL = "local_dn string, meas_obj_ldn string"
_ARRIVAL_DDL = "arrival struct<arrived_at: timestamp, record_id: bigint>"
_INCIDENT_DETAILS_DDL = (
    "opened_at timestamp, closed_at timestamp, samples bigint, peak_cpu double"
)
_INCIDENT_COLUMNS = [*BOARD, "opened_at", "closed_at", "samples", "peak_cpu"]
_EVENT_COLUMNS = [*BOARD, "event", "event_at"]


class CpuIncidents(LiveView):
    """Tracks incidents per board and emits one notification whenever an incident opens or closes.

    A sample is accepted only if its period is later than that of every earlier arrival, so duplicates,
    corrections and late samples cannot change past incidents. Arrival order comes from the row itself,
    regardless of batch boundaries. If a sample is processed out of that order, its board is recomputed
    from history, and invalidated events are retracted with `opened_withdrawn` or `closed_withdrawn`.

    The state is a table with one row per board, and each batch is processed with window functions.
    A stateful function would have to buffer and sort all of a board's samples in a single task.
    """

    # `revision` counts a board's recomputations. Only closed incidents of its current revision are valid.
    STATE_SCHEMA = f"{_BOARD_DDL}, revision int, high_water timestamp, {_ARRIVAL_DDL}, {_INCIDENT_DETAILS_DDL}"
    NOTIFICATION_SCHEMA = f"{_BOARD_DDL}, event string, {_INCIDENT_DETAILS_DDL}"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        open_above: float = 80.0,
        close_below: float = 70.0,
    ):
        if close_below > open_above:
            raise ValueError("An incident cannot close above the load that opens it.")
        super().__init__(spark, path)
        self.open_above = open_above
        self.close_below = close_below
        self.boards = SnapshotTable(spark, f"{path}/boards", self.STATE_SCHEMA)
        self.history = MergingLog(
            spark,
            f"{path}/samples",
            f"{_BOARD_DDL}, begin_at timestamp, {_ARRIVAL_DDL}, value double",
        )
        self.closed = MergingLog(
            spark,
            f"{path}/closed",
            f"{_BOARD_DDL}, revision int, {_INCIDENT_DETAILS_DDL}",
        )
        self.notifications = BatchLog(
            spark, f"{path}/notifications", self.NOTIFICATION_SCHEMA
        )

    def start(
        self, df: DataFrame, checkpoint_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        cpu_loads = filter_valid_records(
            df.where((F.col("kpi_name") == CPU_LOAD) & all_non_empty(*BOARD)),
            number("kpi_value"),
        )
        samples = cpu_loads.select(
            *BOARD, "begin_at", F.struct(*LOAD_ORDER).alias("arrival"), "value"
        )
        return start_foreach_batch(samples, self._advance, checkpoint_dir, interval)

    def read(self) -> DataFrame:
        return self._incidents_of(self.boards.read())

    def _incidents_of(self, boards: DataFrame) -> DataFrame:
        closed = self.closed.read().join(boards, [*BOARD, "revision"], "left_semi")
        return union_all([closed, boards.where(F.col("opened_at").isNotNull())]).select(
            *_INCIDENT_COLUMNS
        )

    def _advance(self, batch: Batch) -> None:
        # The state is committed last, so if it includes this batch, all outputs do too.
        if self.boards.last_label() == batch.label:
            return
        boards = self.boards.read()
        out_of_order_boards = (
            find_out_of_order_state(boards, batch.rows, BOARD, "arrival")
            if self.boards.exists()
            else boards
        )
        in_order_boards = boards.join(out_of_order_boards, list(BOARD), "left_anti")
        replayed = self.history.read().join(
            out_of_order_boards, list(BOARD), "left_semi"
        )
        revised_boards = out_of_order_boards.withColumn(
            "revision", F.col("revision") + 1
        )
        revisions = union_all([in_order_boards, revised_boards]).select(
            *BOARD, "revision"
        )
        notified = union_all(
            [
                self._incidents_of(out_of_order_boards),
                in_order_boards.where(F.col("opened_at").isNotNull()),
            ]
        )

        samples = truncate_lineage(
            _filter_in_order_samples(batch.rows.unionByName(replayed), in_order_boards)
        )
        detected = self._incidents(samples, in_order_boards).join(
            revisions, list(BOARD), "left"
        )
        incidents = truncate_lineage(detected.fillna({"revision": 0}))
        is_open = F.col("closed_at").isNull()
        run_concurrently(
            self.spark,
            lambda: self.notifications.append(
                _get_pending_notifications(incidents, notified), batch.label
            ),
            lambda: self.closed.append(incidents.where(~is_open), batch.label),
            lambda: self.history.append(
                samples.join(replayed, [*BOARD, "arrival"], "left_anti"), batch.label
            ),
        )
        partial_states = [
            revisions,
            in_order_boards.select(*BOARD, "high_water", "arrival"),
            samples.select(
                *BOARD,
                F.lit(0).alias("revision"),
                F.col("begin_at").alias("high_water"),
                "arrival",
            ),
            incidents.where(is_open),
        ]
        max_exprs = [
            F.max(name).alias(name)
            for name in self.boards.schema.names
            if name not in BOARD
        ]
        self.boards.replace(
            union_all(partial_states).groupBy(*BOARD).agg(*max_exprs), label=batch.label
        )

    def _incidents(self, samples: DataFrame, boards: DataFrame) -> DataFrame:
        """Return the incidents that these samples open, extend or close.

        Samples below `close_below` split a board's series into segments. Each has at most one incident,
        from its first sample above `open_above` to its end. An open incident is carried over as a
        single sample weighted by its sample count.
        """
        carried_over = boards.where(F.col("opened_at").isNotNull()).select(
            *BOARD,
            F.col("opened_at").alias("begin_at"),
            F.col("peak_cpu").alias("value"),
            "samples",
        )
        value = F.col("value")
        weight = F.coalesce("samples", F.lit(1))
        is_high = value > self.open_above
        is_low = value < self.close_below
        segmented = with_preceding_aggregates(
            union_all([samples, carried_over]),
            BOARD,
            period_index("begin_at", SECONDS_PER_HOUR),
            ["begin_at"],
            stretch=MergeableAggregate(F.max, F.when(is_low, F.col("begin_at"))),
            before=MergeableAggregate(F.sum, weight),
        ).fillna({"before": 0})
        prior_count = F.col("before")
        return (
            segmented.groupBy(*BOARD, "stretch")
            .agg(
                F.min(F.when(is_high, F.col("begin_at"))).alias("opened_at"),
                F.max(F.when(is_low, F.col("begin_at"))).alias("closed_at"),
                (
                    F.max(F.when(~is_low, prior_count + weight))
                    - F.min(F.when(is_high, prior_count))
                ).alias("samples"),
                F.max(value).alias("peak_cpu"),
            )
            .where(F.col("opened_at").isNotNull())
        )


def _filter_in_order_samples(samples: DataFrame, boards: DataFrame) -> DataFrame:
    """Keep samples that arrived before every other sample of their board with the same or a later period.

    The last sample accepted by earlier batches is included with a null value, so it sorts ahead of any duplicate.
    """
    last_accepted = boards.select(
        *BOARD, F.col("high_water").alias("begin_at"), "arrival"
    )
    first_per_period = (
        union_all([samples, last_accepted])
        .groupBy(*BOARD, "begin_at")
        .agg(F.min(F.struct("arrival", "value")).alias("first"))
        .select(*BOARD, "begin_at", "first.*")
    )
    with_min_arrival = with_preceding_aggregates(
        first_per_period,
        BOARD,
        -period_index("begin_at", SECONDS_PER_HOUR),
        [F.desc("begin_at")],
        overtaken=MergeableAggregate(F.min, F.col("arrival")),
    )
    is_in_order = F.col("overtaken").isNull() | (F.col("arrival") < F.col("overtaken"))
    return with_min_arrival.where(is_in_order & F.col("value").isNotNull()).select(
        *BOARD, "begin_at", "arrival", "value"
    )


def _get_pending_notifications(incidents: DataFrame, notified: DataFrame) -> DataFrame:
    """Return unsent open and close events, plus retractions of sent events that are no longer valid."""

    def explode_events(df: DataFrame) -> DataFrame:
        event_times = F.create_map(
            F.lit("opened"), "opened_at", F.lit("closed"), "closed_at"
        )
        return df.select(
            *_INCIDENT_COLUMNS, F.explode(event_times).alias("event", "event_at")
        ).where(F.col("event_at").isNotNull())

    current = explode_events(incidents)
    previous = explode_events(notified)
    retractions = previous.join(current, _EVENT_COLUMNS, "left_anti").withColumn(
        "event", F.concat("event", F.lit("_withdrawn"))
    )
    return current.join(previous, _EVENT_COLUMNS, "left_anti").unionByName(retractions)


@job
def stream_alert_incidents(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    open_above: float = 80.0,
    close_below: float = 70.0,
) -> DataFrame:
    """Open and close CPU overload incidents as hardware counters arrive.

    The gap between the two thresholds prevents alert flapping when a board's load hovers around one
    of them. Returns one row per incident; `closed_at` is null while the incident is open.
    """
    thresholds = {"open_above": open_above, "close_below": close_below}
    return CpuIncidents.of_table(
        spark, data_dir, "hardware_counters", state_dir, **thresholds
    )
