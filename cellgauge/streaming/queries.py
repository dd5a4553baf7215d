"""Start streaming queries and label their micro-batches for idempotent replay."""

import json
from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cellgauge.sinks.folders import Location
from cellgauge.sources.tables import stream_table
from cellgauge.workspace import run_concurrently


class Batch(NamedTuple):
    """A micro-batch whose label is stable across replays and unique across streams."""

    rows: DataFrame
    number: int
    label: str


class CheckpointProgress:
    """Reads batch progress from a query's checkpoint."""

    def __init__(self, spark: SparkSession, checkpoint_dir: str):
        self.folder = Location(spark, checkpoint_dir)

    def label(self, batch_id: int) -> str:
        """Build a batch label from the batch ID and the query ID."""
        return f"{batch_id:010d}-{json.loads((self.folder / 'metadata').read_text())['id']}"

    def is_recorded(self, label: str) -> bool:
        """Return whether the label identifies a batch that this query has committed and will never replay."""
        batch_id = int(label.partition("-")[0])
        last_committed_id = max(
            map(int, (self.folder / "commits").names("[0-9]*")), default=-1
        )
        return batch_id <= last_committed_id and label == self.label(batch_id)


def start(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that triggers every `interval`. With no interval, it processes the available data and stops."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def start_foreach_batch(
    df: DataFrame,
    handler: Callable[[Batch], None],
    checkpoint_dir: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each batch to `handler`, which must be idempotent as the last batch may be replayed."""
    progress = CheckpointProgress(df.sparkSession, checkpoint_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(Batch(batch_df, batch_id, progress.label(batch_id)))

    return start(
        df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        checkpoint_dir,
        interval,
    )


def process_new_part_files(
    spark: SparkSession,
    data_dir: str,
    name: str,
    state_dir: str,
    handler: Callable[[Batch], object],
) -> None:
    """Pass a table's unprocessed part files to `handler` in bounded batches, checkpointing under `state_dir`."""
    start_foreach_batch(
        stream_table(spark, data_dir, name), handler, f"{state_dir}/checkpoints/{name}"
    ).awaitTermination()


class RunningQuery(Protocol):
    """A started query and any work that must run alongside it."""

    query: StreamingQuery

    def wait(self) -> object:
        """Block until the query terminates."""


def run_streams(
    spark: SparkSession,
    start_stream: Callable[..., RunningQuery],
    inputs: Iterable,
    keep_running: bool,
) -> list:
    """Start one stream per input, wait for them concurrently, and raise the first failure.

    After a failure, streams that only process a backlog are allowed to finish. With `keep_running`,
    all streams are stopped instead, so that the process exits and can be restarted.
    """
    streams = []

    def start_and_register(item: object) -> None:
        streams.append(start_stream(item))

    def stop_all() -> None:
        for stream in streams:
            stream.query.stop()

    try:
        run_concurrently(spark, *(partial(start_and_register, item) for item in inputs))
        return run_concurrently(
            spark,
            *(stream.wait for stream in streams),
            on_failure=stop_all if keep_running else None,
        )
    finally:
        stop_all()
