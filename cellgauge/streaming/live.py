"""Base classes for materialized views maintained by streaming queries."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellgauge.operators.frames import empty_dataframe
from cellgauge.sinks.snapshots import MergingLog
from cellgauge.sources.tables import stream_table
from cellgauge.streaming.queries import Batch, start_foreach_batch
from cellgauge.workspace import truncate_lineage, new_workspace


class LiveView(ABC):
    """A materialized view stored under `path` and maintained by a streaming query."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def start(
        self, df: DataFrame, checkpoint_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query that updates the view."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the view as of the last completed batch."""

    def catch_up(self, df: DataFrame) -> DataFrame:
        """Process the stream's backlog, checkpointing under the view's path, and return the result."""
        self.start(df, f"{self.path}/checkpoint").awaitTermination()
        return self.read()

    @classmethod
    def of_table(
        cls, spark: SparkSession, data_dir: str, name: str, path: str | None, **settings
    ) -> DataFrame:
        """Stream a table's new rows into the view at `path` and return the result. With no path, build a new view."""
        view = cls(spark, path or new_workspace(spark, cls.__name__), **settings)
        return view.catch_up(stream_table(spark, data_dir, name))


def find_out_of_order_state(
    state: DataFrame, batch_df: DataFrame, keys: Sequence[str], arrival_col: str
) -> DataFrame:
    """Return the `state` rows whose key has an earlier `arrival_col` value in the batch than in the state.

    There are usually none. An explicitly empty DataFrame then lets the optimizer eliminate joins with the history.
    """
    earliest = batch_df.groupBy(*keys).agg(F.min(arrival_col).alias("earliest"))
    out_of_order = truncate_lineage(
        state.join(earliest, list(keys))
        .where(F.col("earliest") < F.col(arrival_col))
        .drop("earliest")
    )
    return (
        empty_dataframe(state.sparkSession, out_of_order.schema)
        if out_of_order.isEmpty()
        else out_of_order
    )


class MergingView(LiveView):
    """A merge-on-read view that stores a partial result for each batch, conforming to `SCHEMA`.

    The cost of a batch depends only on its size. The stream is stateless, so it needs no watermark
    and never drops late rows.
    """

    SCHEMA: str

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.parts = MergingLog(spark, f"{path}/parts", self.SCHEMA, self.combine)

    @abstractmethod
    def prepare(self, df: DataFrame) -> DataFrame:
        """Convert input rows to partial results that conform to `SCHEMA`."""

    @abstractmethod
    def combine(self, partials: DataFrame) -> DataFrame:
        """Merge partial results, which may include the output of earlier merges."""

    def start(
        self, df: DataFrame, checkpoint_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        def append_batch(batch: Batch) -> None:
            self.parts.append(self.prepare(batch.rows), batch.label)

        return start_foreach_batch(df, append_batch, checkpoint_dir, interval)

    def read(self) -> DataFrame:
        return self.combine(self.parts.read())
