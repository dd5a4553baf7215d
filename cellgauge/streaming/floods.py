"""Detect heavy-hitter nodes in the counter stream using a fixed-size summary."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellgauge.catalog import job
from cellgauge.operators.frames import union_all
from cellgauge.sinks.snapshots import SnapshotTable
from cellgauge.streaming.live import LiveView
from cellgauge.streaming.queries import Batch, start_foreach_batch
from cellgauge.workspace import cached


class HeavyHitterNodes(LiveView):
    """Reports every node with at least `share` of all rows, and none below three quarters of that threshold.

    The state is a Misra-Gries summary, merged per batch as in Agarwal et al., "Mergeable Summaries"
    (2012): keep the top counts and subtract the smallest of them from each. A node's true count is
    between `weight` and `weight + undercount`, where `undercount` is at most `total_rows / counters`.
    """

    SCHEMA = "node_id string, weight bigint, undercount bigint, total_rows bigint"

    def __init__(self, spark: SparkSession, path: str, share: float = 0.01):
        super().__init__(spark, path)
        self.share = share
        self.counters = math.ceil(4 / share)
        self.summary = SnapshotTable(spark, f"{path}/summary", self.SCHEMA)

    def start(
        self, df: DataFrame, checkpoint_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        nodes = df.select("node_id").where(F.col("node_id").isNotNull())
        return start_foreach_batch(nodes, self._merge, checkpoint_dir, interval)

    def read(self) -> DataFrame:
        upper_bound = F.col("weight") + F.col("undercount")
        return (
            self.summary.read()
            .where(upper_bound / F.col("total_rows") >= self.share)
            .select("node_id", upper_bound.alias("estimated_rows"), "total_rows")
        )

    def _merge(self, batch: Batch) -> None:
        if self.summary.last_label() == batch.label:
            return
        increments = batch.rows.withColumns({"weight": F.lit(1), "new_rows": F.lit(1)})
        sums = [
            F.sum(name).alias(name)
            for name in ("weight", "new_rows", "undercount", "total_rows")
        ]
        with cached(
            union_all([increments, self.summary.read()])
            .groupBy("node_id")
            .agg(*sums)
            .fillna(0)
        ) as merged:
            top_nodes = merged.orderBy(F.desc("weight"), "node_id").limit(self.counters)
            node_count, total_rows, undercount = merged.agg(
                F.count("*"),
                F.sum("new_rows") + F.max("total_rows"),
                F.max("undercount"),
            ).first()
            if not node_count:
                return
            decrement = (
                top_nodes.agg(F.min("weight")).first()[0]
                if node_count > self.counters
                else 0
            )
            updated_columns = {
                "weight": F.col("weight") - decrement,
                "undercount": F.lit(undercount + decrement).cast("bigint"),
                "total_rows": F.lit(total_rows).cast("bigint"),
            }
            self.summary.replace(
                top_nodes.withColumns(updated_columns), label=batch.label
            )


@job
def approx_busiest_nodes(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    share: float = 0.01,
) -> DataFrame:
    """Find nodes that send at least a given share of all radio counters, using a fixed-size summary.

    Returns one row per detected node. The estimate never undercounts, and overcounts by at most
    `share / 4` of all rows.
    """
    return HeavyHitterNodes.of_table(
        spark, data_dir, "radio_counters", state_dir, share=share
    )
