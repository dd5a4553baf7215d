"""Restart drill to verify that a mid-run failure causes no data loss or duplicates on a cluster's storage."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.catalog import job
from cellgauge.feeds import COUNTER_FEEDS, RECORD_FIELDS
from cellgauge.functions.times import timestamp_literal
from cellgauge.operators.frames import union_all
from cellgauge.sources.staged import STAGED_TABLE
from cellgauge.sources.tables import read_table, table_path
from cellgauge.sources.topics import FolderTopics
from cellgauge.streaming.intakes import STAGED_INTAKES
from cellgauge.streaming.publisher import Outputs, publish
from cellgauge.workspace import new_workspace

_PLANNED_STOP_MESSAGE = "Planned stop of the restart drill"


class FaultInjectingTopics(FolderTopics):
    """Topics that fail the publisher after a batch is written but before it is committed."""

    def publish(self, messages: DataFrame, topic: str, label: str) -> None:
        super().publish(messages, topic, label)
        raise InterruptedError(_PLANNED_STOP_MESSAGE)


def run_restart_drill(
    staged: DataFrame, workspace: str, stop_at: datetime
) -> DataFrame:
    """Run the staged-file publishers three times with the same checkpoints and return all published messages.

    The first run reads the files that arrived before `stop_at` and fails mid-batch. The second sees
    all files and must replay that batch. The third finds no new data.
    """
    spark = staged.sparkSession
    landing_path = table_path(workspace, STAGED_TABLE)
    landings = {
        intake: intake.landing_in(workspace) for intake in STAGED_INTAKES.values()
    }
    outputs = Outputs.under(workspace)
    checkpoint_dir = f"{workspace}/checkpoints"
    arrived_before_stop = F.col("arrived_at") < timestamp_literal(stop_at)

    staged.where(arrived_before_stop).write.parquet(landing_path)
    try:
        publish(
            spark,
            landings,
            replace(outputs, topics=FaultInjectingTopics(outputs.topics.path)),
            checkpoint_dir,
        )
    except StreamingQueryException as error:
        if _PLANNED_STOP_MESSAGE not in str(error):
            raise
    staged.where(~arrived_before_stop).write.mode("append").parquet(landing_path)
    publish(spark, landings, outputs, checkpoint_dir)
    publish(spark, landings, outputs, checkpoint_dir)
    return union_all(outputs.topics.read(spark, feed.topic) for feed in COUNTER_FEEDS)


@job
def feed_restart_recovery(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime = datetime(2025, 3, 8, tzinfo=UTC),
) -> DataFrame:
    """Interrupt and restart the staged-file publishers, then count the messages per delivered file.

    Run this before using a new file system for checkpoints: the counts must match those of an
    uninterrupted run. The injected failure appears in the log as a failed query.
    """
    messages = run_restart_drill(
        read_table(spark, data_dir, STAGED_TABLE),
        new_workspace(spark, "drill"),
        stop_at,
    )
    kpi_name = F.get_json_object("msg_value", f"$.{RECORD_FIELDS['kpi_name']}")
    return messages.groupBy(F.col("msg_partition").alias("file_id"), "topic").agg(
        F.count("*").alias("messages"), F.count_distinct(kpi_name).alias("kpi_names")
    )
