"""End-to-end pipeline from landed files through topics to indices."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.catalog import job
from cellgauge.feeds import FEEDS, FEEDS_BY_NAME
from cellgauge.sources.landing import Landing
from cellgauge.streaming.intakes import RAW_INTAKES, Intake
from cellgauge.streaming.publisher import Outputs, publish
from cellgauge.streaming.router import read_indices, start_router
from cellgauge.workspace import new_workspace


def load_indices(
    spark: SparkSession,
    landings: Mapping[Intake, Landing],
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Publish new files from the given landing directories, route the messages, and return all stored documents."""
    outputs = Outputs.under(output_dir)
    index_dir = f"{output_dir}/indices"
    publish(spark, landings, outputs, checkpoint_dir, files_per_batch)
    messages = outputs.topics.subscribe(spark, [feed.topic for feed in FEEDS])
    start_router(messages, index_dir, f"{checkpoint_dir}/router").awaitTermination()
    return read_indices(spark, index_dir)


def compute_control_totals(documents: DataFrame) -> DataFrame:
    """Return document counts and value sums per index and day, for load reconciliation.

    The control value is `kpiValue` for a counter and total traffic for an export row.
    """
    value = F.col("control_value")
    return documents.groupBy("index_name", "event_day").agg(
        F.count("*").alias("documents"),
        F.count(value).alias("valued"),
        F.sum(value).alias("value_sum"),
    )


@job
def all_feeds_to_indices(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    feeds: Collection[str] = tuple(FEEDS_BY_NAME),
) -> DataFrame:
    """Load the selected feeds from landed files through their topics into their indices.

    Each counter value in an accepted file and each CSV data line produces exactly one document.
    Returns control totals to verify this, with one row per index and day.
    """
    state_dir = state_dir or new_workspace(spark, "all-feeds")
    intakes = [RAW_INTAKES[FEEDS_BY_NAME[name]] for name in feeds]
    landings = {intake: intake.landing_in(data_dir) for intake in intakes}
    return compute_control_totals(
        load_indices(spark, landings, state_dir, f"{state_dir}/checkpoints")
    )
