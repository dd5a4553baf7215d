"""Deduplicate at-least-once message streams by topic and value."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellgauge.catalog import job
from cellgauge.feeds import FEEDS
from cellgauge.sources.messages import is_feed_topic
from cellgauge.sources.tables import stream_table
from cellgauge.sources.topics import MESSAGE_SCHEMA
from cellgauge.streaming.queries import start
from cellgauge.workspace import new_workspace


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate the non-null messages of the four feed topics by topic and value, with no time limit.

    The state holds one 32-byte digest per distinct message.
    """
    feed_messages = messages.where(
        is_feed_topic(*FEEDS) & F.col("msg_value").isNotNull()
    )
    hashed = feed_messages.withColumn(
        "digest", F.unhex(F.sha2(F.concat_ws(" ", "topic", "msg_value"), 256))
    )
    return (
        hashed.mapInArrow(_deduplicate_within_batches, hashed.schema)
        .dropDuplicates(["digest"])
        .drop("digest")
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop duplicates within each Arrow batch.

    Streaming `dropDuplicates` does no partial aggregation before its shuffle, so a heavily repeated
    value would otherwise skew a single task.
    """
    for batch in batches:
        yield batch.take(pc.index_in(pc.unique(batch["digest"]), batch["digest"]))


def start_dedup(
    messages: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each distinct message, with its key and value, exactly once to a Parquet directory."""
    writer = (
        deduplicate_messages(messages)
        .writeStream.format("parquet")
        .option("path", output_dir)
    )
    return start(writer, checkpoint_dir, interval)


@job
def stream_message_dedup(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Deduplicate the message stream by topic and value, and list the retained messages.

    Producer retries create duplicates that are double-counted downstream. Returns one row per topic
    and distinct value, with the offset of the retained message.
    """
    state_dir = state_dir or new_workspace(spark, "dedup")
    messages = stream_table(spark, data_dir, "topic_messages")
    start_dedup(
        messages, f"{state_dir}/messages", f"{state_dir}/checkpoint"
    ).awaitTermination()
    deduplicated = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{state_dir}/messages")
    return deduplicated.select(
        "topic",
        F.md5("msg_value").alias("value_md5"),
        F.octet_length("msg_value").cast("bigint").alias("value_bytes"),
        "msg_offset",
    )
