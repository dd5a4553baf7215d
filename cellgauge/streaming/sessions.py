"""Sessionize messages by sending node or element."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.catalog import job
from cellgauge.feeds import HARDWARE, NETWORK
from cellgauge.functions.times import SECONDS_PER_MINUTE, period_start
from cellgauge.operators.runs import assign_run_numbers
from cellgauge.sources.messages import decode_counter_fields, is_feed_topic
from cellgauge.streaming.live import MergingView

_SENDER_KEYS = ["topic", "sender"]


class SenderSessions(MergingView):
    """Per-sender sessions that end after an inactivity gap longer than `silence_seconds`.

    Spark's session windows need a watermark to emit changes and shuffle all of a sender's messages to
    one task. This view counts messages in tumbling windows (slots) as long as the gap. A slot cannot
    span two sessions, so sessions are runs of slots, and a late message can still merge two sessions.
    """

    SCHEMA = "topic string, sender string, slot timestamp, first_sent timestamp, last_sent timestamp, messages bigint"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        silence_seconds: int = 30 * SECONDS_PER_MINUTE,
    ):
        super().__init__(spark, path)
        self.silence_seconds = silence_seconds

    def prepare(self, df: DataFrame) -> DataFrame:
        messages = df.where(is_feed_topic(NETWORK, HARDWARE))
        sender = F.when(
            F.col("topic") == NETWORK.topic, F.col(NETWORK.sender)
        ).otherwise(F.col(HARDWARE.sender))
        return (
            decode_counter_fields(messages, NETWORK.sender, HARDWARE.sender)
            .withColumns(
                {
                    "sender": sender,
                    "slot": period_start("sent_at", self.silence_seconds),
                }
            )
            .where(F.col("sender").isNotNull())
            .withColumns(
                {
                    "first_sent": F.col("sent_at"),
                    "last_sent": F.col("sent_at"),
                    "messages": F.lit(1),
                }
            )
        )

    def combine(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy(*_SENDER_KEYS, "slot").agg(*_session_aggregates())

    def read(self) -> DataFrame:
        slots = assign_run_numbers(
            super().read(),
            _SENDER_KEYS,
            "first_sent",
            "last_sent",
            max_gap_seconds=self.silence_seconds,
        )
        return (
            slots.groupBy(*_SENDER_KEYS, "run_no")
            .agg(*_session_aggregates())
            .drop("run_no")
        )


def _session_aggregates() -> list[Column]:
    agg_funcs = {"first_sent": F.min, "last_sent": F.max, "messages": F.sum}
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


@job
def stream_node_sessions(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    silence_seconds: int = 30 * SECONDS_PER_MINUTE,
) -> DataFrame:
    """Track the activity sessions of each node or element.

    Gaps between sessions indicate an outage of the sender or its link. Returns one row per session,
    including sessions that are still open.
    """
    return SenderSessions.of_table(
        spark, data_dir, "topic_messages", state_dir, silence_seconds=silence_seconds
    )
