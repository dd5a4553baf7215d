"""Event-time window aggregations over the topics. Reports can arrive days late and still update their windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.catalog import job
from cellgauge.feeds import CSV, HARDWARE
from cellgauge.functions.jsontext import may_contain_any
from cellgauge.functions.times import hour_start, iso_time
from cellgauge.functions.values import or_zero
from cellgauge.operators.frames import with_columns_evaluated_once
from cellgauge.sources.cells import clean_column
from cellgauge.sources.counters import CPU_LOAD
from cellgauge.sources.export_columns import HEADERS
from cellgauge.sources.messages import (
    decode_counter_fields,
    decode_fields,
    is_feed_topic,
)
from cellgauge.streaming.live import MergingView


def _with_event_time(decoded_df: DataFrame, time_col: str) -> DataFrame:
    return with_columns_evaluated_once(decoded_df, event_time=iso_time(time_col)).where(
        F.col("event_time").isNotNull()
    )


class HourlyTraffic(MergingView):
    """Traffic and peak congestion for each base station and hour, from the cell topic."""

    SCHEMA = "hour_start timestamp, enodeb_name string, messages bigint, dl_gb double, ul_gb double, peak_congestion double"

    def prepare(self, df: DataFrame) -> DataFrame:
        decoded_df = decode_fields(
            df.where(is_feed_topic(CSV)),
            {name: HEADERS[name] for name in ("report_time", "enodeb_name")},
            {name: HEADERS[name] for name in ("dl_gb", "ul_gb", "congested_rate")},
        )
        return _with_event_time(decoded_df, "report_time").withColumns(
            {
                "hour_start": hour_start("event_time"),
                "enodeb_name": clean_column("enodeb_name"),
                "messages": F.lit(1),
                "dl_gb": or_zero("dl_gb"),
                "ul_gb": or_zero("ul_gb"),
                "peak_congestion": or_zero("congested_rate"),
            }
        )

    def combine(self, partials_df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("messages", "dl_gb", "ul_gb")]
        return partials_df.groupBy("hour_start", "enodeb_name").agg(
            *sums, F.max("peak_congestion").alias("peak_congestion")
        )


class SlidingCpu(MergingView):
    """Mean and peak CPU load for each managed element over a sliding window, from the hardware topic."""

    SCHEMA = "local_dn string, window_start timestamp, window_end timestamp, samples bigint, sum_cpu double, max_cpu double"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ):
        super().__init__(spark, path)
        self.length, self.slide = length, slide

    def prepare(self, df: DataFrame) -> DataFrame:
        messages_df = df.where(
            is_feed_topic(HARDWARE) & may_contain_any(F.col("msg_value"), CPU_LOAD)
        )
        cpu_load = F.col("kpi_value")
        samples_df = decode_counter_fields(
            messages_df, "local_dn", "begin_time", "kpi_name", "kpi_value"
        ).where(
            (F.col("kpi_name") == CPU_LOAD)
            & F.col("local_dn").isNotNull()
            & cpu_load.isNotNull()
        )
        windowed_df = _with_event_time(samples_df, "begin_time").select(
            "*", F.window("event_time", self.length, self.slide)
        )
        bounds = {
            "window_start": F.col("window.start"),
            "window_end": F.col("window.end"),
        }
        return windowed_df.withColumns(
            bounds | {"samples": F.lit(1), "sum_cpu": cpu_load, "max_cpu": cpu_load}
        )

    def combine(self, partials_df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("samples", "sum_cpu")]
        return partials_df.groupBy("local_dn", "window_start", "window_end").agg(
            *sums, F.max("max_cpu").alias("max_cpu")
        )

    def read(self) -> DataFrame:
        mean_cpu = (F.col("sum_cpu") / F.col("samples")).alias("mean_cpu")
        return (
            super()
            .read()
            .select(
                "local_dn", "window_start", "window_end", "samples", mean_cpu, "max_cpu"
            )
        )


@job
def stream_hourly_traffic(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate hourly traffic and peak congestion per base station from the cell topic.

    A late report updates its event-time hour, however old. Returns one row per hour and station.
    """
    return HourlyTraffic.of_table(spark, data_dir, "topic_messages", state_dir)


@job
def stream_sliding_cpu(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Aggregate CPU load per element from the hardware topic, in one-hour windows sliding every 15 minutes.

    Overlapping windows reveal overloads that tumbling windows would split at the hour boundary.
    Returns one row per element and window.
    """
    return SlidingCpu.of_table(spark, data_dir, "topic_messages", state_dir)
