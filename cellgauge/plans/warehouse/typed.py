"""Typed tables parsed from raw text records and messages. Invalid values never cause a row to be dropped."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.catalog import job
from cellgauge.feeds import COUNTER_FEEDS, CSV, RECORD_FIELDS
from cellgauge.functions.times import iso_time, period_seconds, format_report_time
from cellgauge.functions.values import counter_value, whole_counter_value
from cellgauge.sinks.batches import store
from cellgauge.sources.counters import read_all_counters
from cellgauge.sources.export_columns import EXPORT_COLUMNS
from cellgauge.sources.messages import (
    decode_counter_fields,
    decode_fields,
    is_feed_topic,
    read_messages,
)
from cellgauge.workspace import new_workspace


def cast_counters(counters: DataFrame) -> DataFrame:
    """Return deduplicated records with parsed timestamps and each value as both a double and an integer."""
    return counters.select(
        "family",
        "record_id",
        "sender",
        "meas_obj_ldn",
        "kpi_name",
        iso_time("begin_time").alias("begin_at"),
        iso_time("end_time").alias("end_at"),
        period_seconds("gran_period").alias("period_seconds"),
        counter_value("kpi_value").alias("value_double"),
        whole_counter_value("kpi_value").alias("value_int"),
    ).distinct()


def decode_counter_messages(messages: DataFrame, output_dir: str) -> DataFrame:
    """Decode counter topic messages, write them as a typed table and return it.

    Malformed messages are written to the `decode_error=true` partition with their `raw_text`.
    """
    decoded = decode_counter_fields(
        messages.where(is_feed_topic(*COUNTER_FEEDS)), *RECORD_FIELDS
    )
    timestamp_aliases = {"begin_time": "begin_at", "end_time": "end_at"}
    typed_df = decoded.select(
        "topic",
        "msg_partition",
        "msg_offset",
        "decode_error",
        *(
            (
                iso_time(name).alias(timestamp_aliases[name])
                if name in timestamp_aliases
                else name
            )
            for name in RECORD_FIELDS
        ),
        F.when(F.col("decode_error"), F.col("msg_value")).alias("raw_text"),
    )
    return store(typed_df, output_dir, "decode_error")


def decode_cell_messages(
    messages: DataFrame, columns: Collection[str] | None = None
) -> DataFrame:
    """Decode cell topic messages into the `cell_kpis` schema, optionally limited to `columns`.

    Malformed messages are skipped, and fields of the wrong type become null.
    """
    selected_columns = [
        column for column in EXPORT_COLUMNS if columns is None or column.name in columns
    ]
    string_fields = {
        column.name: column.header
        for column in selected_columns
        if column.type == "string"
    }
    numeric_fields = {
        column.name: column.header
        for column in selected_columns
        if column.type != "string"
    }
    # Offsets are only unique within a partition, so add a hashed per-partition base to avoid row ID collisions.
    base_row_id = F.when(
        F.col("msg_partition").isNotNull(), F.shiftright(F.xxhash64("msg_partition"), 1)
    ).otherwise(0)
    select_exprs = [
        (
            f"IF({name} = rint({name}), try_cast({name} AS int), NULL) AS {name}"
            if data_type == "int"
            else name
        )
        for name, data_type, _ in selected_columns
    ]
    return (
        decode_fields(
            messages.where(is_feed_topic(CSV)),
            string_fields,
            numeric_fields,
            strict=True,
        )
        .where(~F.col("decode_error"))
        .withColumn("row_id", base_row_id + F.col("msg_offset"))
        .withColumn("report_time", format_report_time(iso_time("report_time")))
        .selectExpr("row_id", "sent_at AS arrived_at", *select_exprs)
    )


@job
def typed_counter_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one typed table from the text records of the radio and hardware feeds.

    Saves analysts from parsing timestamps and values. Returns one row per record: replays are
    deduplicated, corrections are kept, and unparseable values become null.
    """
    typed_df = cast_counters(read_all_counters(spark, data_dir))
    return store(typed_df, output_dir or new_workspace(spark, "typed-counters"))


@job
def message_decode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the three counter topics into one typed table, quarantining malformed messages.

    Returns one row per message. All decoded fields of a truncated message are null, since a partial
    record could be mistaken for a complete one.
    """
    decoded = decode_counter_messages(
        read_messages(spark, data_dir), output_dir or new_workspace(spark, "decoded")
    )
    return decoded.drop("msg_partition", "raw_text")


@job
def cell_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the cell topic into rows with the `cell_kpis` schema.

    Saving the result as `cell_kpis` lets every cell panel and model run on the topic's data, regardless
    of the producer. Returns one row per message that is a complete JSON object.
    """
    return decode_cell_messages(read_messages(spark, data_dir))
