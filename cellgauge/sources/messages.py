"""Serialization and deserialization of JSON message payloads."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellgauge.feeds import CSV, FEEDS, RECORD_FIELDS, Feed
from cellgauge.functions.jsontext import (
    variant_to_double,
    to_json_object,
    variant_to_string,
    parse_object,
)
from cellgauge.functions.values import counter_value, lookup, whole_counter_value
from cellgauge.operators.frames import spread, with_columns_evaluated_once
from cellgauge.sources.cells import CLEAN_COLUMNS, CLEAN_SCHEMA
from cellgauge.sources.export_columns import HEADERS
from cellgauge.sources.tables import read_table


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic messages from `data_dir`, distributed across all cores for parsing."""
    return spread(read_table(spark, data_dir, "topic_messages"), "msg_offset")


def is_feed_topic(*feeds: Feed) -> Column:
    """Return whether a message's topic belongs to one of the given feeds."""
    return F.col("topic").isin([feed.topic for feed in feeds])


def encode_counter_message(feed: Feed) -> Column:
    """Serialize the feed's fields of a raw counter record to JSON, with the value as a JSON number."""
    fields = {field: F.col(column) for column, field in feed.message_fields.items()}
    parse_value = whole_counter_value if feed.whole_values else counter_value
    return to_json_object(
        fields | {RECORD_FIELDS["kpi_value"]: parse_value("kpi_value")}
    )


def encode_cell_message() -> Column:
    """Serialize a cleaned export row to JSON, using the CSV header names as keys."""
    return to_json_object({HEADERS[name]: F.col(name) for name in CLEAN_COLUMNS})


def parse_published_records(
    messages_df: DataFrame, feed: Feed, *passthrough_cols: str
) -> DataFrame:
    """Parse messages written by this library, returning `topic`, the typed payload fields and `passthrough_cols`."""
    if feed is CSV:
        columns = [
            (c.name, HEADERS[c.name], c.dataType.simpleString())
            for c in StructType.fromDDL(CLEAN_SCHEMA)
        ]
    else:
        types = {"kpi_value": "int" if feed.whole_values else "double"}
        columns = [
            (name, field, types.get(name, "string"))
            for name, field in feed.message_fields.items()
        ]
    payload = F.from_json(
        "msg_value",
        ", ".join(f"`{field}` {data_type}" for _, field, data_type in columns),
    )
    decoded_df = with_columns_evaluated_once(messages_df, content=payload).select(
        "topic", "content.*", *passthrough_cols
    )
    return decoded_df.toDF(
        "topic", *(name for name, _, _ in columns), *passthrough_cols
    )


def decode_fields(
    messages_df: DataFrame,
    string_fields: Mapping[str, str],
    numeric_fields: Mapping[str, str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Extract a column from `msg_value` for each `column: field` mapping, and add a `decode_error` flag.

    Messages are untrusted. A payload that is not a single complete JSON object is flagged as an error,
    and all its extracted columns are null. A field in `numeric_fields` is null unless it holds a JSON
    number. A non-string value in `string_fields` is returned as JSON text, or as null if `strict` is set.
    """
    numeric_fields = numeric_fields or {}
    payload = F.col("_content")
    variant_fields = (
        [*string_fields.values(), *numeric_fields.values()]
        if strict
        else list(numeric_fields.values())
    )
    parsed = parse_object(
        "msg_value", [] if strict else list(string_fields.values()), variant_fields
    )
    columns = {
        "decode_error": payload.isNull(),
        **{
            column: variant_to_string(payload[field]) if strict else payload[field]
            for column, field in string_fields.items()
        },
        **{
            column: variant_to_double(payload[field])
            for column, field in numeric_fields.items()
        },
    }
    return (
        with_columns_evaluated_once(messages_df, _content=parsed)
        .withColumns(columns)
        .drop("_content")
    )


def decode_counter_fields(messages_df: DataFrame, *columns: str) -> DataFrame:
    """Extract the given counter record columns using `decode_fields`."""
    fields = {column: RECORD_FIELDS[column] for column in columns}
    numeric_fields = (
        {"kpi_value": fields.pop("kpi_value")} if "kpi_value" in fields else None
    )
    return decode_fields(messages_df, fields, numeric_fields)


def with_index_name(messages_df: DataFrame) -> DataFrame:
    """Add the `index_name` that each message's topic is routed to, dropping messages from unknown topics."""
    index_by_topic = {feed.topic: feed.index for feed in FEEDS}
    return messages_df.where(is_feed_topic(*FEEDS)).withColumn(
        "index_name", lookup("topic", index_by_topic)
    )


def time_field() -> Column:
    """Return the name of the event time field for each row's topic."""
    return lookup("topic", {feed.topic: feed.time_field for feed in FEEDS})
