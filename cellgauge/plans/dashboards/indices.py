"""Index statistics: document counts over time and the fields available for index patterns."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellgauge.catalog import job
from cellgauge.feeds import FEEDS
from cellgauge.functions.jsontext import extract_field_types, may_contain_any
from cellgauge.functions.times import (
    SECONDS_PER_HOUR,
    hour_start,
    in_range,
    to_utc,
    timestamp_literal,
    iso_time,
    period_index,
)
from cellgauge.operators.frames import with_columns_evaluated_once
from cellgauge.sources.messages import (
    decode_fields,
    read_messages,
    time_field,
    with_index_name,
)
from cellgauge.streaming.router import read_indices, stored_indices
from cellgauge.workspace import truncate_lineage

_MAX_PREFILTER_DATES = 16


def extract_event_times(
    messages: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Derive `index_name` and `event_time` as the router would, for messages that may fall in the range.

    For short ranges, a text prefilter limits parsing to messages containing a date in or near the range.
    """
    first_date = to_utc(start).date() - timedelta(days=1)
    dates = [
        str(first_date + timedelta(days=offset))
        for offset in range((to_utc(end).date() - first_date).days + 2)
    ]
    if len(dates) <= _MAX_PREFILTER_DATES:
        messages = messages.where(may_contain_any(F.col("msg_value"), *dates))
    time_fields = {feed.time_field: feed.time_field for feed in FEEDS}
    raw_event_time = F.coalesce(
        *(F.when(time_field() == name, F.col(name)) for name in time_fields)
    )
    return with_columns_evaluated_once(
        decode_fields(with_index_name(messages), time_fields),
        event_time=iso_time(raw_event_time),
    )


def document_histogram(
    documents: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Count documents per index and hour over [`start`, `end`), filling empty hours with 0."""
    matching_documents = documents.where(in_range("event_time", start, end)).select(
        "index_name",
        hour_start("event_time").alias("hour_start"),
        F.lit(1).alias("documents"),
    )
    hours = F.sequence(
        period_index(timestamp_literal(start), SECONDS_PER_HOUR),
        period_index(timestamp_literal(end), SECONDS_PER_HOUR),
    )
    time_spine = (
        documents.sparkSession.range(1)
        .select(F.explode(F.lit([feed.index for feed in FEEDS])).alias("index_name"))
        .select("index_name", F.explode(hours).alias("hour"))
        .select(
            "index_name",
            F.timestamp_seconds(F.col("hour") * SECONDS_PER_HOUR).alias("hour_start"),
            F.lit(0),
        )
        .where(F.col("hour_start") < timestamp_literal(end))
    )
    return (
        matching_documents.union(time_spine)
        .groupBy("index_name", "hour_start")
        .agg(F.sum("documents").alias("documents"))
    )


def build_field_catalog(messages: DataFrame) -> DataFrame:
    """Count documents per index, top-level field and JSON type."""
    # Append a null sentinel field to each document to count the documents per index in the same pass.
    sentinel_field = F.lit(None).cast("struct<field_name string, json_type string>")
    field_counts = truncate_lineage(
        with_index_name(messages)
        .select(
            "index_name",
            F.inline(F.array_append(extract_field_types("msg_value"), sentinel_field)),
        )
        .groupBy("index_name", "field_name", "json_type")
        .agg(F.count("*").alias("documents"))
    )
    # Small enough to broadcast: one row for each of the four indices.
    index_sizes = field_counts.where(F.col("field_name").isNull()).select(
        "index_name", F.col("documents").alias("index_size")
    )
    type_count = F.count_if(F.col("json_type") != "null").over(
        Window.partitionBy("index_name", "field_name")
    )
    return (
        field_counts.where(F.col("field_name").isNotNull())
        .join(F.broadcast(index_sizes), "index_name")
        .withColumns(
            {
                "coverage": F.col("documents") / F.col("index_size"),
                "type_conflict": type_count > 1,
            }
        )
        .drop("index_size")
    )


@job
def index_time_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 3, 9, 12, tzinfo=UTC),
    end: datetime = datetime(2025, 3, 11, 12, tzinfo=UTC),
) -> DataFrame:
    """Count documents per hour in all four indices over a time range.

    Documents are bucketed by event time, not send time. Returns one row per index and hour; 0 indicates
    a feed outage. If `data_dir` contains `indices`, only the daily partitions in range are read.
    """
    if index_dir := stored_indices(spark, data_dir):
        return document_histogram(
            read_indices(spark, index_dir, start, end), start, end
        )
    return document_histogram(
        extract_event_times(read_messages(spark, data_dir), start, end), start, end
    )


@job
def index_field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types in each index, to set up index patterns and detect schema drift.

    Returns one row per index, field and type. A field with a `type_conflict` cannot be mapped to a single type.
    """
    return build_field_catalog(read_messages(spark, data_dir))
