"""Tests that router and streaming view output is unaffected by micro-batch boundaries, restarts and crashes."""

import hashlib
import json
import random
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from cellgauge.feeds import FEEDS
from cellgauge.sinks.snapshots import list_obsolete_folders
from cellgauge.streaming.aggregates import stream_hourly_traffic, stream_sliding_cpu
from cellgauge.streaming.dedup import stream_message_dedup
from cellgauge.streaming.floods import HeavyHitterNodes, approx_busiest_nodes
from cellgauge.streaming.incidents import CpuIncidents, stream_alert_incidents
from cellgauge.streaming.lateness import LateRecords, stream_late_records
from cellgauge.streaming.loader import load_row_tables
from cellgauge.streaming.overloads import stream_cpu_failure_join
from cellgauge.streaming.sessions import stream_node_sessions
from cellgauge.streaming.status import stream_hardware_status
from tests.support import plain
from tests.support.documents import document
from tests.support.rows import (
    append_part_file,
    assert_same_rows,
    collect_sorted_column,
    run_reference_sql,
    collect_rows,
    read_table_rows,
)
from tests.support.streams import run_incrementally_with_replay

FEEDS_BY_TOPIC = {feed.topic: feed for feed in FEEDS}


def read_ordered_input(
    data_dir: str, table_name: str, order: str
) -> dict[str, list[dict]]:
    rows = sorted(
        read_table_rows(data_dir, table_name),
        key=lambda row: (row["arrived_at"], row["record_id"]),
    )
    if order == "shuffled":
        random.Random(0).shuffle(rows)
    return {table_name: rows[::-1] if order == "reversed" else rows}


@pytest.mark.parametrize(
    "job, tables",
    [
        (stream_hourly_traffic, ["topic_messages"]),
        (stream_sliding_cpu, ["topic_messages"]),
        (stream_node_sessions, ["topic_messages"]),
        (stream_hardware_status, ["hardware_counters"]),
        (stream_cpu_failure_join, ["cell_kpis", "hardware_counters"]),
    ],
)
def test_streaming_jobs_handle_out_of_order_rows(spark, odd_dir, tmp_path, job, tables):
    result = run_incrementally_with_replay(
        spark, job, {name: read_table_rows(odd_dir, name) for name in tables}, tmp_path
    )
    assert_same_rows(result, run_reference_sql(job, odd_dir))


@pytest.mark.parametrize("order", ["as loaded", "reversed", "shuffled"])
def test_incident_open_and_close_notifications_are_emitted_once(
    spark, odd_dir, tmp_path, order
):
    incidents = run_reference_sql(stream_alert_incidents, odd_dir)
    result = run_incrementally_with_replay(
        spark,
        stream_alert_incidents,
        read_ordered_input(odd_dir, "hardware_counters", order),
        tmp_path,
    )
    assert_same_rows(result, incidents)

    def get_event_key(row: dict, event: str) -> tuple:
        return row["local_dn"], row["meas_obj_ldn"], event, row[f"{event}_at"]

    expected_events = Counter(
        get_event_key(row, event)
        for row in incidents
        for event in ("opened", "closed")
        if row[f"{event}_at"]
    )
    emitted, retracted = Counter(), Counter()
    for row in collect_rows(
        CpuIncidents(spark, f"{tmp_path}/state").notifications.read()
    ):
        event, _, is_retraction = row["event"].partition("_")
        (retracted if is_retraction else emitted)[get_event_key(row, event)] += 1
    assert emitted == expected_events + retracted
    assert order != "as loaded" or not retracted


@pytest.mark.parametrize("order", ["as loaded", "reversed", "shuffled"])
def test_every_record_is_classified_as_late_or_on_time(spark, odd_dir, tmp_path, order):
    rows_by_table = read_ordered_input(odd_dir, "radio_counters", order)
    late_rows = run_reference_sql(stream_late_records, odd_dir)
    assert_same_rows(
        run_incrementally_with_replay(
            spark, stream_late_records, rows_by_table, tmp_path
        ),
        late_rows,
    )

    late_ids = {row["record_id"] for row in late_rows}
    view = LateRecords(spark, f"{tmp_path}/state")
    on_time_rows = [
        row
        for row in rows_by_table["radio_counters"]
        if row["record_id"] not in late_ids
    ]
    assert_same_rows(view.timely.read(), on_time_rows)
    assert view.late.read().count() + len(on_time_rows) == len(
        rows_by_table["radio_counters"]
    )


@pytest.mark.parametrize(
    "job, counted",
    [
        (load_row_tables, "sum(row_count) / 2"),
        (stream_hourly_traffic, "sum(messages)"),
    ],
)
def test_backdated_part_file_is_processed_exactly_once(spark, tmp_path, job, counted):
    file_row = {
        "file_name": "a.xml",
        "arrived_at": datetime(2025, 3, 9),
        "body": document(),
    }
    message = {"topic": "csv", "msg_value": '{"Time": "2025-03-09T10:00:00Z"}'}
    for feed in FEEDS:
        append_part_file(tmp_path, feed.table, [])
    for i, days_back in enumerate([0, 30], 1):
        append_part_file(
            tmp_path, "network_xml_files", [file_row | {"file_id": i}], days_back
        )
        append_part_file(
            tmp_path, "topic_messages", [message | {"msg_offset": i}], days_back
        )
        job(spark, str(tmp_path), f"{tmp_path}/state")
    assert (
        job(spark, str(tmp_path), f"{tmp_path}/state").selectExpr(counted).first()[0]
        == 2
    )


def test_backlog_is_fully_processed_in_bounded_batches_with_incremental_writes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cellgauge.sources.tables.BATCH_BYTES_PER_CORE", 1)
    for enodeb_id in range(18):
        payload = json.dumps(
            {"Time": "2025-03-09T10:00:00Z", "eNodeB Name": str(enodeb_id)}
        )
        append_part_file(
            tmp_path, "topic_messages", [{"topic": "csv", "msg_value": payload}]
        )
    assert (
        collect_sorted_column(
            stream_hourly_traffic(spark, str(tmp_path), f"{tmp_path}/state"), "messages"
        )
        == [1] * 18
    )
    row_counts = [
        pq.read_table(part).num_rows
        for part in sorted((tmp_path / "state/parts").glob("*/rows"))
    ]
    assert row_counts == ([1] * 7 + [8]) * 2 + [1, 1]
    assert len(list_obsolete_folders(spark, f"{tmp_path}/state/parts")) == 14


def route_message(message: dict) -> dict:
    feed = FEEDS_BY_TOPIC[message["topic"]]
    payload = plain.parse_strict_json(message["msg_value"])
    is_decoded = isinstance(payload, dict)
    return {
        "kafka_topic": feed.topic,
        "msg_offset": message["msg_offset"],
        "index_name": feed.index,
        "decode_error": not is_decoded,
        "field_count": len(payload) if is_decoded else None,
        "event_time": (
            plain.parse_iso_timestamp(payload.get(feed.time_field))
            if is_decoded
            else None
        ),
        "document": (payload if is_decoded else {"message": message["msg_value"]})
        | {"kafka_topic": feed.topic},
    }


def test_deduplicates_messages_by_topic_and_value(spark, data_dir, tmp_path):
    messages = read_table_rows(data_dir, "topic_messages")
    messages_by_key = plain.group_by(
        (
            message
            for message in messages
            if message["topic"] in FEEDS_BY_TOPIC and message["msg_value"] is not None
        ),
        lambda message: (
            message["topic"],
            hashlib.md5(message["msg_value"].encode()).hexdigest(),
        ),
    )
    deduplicated_rows = collect_rows(
        run_incrementally_with_replay(
            spark, stream_message_dedup, {"topic_messages": messages}, tmp_path
        )
    )
    assert sorted(
        (row["topic"], row["value_md5"]) for row in deduplicated_rows
    ) == sorted(messages_by_key)
    for row in deduplicated_rows:
        size_by_offset = {
            msg["msg_offset"]: len(msg["msg_value"].encode())
            for msg in messages_by_key[row["topic"], row["value_md5"]]
        }
        assert size_by_offset[row["msg_offset"]] == row["value_bytes"]


def generate_high_cardinality_rows(order: str) -> list[dict]:
    """Generate 20,000 rows with far more distinct nodes than the sketch has counters, plus 700 with a null node.

    Some node frequencies are at or just below the reporting thresholds.
    """
    node_counts = {
        "hub": 6000,
        "at 1%": 200,
        "": 250,
        "under 0.5%": 99,
        None: 700,
        "last": 1,
    }
    nodes = list(
        Counter(node_counts | {f"small {i}": 10 for i in range(1345)}).elements()
    )
    if order == "mixed":
        random.Random(1).shuffle(nodes)
    return [{"node_id": node} for node in nodes]


@pytest.mark.parametrize("order", ["in bursts", "mixed"])
def test_detects_heavy_hitters_with_fixed_size_sketch(spark, tmp_path, order):
    rows = generate_high_cardinality_rows(order)
    exact_counts = Counter(row["node_id"] for row in rows)
    heavy_hitters = collect_rows(
        run_incrementally_with_replay(
            spark, approx_busiest_nodes, {"radio_counters": rows}, tmp_path
        )
    )

    assert collect_sorted_column(heavy_hitters, "node_id") == ["", "at 1%", "hub"]
    assert all(row["total_rows"] == 20_000 for row in heavy_hitters)
    assert all(
        0 <= row["estimated_rows"] - exact_counts[row["node_id"]] <= 50
        for row in heavy_hitters
    )
    view = HeavyHitterNodes(spark, f"{tmp_path}/state")
    assert view.summary.read().count() == view.counters
