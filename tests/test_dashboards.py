"""Tests for dashboard panel filters, inputs and approximation error bounds."""

import bisect
import math
from datetime import datetime

from cellgauge.plans.dashboards.cells import erab_fail_traffic, top_enodeb_users
from cellgauge.plans.dashboards.estimates import (
    approx_distinct_objects,
    approx_throughput_percentiles,
)
from cellgauge.plans.dashboards.hardware import get_filter_options, hardware_health
from cellgauge.plans.dashboards.indices import document_histogram, extract_event_times
from cellgauge.plans.warehouse.typed import cell_message_decode
from cellgauge.sources.export_columns import EXPORT_COLUMNS
from tests.support import plain
from tests.support.rows import (
    assert_same_rows,
    create_dataframe,
    run_reference_sql,
    collect_rows,
    read_table_rows,
)

START = datetime(2025, 3, 10, 22)
END = datetime(2025, 3, 11, 1)


def test_cell_panels_apply_time_range_and_limit(spark, odd_dir):
    rows_in_range = [
        row
        for row in run_reference_sql(erab_fail_traffic, odd_dir)
        if START <= row["hour_start"] < END
    ]
    assert_same_rows(erab_fail_traffic(spark, odd_dir, START, END), rows_in_range)
    top_two = [
        row
        for row in run_reference_sql(top_enodeb_users, odd_dir)
        if row["rank_no"] <= 2
    ]
    assert_same_rows(top_enodeb_users(spark, odd_dir, count=2), top_two)


def test_hardware_health_applies_dashboard_filters(spark, odd_dir):
    element = "ME=METROHUB_100001"
    counter = "Icmp.Errors"
    expected = [
        row
        for row in run_reference_sql(hardware_health, odd_dir)
        if START <= row["hour_start"] < END
        and (row["local_dn"], row["kpi_name"]) == (element, counter)
    ]
    assert expected
    assert_same_rows(
        hardware_health(spark, odd_dir, START, END, [counter], [element]), expected
    )


def test_selection_filters_options_of_other_controls_only(spark):
    boards = [("a", "Slot=1", "Cpu"), ("b", "Slot=2", "Mem"), (None, "Slot=1", "")]
    rows = [
        dict(zip(("local_dn", "meas_obj_ldn", "kpi_name"), board)) for board in boards
    ]
    options = collect_rows(
        get_filter_options(
            create_dataframe(spark, "hardware_counters", rows),
            {"meas_obj_ldn": ["Slot=1"]},
        )
    )
    assert sorted(tuple(option.values()) for option in options) == [
        ("kpi_name", "", 1, False),
        ("kpi_name", "Cpu", 1, False),
        ("local_dn", "a", 1, False),
        ("meas_obj_ldn", "Slot=1", 2, True),
        ("meas_obj_ldn", "Slot=2", 1, False),
    ]


def test_histogram_range_supports_partial_hours(spark):
    time_strings = ["10:29:59Z", "10:30:00Z", "13:14:59+01:00", "12:15:00Z"]
    rows = [
        {"topic": "csv", "msg_value": f'{{"Time":"2025-03-09T{time_string}"}}'}
        for time_string in time_strings
    ]
    start = datetime(2025, 3, 9, 10, 30)
    end = datetime(2025, 3, 9, 12, 15)
    documents_df = extract_event_times(
        create_dataframe(spark, "topic_messages", rows), start, end
    )
    histogram_df = document_histogram(documents_df, start, end).where(
        "index_name = 'filescsv'"
    )
    assert {
        row["hour_start"].hour: row["documents"] for row in collect_rows(histogram_df)
    } == {10: 1, 11: 0, 12: 1}


def test_decodes_cell_messages_from_any_producer(spark, data_dir):
    def cast_value(value, data_type: str):
        is_number = type(value) in (int, float)
        if data_type == "int":
            return (
                plain.int32_or_none(int(value))
                if is_number and value == int(value)
                else None
            )
        return value if data_type == "string" or is_number else None

    expected = [
        {"row_id": message["msg_offset"], "arrived_at": message["sent_at"]}
        | {
            name: cast_value(payload.get(header), data_type)
            for name, data_type, header in EXPORT_COLUMNS
        }
        | {
            "report_time": (
                event_time := plain.parse_iso_timestamp(payload.get("Time"))
            )
            and f"{event_time:%m-%d-%Y %H:%M}"
        }
        for message in read_table_rows(data_dir, "topic_messages")
        if message["topic"] == "csv"
        and isinstance(payload := plain.parse_strict_json(message["msg_value"]), dict)
    ]
    assert_same_rows(cell_message_decode(spark, data_dir), expected)


def test_percentile_rank_error_is_within_one_percent(spark, data_dir):
    cells = [
        row | {"time": plain.report_time(row["report_time"])}
        for row in read_table_rows(data_dir, "cell_kpis")
    ]
    valid_rows = [
        row
        for row in cells
        if row["time"] and 0 < (row["dl_user_kbps"] or 0) < math.inf
    ]
    groups = plain.group_by(
        valid_rows, lambda row: (row["time"].date(), row["frequency_band"])
    )
    estimates = collect_rows(approx_throughput_percentiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        throughputs = sorted(
            cell["dl_user_kbps"]
            for cell in groups[row["report_day"], row["frequency_band"]]
        )
        assert row["samples"] == len(throughputs)
        for name, quantile in {"p05": 0.05, "p50": 0.5, "p95": 0.95}.items():
            ranks = range(
                bisect.bisect_left(throughputs, row[name]) + 1,
                bisect.bisect_right(throughputs, row[name]) + 1,
            )
            assert (
                min(abs(rank - quantile * len(throughputs)) for rank in ranks)
                <= 0.01 * len(throughputs) + 1
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    points = [
        (
            row["feed"],
            row["meas_obj_ldn"],
            row["kpi_name"],
            plain.parse_iso_timestamp(row["begin_time"]),
        )
        for row in read_table_rows(data_dir, "radio_counters")
    ]
    points = list(filter(all, points))
    groups = plain.group_by(points, lambda point: (point[0], "day", point[3].date()))
    groups |= plain.group_by(points, lambda point: (point[0], "all", None))
    estimates = collect_rows(approx_distinct_objects(spark, data_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        group = groups[row["feed"], row["grain"], row["event_day"]]
        assert row["row_count"] == len(group)
        for name, exact_count in {
            "objects": len({point[1] for point in group}),
            "points": len(set(group)),
        }.items():
            assert abs(row[name] - exact_count) <= max(0.05 * exact_count, 2)
