"""Tests for dashboard queries over the stored indices."""

import json
from datetime import datetime

import pytest

from cellgauge.catalog import jobs
from cellgauge.plans.dashboards.operations import CELL_PANELS, index_dashboard
from cellgauge.sources.export_columns import EXPORT_COLUMNS
from tests.support import plain
from tests.support.rows import (
    append_part_file,
    assert_same_rows,
    run_reference_sql,
    read_table_rows,
)

START = datetime(2025, 3, 9, 12)
END = datetime(2025, 3, 11, 12)
JSON_TYPES = {"string": (str,), "int": (int,), "double": (int, float)}


def cast_json_value(value, data_type: str):
    if type(value) not in JSON_TYPES[data_type]:
        return None
    return plain.int32_or_none(value) if data_type == "int" else value


def test_dashboard_matches_individual_panels_for_documents_in_range(
    spark, data_dir, tmp_path
):
    cell_rows, hardware_rows = [], []
    for message in read_table_rows(data_dir, "topic_messages"):
        payload = plain.parse_strict_json(message["msg_value"])
        payload = payload if isinstance(payload, dict) else {}
        event_time = plain.parse_iso_timestamp(
            payload.get("Time" if message["topic"] == "csv" else "beginTime")
        )
        if event_time and START <= event_time < END and message["topic"] == "csv":
            row = {
                name: cast_json_value(payload.get(header), data_type)
                for name, data_type, header in EXPORT_COLUMNS
            }
            cell_rows.append(row | {"report_time": f"{event_time:%m-%d-%Y %H:%M}"})
        if event_time and START <= event_time < END and message["topic"] == "xmlhard":
            string_fields = {
                "local_dn": "localDn",
                "kpi_name": "kpiName",
                "begin_time": "beginTime",
            }
            value = str(cast_json_value(payload.get("kpiValue"), "double"))
            hardware_rows.append(
                {name: payload.get(field) for name, field in string_fields.items()}
                | {"kpi_value": value}
            )
    append_part_file(tmp_path, "cell_kpis", cell_rows)
    append_part_file(tmp_path, "hardware_counters", hardware_rows)

    panel_metrics = {name: metrics for name, (_, metrics) in CELL_PANELS.items()}
    expected = [
        {
            "panel": panel,
            "hour_start": row.get("hour_start"),
            "station": row.get("enodeb_name", row.get("local_dn")),
            "detail": row.get("cell_name", row.get("iface", row.get("kpi_name"))),
            "metric": metric,
            "metric_value": None if row[metric] is None else float(row[metric]),
        }
        for panel, metrics in (
            panel_metrics | {"hardware_health": ("mean_value", "max_value")}
        ).items()
        for row in run_reference_sql(jobs()[panel], str(tmp_path))
        for metric in metrics
    ]
    assert expected
    assert_same_rows(index_dashboard(spark, data_dir), expected)
