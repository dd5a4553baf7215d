"""Tests comparing the raw file jobs with a reference implementation that processes one file at a time."""

import hashlib
import json
import re
from collections import Counter
from datetime import datetime, timedelta

import pytest

from cellgauge.feeds import COUNTER_FEEDS, CSV, GZIP, HARDWARE, NETWORK
from cellgauge.ledger.replay import replay_from_backups
from cellgauge.plans.intake.inspection import (
    gzip_unpack,
    scheduled_run_gate,
    xml_document_scan,
    xml_file_validation,
)
from cellgauge.plans.intake.scorecards import (
    SETUP_COUNTERS,
    csv_daily_scorecard,
    xml_node_success_rates,
)
from cellgauge.plans.intake.staging import xml_to_json_staging
from cellgauge.plans.quality.exports import csv_field_audit, csv_header_check
from cellgauge.plans.warehouse.cell_table import cell_kpi_merge
from cellgauge.sources.export_columns import EXPORT_COLUMNS
from cellgauge.streaming.end_to_end import all_feeds_to_indices
from tests.support import plain
from tests.support.documents import block
from tests.support.rows import assert_same_rows, read_table_rows


def safe_divide(numerator, denominator):
    return numerator / denominator if denominator else None


def iter_file_verdicts(data_dir):
    for feed in COUNTER_FEEDS:
        for file in read_table_rows(data_dir, feed.table):
            verdict, records = plain.judge(file, feed)
            yield feed, file, verdict, len(records)


def test_each_record_is_indexed_exactly_once(spark, data_dir):
    documents = [
        (CSV.index, row["report_time"], row["total_gb"])
        for _, row in plain.read_cleaned_export_rows(data_dir)
    ] + [
        (
            feed.index,
            plain.parse_iso_timestamp(record["begin_time"]),
            plain.published(record, feed)["kpi_value"],
        )
        for feed in COUNTER_FEEDS
        for record in plain.read_xml_records(data_dir, feed)
    ]
    expected = [
        {
            "index_name": index,
            "event_day": day,
            "documents": len(group),
            "valued": sum(value is not None for _, _, value in group),
            "value_sum": plain.total(value for _, _, value in group),
        }
        for (index, day), group in plain.group_by(
            documents, lambda d: (d[0], plain.to_date(d[1]))
        ).items()
    ]
    assert_same_rows(all_feeds_to_indices(spark, data_dir), expected)


def test_gzip_unpack_matches_reference(spark, data_dir):
    archives = [
        file
        for file in read_table_rows(data_dir, GZIP.table)
        if file["file_name"].endswith(".gz")
    ]
    expected = [
        {
            "file_id": file["file_id"],
            "file_name": file["file_name"],
            "xml_name": plain.xml_name(file["file_name"]),
            "unpacked": content is not None,
            "xml_bytes": None if content is None else len(content),
            "xml_md5": None if content is None else hashlib.md5(content).hexdigest(),
        }
        for file in archives
        for content in [plain.gunzip(file["body"])]
    ]
    assert_same_rows(gzip_unpack(spark, data_dir), expected)


def test_xml_staging_matches_reference(spark, data_dir):
    expected = [
        record
        for feed in COUNTER_FEEDS
        for record in plain.read_xml_records(data_dir, feed)
    ]
    for record in expected:
        del record["arrived_at"]
    assert_same_rows(xml_to_json_staging(spark, data_dir), expected)


def test_xml_validation_matches_reference(spark, data_dir):
    expected = [
        {
            "feed": feed.name,
            "file_id": file["file_id"],
            "file_name": file["file_name"],
            "verdict": verdict,
            "record_count": record_count if verdict == "accepted" else None,
        }
        for feed, file, verdict, record_count in iter_file_verdicts(data_dir)
    ]
    assert_same_rows(xml_file_validation(spark, data_dir), expected)


def test_scheduled_run_gate_matches_reference(spark, data_dir):
    def get_run_key(validation_result):
        feed, file, _, _ = validation_result
        interval = timedelta(minutes=15 if feed is GZIP else 1)
        return (
            feed.name,
            datetime.min
            + ((file["arrived_at"] - datetime.min) // interval + 1) * interval,
        )

    expected = []
    for (feed, run_at), files in plain.group_by(
        iter_file_verdicts(data_dir), get_run_key
    ).items():
        counts = Counter(verdict for _, _, verdict, _ in files)
        expected.append(
            {
                "feed": feed,
                "run_at": run_at,
                "files_accepted": counts["accepted"],
                "files_rejected": len(files) - counts["accepted"] - counts["ignored"],
                "files_ignored": counts["ignored"],
                "record_count": sum(record_count for *_, record_count in files),
                "decision": "publish" if counts["accepted"] else "skip",
            }
        )
    assert_same_rows(scheduled_run_gate(spark, data_dir), expected)


def test_xml_document_scan_matches_reference(spark, data_dir):
    element_paths = {
        "n_data": "measData",
        "n_blocks": "measData/measInfo",
        "n_types": "measData/measInfo/measType",
        "n_objects": "measData/measInfo/measValue",
        "n_values": "measData/measInfo/measValue/r",
    }

    def summarize_document(root) -> dict:
        if root is None:
            return dict.fromkeys(
                ["root_namespace", "begin_time", "local_dn", *element_paths]
            ) | {"well_formed": False}
        return {
            name: len(plain.below(root, path, None))
            for name, path in element_paths.items()
        } | {
            "well_formed": True,
            "root_namespace": root.namespaceURI,
            "begin_time": plain.get_attribute(
                plain.below(root, "fileHeader/measCollec", None), "beginTime"
            ),
            "local_dn": plain.get_attribute(
                plain.below(root, "measData/managedElement", None), "localDn"
            ),
        }

    expected = [
        {"feed": feed.name, "file_id": file["file_id"]}
        | summarize_document(plain.parse_xml_root(file["body"]))
        for feed in (NETWORK, HARDWARE)
        for file in read_table_rows(data_dir, feed.table)
        if file["file_name"].endswith(".xml")
    ]
    assert_same_rows(xml_document_scan(spark, data_dir), expected)


def test_backup_replay_matches_reference(spark, data_dir):
    files = {
        (feed, backup["stored_name"][16:], backup["body"])
        for backup in read_table_rows(data_dir, "backup_files")
        for feed in (NETWORK, HARDWARE)
        if backup["folder"] == feed.folder
        and re.match(r"\d{8}_\d{6}_", backup["stored_name"])
    }
    records = [
        (
            feed.folder,
            plain.to_date(plain.parse_iso_timestamp(record["begin_time"])),
            record["kpi_name"],
            file_index,
            record["kpi_value"],
        )
        for file_index, (feed, name, body) in enumerate(files)
        if body.decode(errors="ignore").encode() == body
        for record in plain.judge({"file_name": name, "body": body.decode()}, feed)[1]
    ]
    expected = [
        dict(zip(("folder", "event_day", "kpi_name"), key))
        | {
            "file_count": len({record[3] for record in group}),
            "record_count": len(group),
            "value_sum": plain.total(
                plain.parse_numeric_value(record[4]) for record in group
            ),
        }
        for key, group in plain.group_by(records, lambda record: record[:3]).items()
    ]
    assert_same_rows(replay_from_backups(spark, data_dir), expected)


def test_node_success_rates_match_reference(spark, data_dir):
    records = plain.read_xml_records(data_dir, NETWORK) + plain.read_xml_records(
        data_dir, GZIP
    )
    latest_samples = {}
    for record in sorted(
        records,
        key=lambda r: (
            r["arrived_at"],
            r["feed"] == "gzip",
            r["file_id"],
            r["record_no"],
        ),
    ):
        begin_time = plain.parse_iso_timestamp(record["begin_time"])
        value = plain.parse_numeric_value(record["kpi_value"])
        if (
            None not in (record["node_id"], begin_time, value)
            and record["kpi_name"] in SETUP_COUNTERS.values()
        ):
            hour = begin_time.replace(minute=0, second=0, microsecond=0)
            key = record["meas_obj_ldn"], record["kpi_name"], begin_time
            latest_samples[key] = record["node_id"], hour, record["kpi_name"], value
    expected = []
    for (node, hour), group in plain.group_by(
        latest_samples.values(), lambda sample: sample[:2]
    ).items():
        sums = {
            column: sum(s[3] for s in group if s[2] == name)
            for column, name in SETUP_COUNTERS.items()
        }
        rrc = safe_divide(sums["rrc_succ"], sums["rrc_att"])
        erab = safe_divide(sums["erab_succ"], sums["erab_att"])
        ratios = {
            "rrc_ratio": rrc,
            "erab_ratio": erab,
            "setup_ratio": None if None in (rrc, erab) else rrc * erab,
        }
        expected.append({"node_id": node, "hour_start": hour} | sums | ratios)
    assert_same_rows(xml_node_success_rates(spark, data_dir), expected)


def test_csv_field_audit_matches_reference(spark, data_dir):
    lines = [
        fields
        for file in plain.read_csv_exports(data_dir)
        for fields in plain.parse_csv_lines(file["body"])[1:]
    ]
    expected = []
    for i, column in enumerate(EXPORT_COLUMNS):
        raw_values = [fields[i] for fields in lines if i < len(fields)]
        non_empty = list(filter(None, raw_values))
        parsed = [
            (
                text,
                plain.cast_field(text, column.type) if i else plain.report_time(text),
            )
            for text in non_empty
        ]
        malformed = Counter(text for text, value in parsed if value is None)
        expected.append(
            {
                "column_no": i + 1,
                "column_name": column.name,
                "n_absent": len(lines) - len(raw_values),
                "n_empty": raw_values.count(""),
                "n_malformed": malformed.total(),
                "n_valid": len(parsed) - malformed.total(),
                "top_malformed": max(
                    sorted(malformed), key=malformed.get, default=None
                ),
            }
        )
    assert_same_rows(csv_field_audit(spark, data_dir), expected)


def test_csv_header_check_matches_reference(spark, data_dir):
    expected = []
    for file in plain.read_csv_exports(data_dir):
        header, *lines = plain.parse_csv_lines(file["body"]) or [[]]
        mismatch_positions = [
            i + 1
            for i, column in enumerate(EXPORT_COLUMNS)
            if header[i : i + 1] != [column.header]
        ]
        expected.append(
            {
                "file_id": file["file_id"],
                "header_fields": len(header),
                "wrong_names": len(mismatch_positions),
                "first_wrong": min(mismatch_positions, default=None),
                "data_lines": len(lines),
                "short_lines": sum(len(line) < 67 for line in lines),
                "long_lines": sum(len(line) > 67 for line in lines),
                "conforms": not mismatch_positions
                and all(len(line) == 67 for line in [header, *lines]),
            }
        )
    assert_same_rows(csv_header_check(spark, data_dir), expected)


def get_latest_reports(reports) -> dict:
    return {
        (row["cell_name"], row["report_time"]): row | {"arrived_at": arrived_at}
        for arrived_at, row in reports
        if row["report_time"] and row["cell_name"] != "N/A"
    }


def test_daily_scorecard_matches_reference(spark, data_dir):
    latest_reports = get_latest_reports(
        plain.read_cleaned_export_rows(data_dir)
    ).values()
    expected = []
    groups = plain.group_by(
        latest_reports, lambda row: (row["report_time"].date(), row["enodeb_name"])
    )
    sum_columns = ("total_gb", "dl_gb", "init_erab_succ", "init_erab_fail")
    for (day, enodeb_name), group in groups.items():
        sums = {name: sum(row[name] for row in group) for name in sum_columns}
        expected.append(
            {
                "report_day": day,
                "enodeb_name": enodeb_name,
                "cells": len({row["cell_name"] for row in group}),
                "samples": len(group),
                "total_gb": sums["total_gb"],
                "congested_samples": sum(row["congested_rate"] >= 20 for row in group),
                "weighted_kbps": safe_divide(
                    sum(row["dl_user_kbps"] * row["dl_gb"] for row in group),
                    sums["dl_gb"],
                ),
                "erab_success": safe_divide(
                    sums["init_erab_succ"],
                    sums["init_erab_succ"] + sums["init_erab_fail"],
                ),
            }
        )
    assert_same_rows(csv_daily_scorecard(spark, data_dir), expected)


def test_cell_kpi_merge_matches_reference(spark, data_dir):
    loaded_rows = sorted(
        read_table_rows(data_dir, "cell_kpis"),
        key=lambda row: (row["arrived_at"], row["row_id"]),
    )
    existing = get_latest_reports(
        (row["arrived_at"], plain.clean_export_row(row)) for row in loaded_rows
    )
    incoming = get_latest_reports(plain.read_cleaned_export_rows(data_dir))
    output_columns = (
        "cell_name",
        "report_time",
        "arrived_at",
        "enodeb_name",
        "rrc_users",
        "total_gb",
        "call_setup_sr",
    )
    expected = []
    for key in existing.keys() | incoming.keys():
        old, new = existing.get(key), incoming.get(key)
        if old and new:
            outcome, merged_row = (
                ("updated", new)
                if new["arrived_at"] >= old["arrived_at"]
                else ("stale", old)
            )
        else:
            outcome, merged_row = ("kept", old) if old else ("inserted", new)
        expected.append(
            {name: merged_row[name] for name in output_columns} | {"outcome": outcome}
        )
    assert_same_rows(cell_kpi_merge(spark, data_dir), expected)
