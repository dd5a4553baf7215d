"""Tests for feed behaviour beyond message publishing: backups, quarantine, archiving and restarts.

All input files, including the corrupt ones, are synthetic.
"""

import gzip
import json
from dataclasses import replace
from datetime import datetime

import pytest

from cellgauge.feeds import NETWORK
from cellgauge.plans.intake.staging import stage_documents
from cellgauge.streaming.end_to_end import all_feeds_to_indices
from tests.support.documents import document
from tests.support.rows import append_part_file, create_dataframe, collect_rows
from tests.support.streams import list_parquet_files

ARRIVAL_TIME = datetime(2025, 3, 9, 10, 20, 30)
ARRIVAL_TIME_STR = "20250309_102030"


def land_files(base_dir, table: str, files: dict[int, tuple], **columns) -> None:
    rows = [
        {"file_id": file_id, "file_name": name, "body": body}
        for file_id, (name, body) in files.items()
    ]
    append_part_file(
        base_dir / "data",
        table,
        [row | {"arrived_at": ARRIVAL_TIME} | columns for row in rows],
    )


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    return sorted(tuple(row.values()) for row in collect_rows(df.select(*columns)))


def test_documents_without_records_are_not_staged(spark, tmp_path):
    files = [
        {
            "file_id": 1,
            "file_name": "a.xml",
            "arrived_at": ARRIVAL_TIME,
            "body": document(""),
        }
    ]
    assert stage_documents(
        spark, {NETWORK: create_dataframe(spark, NETWORK.table, files)}, str(tmp_path)
    ) == {"network": 1}
    assert not list_parquet_files(tmp_path)


def test_only_new_files_are_indexed(spark, tmp_path):
    def run_indexing() -> list[tuple]:
        totals_df = all_feeds_to_indices(
            spark, f"{tmp_path}/data", f"{tmp_path}/state", feeds=[NETWORK.name]
        )
        return collect_sorted_tuples(totals_df, "index_name", "documents", "value_sum")

    land_files(tmp_path, NETWORK.table, {1: ("a.xml", document())})
    assert run_indexing() == [(NETWORK.index, 2, 21.5)]
    files_before = list_parquet_files(tmp_path)
    assert (
        run_indexing() == [(NETWORK.index, 2, 21.5)]
        and list_parquet_files(tmp_path) == files_before
    )
    land_files(tmp_path, NETWORK.table, {2: ("a.xml", document())})
    assert run_indexing() == [(NETWORK.index, 4, 43.0)]
