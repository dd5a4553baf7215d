"""Tests for loading landed files into the row tables."""

from collections import Counter

import pytest

from cellgauge.feeds import COUNTER_FEEDS, FEEDS, GZIP
from cellgauge.sources.counters import read_all_counters
from cellgauge.sources.tables import read_table, stream_table
from cellgauge.streaming.incidents import CpuIncidents
from cellgauge.streaming.lateness import LateRecords
from cellgauge.streaming.loader import TARGET_TABLES, load_row_tables
from tests.support import plain
from tests.support.rows import assert_same_rows, collect_rows, read_table_rows
from tests.support.streams import run_incrementally_with_replay


def sort_by_arrival(rows: list[dict]) -> list[dict]:
    return sorted(rows, key=lambda row: (row["arrived_at"], row["file_id"]))


@pytest.fixture(scope="module")
def loaded(spark, odd_dir, tmp_path_factory) -> tuple[str, list[dict]]:
    """Return the row table directory and the job's totals after three incremental runs and a simulated crash."""
    work_dir = tmp_path_factory.mktemp("loader")
    input_tables = {
        feed.table: sort_by_arrival(read_table_rows(odd_dir, feed.table))
        for feed in FEEDS
    }
    return f"{work_dir}/state", collect_rows(
        run_incrementally_with_replay(spark, load_row_tables, input_tables, work_dir)
    )


@pytest.mark.parametrize("feed", COUNTER_FEEDS, ids=lambda feed: feed.name)
def test_counters_are_loaded_once_and_in_order(spark, odd_dir, loaded, feed):
    rows = collect_rows(
        read_table(spark, loaded[0], TARGET_TABLES[feed])
        .orderBy("record_id")
        .drop("record_id")
    )
    rows = [row for row in rows if row.get("feed", feed.name) == feed.name]
    assert {"NIL", "NULL", ""} <= {row["kpi_value"] for row in rows}
    normalized_rows = [
        row | {"kpi_value": "0"} if row["kpi_value"] in ("NIL", "NULL", "") else row
        for row in rows
    ]
    assert normalized_rows == [
        {name: row[name] for name in rows[0]}
        for row in sort_by_arrival(plain.read_xml_records(odd_dir, feed))
    ]


def test_export_rows_are_loaded_once_and_in_order(spark, odd_dir, loaded):
    rows = collect_rows(read_table(spark, loaded[0], "cell_kpis").orderBy("row_id"))
    assert [
        (row["arrived_at"], plain.clean_export_row(row)) for row in rows
    ] == plain.read_cleaned_export_rows(odd_dir)


@pytest.mark.parametrize(
    "view, table",
    [(LateRecords, "radio_counters"), (CpuIncidents, "hardware_counters")],
)
def test_views_are_independent_of_micro_batch_boundaries(
    spark, loaded, tmp_path, view, table
):
    num_files = len(read_table(spark, loaded[0], table).inputFiles())
    incremental_df = view(spark, str(tmp_path)).catch_up(
        stream_table(spark, loaded[0], table, -(-num_files // 3))
    )
    assert_same_rows(incremental_df, view.of_table(spark, loaded[0], table, None))


def test_record_ids_are_unique(spark, loaded):
    assert (
        read_all_counters(spark, loaded[0])
        .groupBy("record_id")
        .count()
        .where("count > 1")
        .isEmpty()
    )


def test_rejected_files_are_quarantined(spark, odd_dir, loaded):
    verdicts = [
        {"file_id": f["file_id"], "verdict": plain.judge(f, GZIP)[0]}
        for f in read_table_rows(odd_dir, GZIP.table)
    ]
    quarantine_df = spark.read.parquet(f"{loaded[0]}/quarantine/{GZIP.folder}").select(
        "file_id", "verdict"
    )
    assert_same_rows(
        quarantine_df,
        [row for row in verdicts if row["verdict"] not in ("accepted", "ignored")],
    )


def test_reports_row_counts_by_feed_and_arrival_day(odd_dir, loaded):
    counts = Counter(
        (r["feed"], r["arrived_at"].date())
        for f in COUNTER_FEEDS
        for r in plain.read_xml_records(odd_dir, f)
    )
    counts.update(
        ("csv", arrived_at.date())
        for arrived_at, _ in plain.read_cleaned_export_rows(odd_dir)
    )
    assert {
        (row["feed"], row["arrival_day"]): row["row_count"] for row in loaded[1]
    } == counts
