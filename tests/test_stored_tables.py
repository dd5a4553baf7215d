"""Tests that table maintenance jobs are idempotent and handle out-of-order loads without data loss."""

import hashlib
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cellgauge.feeds import CSV, NETWORK
from cellgauge.ledger.replay import replay_from_backups
from cellgauge.plans.intake.inspection import gzip_unpack, xml_file_validation
from cellgauge.plans.warehouse.cell_table import CellTable, cell_kpi_merge
from cellgauge.plans.warehouse.current_counters import CurrentCounters, counter_upsert
from cellgauge.plans.warehouse.hourly_summary import counter_rollup_refresh
from cellgauge.plans.warehouse.retention import RetainedCounters, counter_retention
from cellgauge.plans.warehouse.typed import message_decode
from tests.support import plain
from tests.support.rows import (
    append_part_file,
    assert_same_rows,
    collect_sorted_column,
    create_dataframe,
    run_reference_sql,
    collect_rows,
    read_table_rows,
)
from tests.support.streams import list_parquet_files, run_incrementally_with_replay


def test_counter_upsert_is_idempotent_and_order_independent(spark, odd_dir, tmp_path):
    rows = sorted(
        read_table_rows(odd_dir, "radio_counters"), key=lambda row: row["arrived_at"]
    )
    older_batch = rows[: len(rows) // 2]
    newer_batch = rows[len(rows) // 2 :]
    counters = CurrentCounters(spark, str(tmp_path))
    for batch in (newer_batch, older_batch):
        counters.apply(create_dataframe(spark, "radio_counters", batch))
    quarantined_ids = collect_sorted_column(counters.quarantine.read(), "record_id")
    counters.apply(create_dataframe(spark, "radio_counters", older_batch))

    assert_same_rows(counters.read(), run_reference_sql(counter_upsert, odd_dir))
    invalid_key_rows = [
        r
        for r in rows
        if not r["meas_obj_ldn"]
        or r["kpi_name"] is None
        or not plain.parse_iso_timestamp(r["begin_time"])
    ]
    assert set(quarantined_ids) == {row["record_id"] for row in invalid_key_rows}
    assert (
        collect_sorted_column(counters.quarantine.read(), "record_id")
        == quarantined_ids
    )


def test_cell_merge_is_idempotent(spark, tmp_path):
    noon = datetime(2025, 3, 9, 12)
    existing_row = {
        "row_id": 1,
        "arrived_at": noon,
        "cell_name": "a",
        "report_time": "03-09-2025 10:00",
        "avg_ta": 4.0,
    }
    body = (
        "header\n03-09-2025 10:00,Hill,,,a\nyesterday,Hill,,,a\n03-09-2025 10:00,Hill"
    )
    exports_df = create_dataframe(
        spark,
        CSV.table,
        [{"file_id": 7, "file_name": "a.csv", "arrived_at": noon, "body": body}],
    )
    cells = CellTable(spark, str(tmp_path))
    cells.merge_loaded(create_dataframe(spark, "cell_kpis", [existing_row]))

    for _ in range(2):
        cells.merge_exports(exports_df)
        assert collect_sorted_column(cells.read(), "outcome") == ["updated"]
        expected_row = plain.clean_export_row(
            {"report_time": "03-09-2025 10:00", "enodeb_name": "Hill", "cell_name": "a"}
        )
        assert_same_rows(
            cells.read(), [expected_row | {"arrived_at": noon, "outcome": "updated"}]
        )
        assert collect_sorted_column(cells.quarantine.read(), "origin") == [
            "file 7, line 2",
            "file 7, line 3",
        ]


@pytest.mark.parametrize(
    "job, tables",
    [
        (counter_upsert, ["radio_counters"]),
        (counter_retention, ["radio_counters"]),
        (cell_kpi_merge, ["cell_kpis", CSV.table]),
    ],
)
def test_incremental_runs_match_full_load_and_rerun_writes_nothing(
    spark, odd_dir, tmp_path, job, tables
):
    full_load_rows = collect_rows(job(spark, odd_dir))
    rows_by_table = {name: read_table_rows(odd_dir, name) for name in tables}
    assert_same_rows(
        run_incrementally_with_replay(spark, job, rows_by_table, tmp_path),
        full_load_rows,
    )
    files_before = list_parquet_files(tmp_path)
    assert_same_rows(
        job(spark, f"{tmp_path}/data", f"{tmp_path}/state"), full_load_rows
    )
    assert list_parquet_files(tmp_path) == files_before


def test_incremental_load_reads_only_new_files_and_rewrites_only_affected_partition(
    spark, tmp_path
):
    def load_day(day: int) -> int:
        record = {
            "record_id": day,
            "arrived_at": datetime(2025, 3, day),
            "meas_obj_ldn": "eNB=1",
            "kpi_name": "Users",
        }
        append_part_file(
            tmp_path,
            "radio_counters",
            [record | {"begin_time": f"2025-03-{day}T00:00:00Z"}],
        )
        return counter_upsert(spark, str(tmp_path), f"{tmp_path}/state").count()

    assert load_day(10) == 1
    (tmp_path / "radio_counters.parquet/part-0000.parquet").write_text(
        "made unreadable for the test"
    )
    files_before = list_parquet_files(tmp_path / "state")
    assert load_day(11) == 2
    assert {
        file.parent.name
        for file in list_parquet_files(tmp_path / "state") - files_before
    } == {"day=2025-03-11"}


def test_rollup_refresh_is_idempotent(spark, odd_dir, tmp_path):
    counter_rollup_refresh(
        spark, odd_dir, str(tmp_path), built_at=datetime(2025, 3, 10, 21)
    )
    rerun_df = counter_rollup_refresh(spark, odd_dir, str(tmp_path))
    assert_same_rows(rerun_df, run_reference_sql(counter_rollup_refresh, odd_dir))


def test_retention_is_idempotent_and_preserves_unexpired_rows(spark, odd_dir, tmp_path):
    first_result = collect_rows(counter_retention(spark, odd_dir, str(tmp_path)))
    assert sum(collect_sorted_column(first_result, "purged_rows")) > 0
    files_before = list_parquet_files(tmp_path)
    assert_same_rows(counter_retention(spark, odd_dir, str(tmp_path)), first_result)
    assert list_parquet_files(tmp_path) == files_before

    rows = read_table_rows(odd_dir, "radio_counters")
    retained_rows = [
        row
        for row in rows
        if (plain.parse_iso_timestamp(row["end_time"]) or row["arrived_at"])
        >= datetime(2025, 3, 6, 6)
    ]
    assert_same_rows(RetainedCounters(spark, str(tmp_path)).read(), retained_rows)


def test_backup_replay_is_idempotent(spark, odd_dir, tmp_path, caplog):
    first_result = collect_rows(replay_from_backups(spark, odd_dir, str(tmp_path)))
    assert "backups cannot be read" in caplog.text
    assert_same_rows(replay_from_backups(spark, odd_dir, str(tmp_path)), first_result)


def test_decompressed_documents_are_stored(spark, odd_dir, tmp_path):
    report_df = (
        gzip_unpack(spark, odd_dir, f"{tmp_path}/out")
        .where("unpacked")
        .select("xml_name", "xml_md5")
    )
    stored_rows = collect_rows(spark.read.parquet(f"{tmp_path}/out").where("unpacked"))
    digests = [
        {
            "xml_name": row["xml_name"],
            "xml_md5": hashlib.md5(row["content"]).hexdigest(),
        }
        for row in stored_rows
    ]
    assert_same_rows(report_df, digests)


def test_rejected_documents_are_quarantined_with_full_body(spark, odd_dir, tmp_path):
    xml_file_validation(spark, odd_dir, f"{tmp_path}/out")
    expected = [
        {"verdict": verdict, "body": file["body"].encode()}
        for file in read_table_rows(odd_dir, NETWORK.table)
        if (verdict := plain.judge(file, NETWORK)[0]) not in ("accepted", "ignored")
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/out").where(
        F.col("feed") == NETWORK.name
    )
    assert_same_rows(quarantine_df.select("verdict", "body"), expected)


def test_undecodable_messages_preserve_raw_text(spark, odd_dir, tmp_path):
    message_decode(spark, odd_dir, f"{tmp_path}/out")
    expected = [
        {"raw_text": message["msg_value"]}
        for message in read_table_rows(odd_dir, "topic_messages")
        if message["topic"].startswith("xml")
        and not isinstance(plain.parse_strict_json(message["msg_value"]), dict)
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/decode_error=true").select("raw_text"),
        expected,
    )
