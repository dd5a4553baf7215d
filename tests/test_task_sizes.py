"""Tests that per-task memory usage stays bounded as the input grows. All files and rows are synthetic."""

import tracemalloc
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from cellgauge.feeds import NETWORK
from cellgauge.ledger.replay import replay_backups
from cellgauge.plans.intake.inspection import describe_documents
from cellgauge.plans.intake.staging import stage_documents, read_staged_records
from cellgauge.plans.warehouse.enrichment import enrich_counters
from cellgauge.plans.warehouse.retention import RetainedCounters
from cellgauge.sources.bodies import decode_bodies
from cellgauge.workspace import default_setting
from tests.support.documents import document
from tests.support.rows import append_part_file, collect_sorted_column, create_dataframe

ARRIVAL_TIME = datetime(2025, 3, 9, 10, 20, 30)
MB = 2**20
MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def generate_padded_files(count: int = 400) -> list[dict]:
    """Return file rows whose documents contain two values each and are padded to about 50 KB."""
    body = document() + " " * 50_000
    return [
        {
            "file_id": i,
            "file_name": f"{i}.xml",
            "arrived_at": ARRIVAL_TIME,
            "body": body,
        }
        for i in range(count)
    ]


def test_describe_documents_limits_python_batch_size(spark, largest_python_batch):
    summary_df = describe_documents(
        create_dataframe(spark, NETWORK.table, generate_padded_files()).coalesce(1),
        NETWORK,
    )
    assert collect_sorted_column(summary_df, "n_values") == [2] * 400
    assert largest_python_batch() < 3 * MB


def test_decode_bodies_preserves_row_alignment_across_batches(spark):
    sizes = dict(enumerate([0, 1, 70_000, 3, 40_000, 40_000, 500_000, 0, 9] * 3))
    files_df = create_dataframe(
        spark,
        NETWORK.table,
        [{"file_id": i, "body": "x" * size} for i, size in sizes.items()],
    )
    decoded_df = decode_bodies(
        files_df.coalesce(1), lambda body: body * 20, "content", "binary"
    )
    assert (
        dict(decoded_df.selectExpr("file_id", "length(content) / 20").collect())
        == sizes
    )


def test_retention_writes_day_partitions_without_sorting(spark, tmp_path, monkeypatch):
    writer_cls = type(spark.range(0).write)
    writer_limits = []
    original_parquet = writer_cls.parquet

    def parquet_spy(self, path):
        if "day" in self._df.columns:
            writer_limits.append(int(spark.conf.get(MAX_FILE_WRITERS_KEY)))
        original_parquet(self, path)

    monkeypatch.setattr(writer_cls, "parquet", parquet_spy)
    rows = [
        {"feed": "network", "arrived_at": datetime(2025, 3, day, hour)}
        for day in range(1, 17)
        for hour in (1, 9)
    ]
    counters = RetainedCounters(spark, str(tmp_path))
    counters.add(create_dataframe(spark, "radio_counters", rows).coalesce(1), "first")
    assert (
        collect_sorted_column(counters.purge(datetime(2025, 3, 13, 6)), "kept_rows")
        == [0] * 5 + [1] + [2] * 10
    )
    # Spark falls back to a sort-based write as soon as a task reaches the concurrent writer limit.
    assert len(writer_limits) == 2 and min(writer_limits) > 16
    assert spark.conf.get(MAX_FILE_WRITERS_KEY, None) is None


def test_default_setting_lasts_until_outermost_exit_and_preserves_session_config(spark):
    session = spark.newSession()
    with default_setting(session, MAX_FILE_WRITERS_KEY, 5):
        with default_setting(session, MAX_FILE_WRITERS_KEY, 5):
            pass
        assert session.conf.get(MAX_FILE_WRITERS_KEY) == "5"
    assert session.conf.get(MAX_FILE_WRITERS_KEY, None) is None

    session.conf.set(MAX_FILE_WRITERS_KEY, 3)
    with default_setting(session, MAX_FILE_WRITERS_KEY, 5):
        assert session.conf.get(MAX_FILE_WRITERS_KEY) == "3"
    assert session.conf.get(MAX_FILE_WRITERS_KEY) == "3"


def test_enrichment_splits_skewed_periods_into_small_partitions(spark):
    period = {
        "node_id": "7",
        "meas_obj_ldn": "eNB=7,Cell=1",
        "begin_time": "2025-03-09T10:00:00Z",
    }
    cases = [
        ("matched", period),
        ("no_key", {}),
        ("too_early", period | {"begin_time": "2025-03-01T10:00:00Z"}),
    ]
    records = [cases[i % 3][1] | {"record_id": i} for i in range(1_800)]
    cell = {
        "row_id": 1,
        "enodeb_function": "FN_7",
        "local_cell_id": 1,
        "cell_name": "A",
    }
    cells_df = create_dataframe(
        spark, "cell_kpis", [cell | {"report_time": "03-09-2025 09:00"}]
    )

    enriched_df = enrich_counters(
        create_dataframe(spark, "radio_counters", records + records[:90]),
        cells_df,
        rows_per_task=200,
    )
    rows = enriched_df.select(
        "record_id", "outcome", F.spark_partition_id().alias("task")
    ).collect()
    assert sorted(row[:2] for row in rows) == [
        (i, cases[i % 3][0]) for i in range(1_800)
    ]
    assert max(Counter(row.task for row in rows).values()) < 400


def test_staged_json_is_parsed_once_and_never_cached(spark, tmp_path, executed_plans):
    files_by_feed = {
        NETWORK: create_dataframe(spark, NETWORK.table, generate_padded_files(3))
    }
    assert stage_documents(spark, files_by_feed, str(tmp_path)) == {"network": 3}
    assert not any("InMemoryTableScan" in plan for plan in executed_plans)
    assert sum("MapInArrow" in plan for plan in executed_plans) == 1
    assert read_staged_records(spark, str(tmp_path)).count() == 6


def test_replay_backups_limits_python_batch_size(spark, tmp_path, largest_python_batch):
    backup_rows = [
        {
            "backup_id": file["file_id"],
            "folder": NETWORK.folder,
            "body": file["body"].encode(),
        }
        | {"stored_name": f"20250309_102030_{file['file_name']}"}
        for file in generate_padded_files()
    ]
    append_part_file(tmp_path, "backup_files", backup_rows)
    assert (
        replay_backups(
            spark.read.parquet(f"{tmp_path}/backup_files.parquet"), f"{tmp_path}/out"
        ).count()
        == 800
    )
    assert largest_python_batch() < 3 * MB
