"""Tests for shuffles and edge cases in the as-of join of counters to cell metadata. All rows are synthetic."""

import re
from datetime import datetime

import pytest

from cellgauge.plans.warehouse.enrichment import ROWS_PER_TASK, enrich_counters
from tests.support.rows import create_dataframe

EARLY = datetime(2025, 3, 9, 11)
LATE = datetime(2025, 3, 9, 12)


def record(record_id: int, time: str | None, **overrides) -> dict:
    return {
        "record_id": record_id,
        "node_id": "7",
        "meas_obj_ldn": "eNB=7,Cell=1",
        "begin_time": time,
    } | overrides


def report(row_id: int, time: str | None, **overrides) -> dict:
    defaults = {
        "enodeb_function": "FN_7",
        "local_cell_id": 1,
        "cell_name": "A",
        "arrived_at": EARLY,
    }
    return defaults | {"row_id": row_id, "report_time": time} | overrides


def test_asof_join_shuffles_each_side_once_after_daily_aggregation(
    spark, executed_plans
):
    radio_df = create_dataframe(
        spark,
        "radio_counters",
        [record(hour, f"2025-03-09T{hour:02d}:15:00Z") for hour in range(24)],
    )
    cells_df = create_dataframe(
        spark,
        "cell_kpis",
        [report(hour, f"03-09-2025 {hour:02d}:00") for hour in range(24)],
    )
    enriched_df = enrich_counters(radio_df, cells_df)
    assert not re.search("Exchange hashpartitioning.*begin_", "".join(executed_plans))
    assert sorted((row.record_id, row.row_id) for row in enriched_df.collect()) == [
        (hour, hour) for hour in range(24)
    ]

    final_plan = (
        enriched_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert len(re.findall("Exchange hashpartitioning.*_piece", final_plan)) == 2
    assert not re.search("SortMergeJoin.*_piece", final_plan)
    # Cell metadata is shuffled by timestamp only for skewed days, and this input has none.
    assert re.findall(
        r"Exchange hashpartitioning.*begin_(?s:.*?)(Scan|EmptyRelation)", final_plan
    ) == ["EmptyRelation"]


@pytest.mark.parametrize("rows_per_task", [ROWS_PER_TASK, 24, 4])
def test_edge_cases_match_with_and_without_skew_splitting(spark, rows_per_task):
    reports = [
        report(1, "12-30-2023 08:00", arrived_at=LATE),
        report(2, "12-30-2023 23:59", arrived_at=LATE),
        report(3, "12-30-2023 23:59"),
        report(4, "12-30-2023 23:59", arrived_at=None),
        report(5, "03-09-2025 10:00"),
        report(6, "03-09-2025 10:00"),
        report(7, "03-09-2025 10:00", arrived_at=None),
        report(8, "03-09-2025 10:30", cell_name=None),
        report(
            9, "03-10-2025 00:00", cell_name="", latitude=-0.0, longitude=float("nan")
        ),
        report(10, "soon", local_cell_id=2),
        report(11, "03-09-2025 10:00", local_cell_id=None),
        report(12, "03-09-2025 10:00", enodeb_function=None),
        report(13, "03-09-2025 10:00", enodeb_function="FN_"),
    ]
    cases = [
        (record(1, "2000-01-01T00:00:00Z"), "too_early"),
        (record(2, "2023-12-30T07:59:59Z"), "too_early"),
        (record(3, "2023-12-30T08:00:00Z"), 1),
        (record(4, "2023-12-30T23:59:00Z"), 2),
        (record(5, "2024-06-01T00:00:00Z"), 2),
        (record(6, "2025-03-09T09:59:59.9Z"), 2),
        (record(7, "2025-03-09T10:00:00Z"), 6),
        (record(7, "2025-03-09T10:00:00Z", kpi_value="same id, other value"), 6),
        (record(8, "2025-03-10T00:30:00+01:00"), 6),
        (record(9, "2025-03-10T00:00:00Z"), 9),
        (record(10, "2031-01-01T00:00:00Z"), 9),
        (record(11, "2025-03-09T10:00:00Z", node_id=""), 13),
        (record(12, "2025-03-09T10:00:00Z", meas_obj_ldn="Cell=2"), "unknown_cell"),
        (record(13, "2025-03-09T10:00:00Z", node_id=None), "no_key"),
        (record(14, "2025-03-09T10:00:00Z", meas_obj_ldn=None), "no_key"),
        (record(15, "2025-03-09T10:00:00Z", meas_obj_ldn=""), "no_key"),
        (record(16, "soon"), "no_key"),
        (record(17, None), "no_key"),
    ]
    radio_df = create_dataframe(spark, "radio_counters", [row for row, _ in cases] * 2)
    rows = (
        enrich_counters(
            radio_df, create_dataframe(spark, "cell_kpis", reports * 2), rows_per_task
        )
        .sort("record_id")
        .collect()
    )
    assert [
        row.row_id if row.outcome == "matched" else row.outcome for row in rows
    ] == [expected for _, expected in cases]
    assert {f"{row.latitude} {row.longitude}" for row in rows if row.row_id == 9} == {
        "-0.0 nan"
    }
    assert {
        (row.row_id, row.cell_name) for row in rows if row.outcome != "matched"
    } == {(None, None)}
