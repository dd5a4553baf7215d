"""Tests for the physical plan properties that jobs need to scale on a large cluster."""

import re
from datetime import datetime

import pytest

from cellgauge.catalog import jobs
from cellgauge.operators.frames import broadcast_if_small
from cellgauge.sources.tables import SCHEMAS
from tests.support.rows import append_part_file

# These reports emit rows for every column or hour, even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "csv_field_audit": 67,
    "zero_fill_profile": 54,
    "index_time_range": 4 * 48,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("empty-tables")
    for table_name in SCHEMAS:
        append_part_file(tables_dir, table_name, [])
    return str(tables_dir)


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain_job(name: str, **kwargs) -> str:
        jobs()[name](spark, odd_dir, **kwargs).explain("formatted")
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize("name", jobs())
def test_job_handles_empty_tables_and_avoids_expensive_operators(
    spark, empty_dir, executed_plans, name
):
    assert len(jobs()[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        "".join(executed_plans),
    )


@pytest.mark.parametrize(
    "name",
    ["top_congested_cells", "cell_busy_hour", "ldn_hierarchy_rollup", "sleeping_cells"],
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize("size, is_broadcast", [(10, True), (11, False)])
def test_broadcast_hint_is_added_only_within_row_limit(
    spark, capsys, size, is_broadcast
):
    broadcast_if_small(spark.range(size), max_rows=10).explain(extended=True)
    assert ("strategy=broadcast" in capsys.readouterr().out) == is_broadcast


def test_top_enodeb_users_avoids_global_sort(plan_of):
    plan = plan_of("top_enodeb_users")
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<enodeb_name:string,rrc_users:int>" in plan


def test_panel_filters_are_pushed_down(plan_of):
    pushed_filters = re.search(
        "PushedFilters: .*", plan_of("hardware_health", elements=["ME=1"])
    )[0]
    assert all(
        predicate in pushed_filters
        for predicate in (
            "In(kpi_name",
            "EqualTo(local_dn",
            "GreaterThanOrEqual(begin_time",
        )
    )
    plan = plan_of(
        "erab_fail_traffic", start=datetime(2025, 3, 9), end=datetime(2025, 3, 10)
    )
    assert "GreaterThanOrEqual(report_time,03-09-2025 00:00)" in plan


@pytest.mark.parametrize(
    "name, column",
    [
        *(
            (name, "report_time")
            for name in ("cell_busy_hour", "traffic_rollup", "cell_map_grid")
        ),
        *(
            (name, "begin_time")
            for name in ("hardware_pivot", "threshold_alerts", "kpi_zscore_anomalies")
        ),
    ],
)
def test_open_ended_time_range_is_pushed_down(
    spark, odd_dir, executed_plans, name, column
):
    jobs()[name](spark, odd_dir, start=datetime(2025, 3, 10)).collect()
    assert f"GreaterThanOrEqual({column}," in "".join(executed_plans)


@pytest.mark.parametrize(
    "name",
    ["seasonal_anomaly_model", "multivariate_anomaly_model", "cell_traffic_forecast"],
)
def test_model_scoring_time_filter_is_pushed_down(plan_of, name):
    assert "GreaterThanOrEqual(report_time,03-11-2025 00:00)" in plan_of(name)


def test_reconciliation_prunes_body_column(plan_of):
    assert "body" not in plan_of("reconcile_files")


def test_timestamps_are_parsed_once(plan_of):
    assert len(re.findall(r"RLIKE\(begin_time", plan_of("hardware_pivot"))) == 1
