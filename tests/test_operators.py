"""Test the generic operators against brute-force references, using low limits to exercise their large-data paths."""

import itertools
import math
import random
import statistics
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from cellgauge.operators.clipping import clip_outliers
from cellgauge.operators.components import connected_components
from cellgauge.operators.proximity import EARTH_RADIUS_METRES, cluster_by_distance
from cellgauge.operators.runs import find_runs
from cellgauge.operators.windows import (
    MergeableAggregate,
    with_group_aggregates,
    with_preceding_aggregates,
    with_trailing_aggregates,
)
from cellgauge.plans.monitoring.alerts import clipped_counter_baselines
from tests.support import plain
from tests.support.rows import assert_same_rows, read_table_rows


@pytest.fixture(scope="module")
def series() -> list[dict]:
    """Return skewed time series rows with a hot key, a null key, a single-row key and long time gaps."""
    rng = random.Random(1)
    return [
        {"key": key, "time": time, "value": rng.choice([None, -3, 0, 5, 9])}
        for key, size in {"hot": 300, None: 25, "": 8, "lone": 1}.items()
        for time in sorted(rng.sample(range(-100, 400), size))
    ]


def create_series_df(spark, rows):
    return spark.createDataFrame(rows, "key string, time int, value int")


def get_preceding_values(rows, row) -> list:
    return [
        other["value"]
        for other in rows
        if other["key"] == row["key"] and other["time"] < row["time"]
    ]


def test_preceding_aggregates(spark, series):
    bucket = F.floor(F.col("time") / 20)
    total = MergeableAggregate(F.sum, F.col("value"))
    result = with_preceding_aggregates(
        create_series_df(spark, series), ["key"], bucket, ["time"], total=total
    )
    assert_same_rows(
        result,
        [
            row | {"total": plain.total(get_preceding_values(series, row))}
            for row in series
        ],
    )


def test_trailing_aggregates_span_sparse_buckets(spark, series):
    bucket = F.floor(F.col("time") / 20)
    result = with_trailing_aggregates(
        create_series_df(spark, series),
        ["key"],
        bucket,
        "time",
        5,
        total=F.sum("value"),
    )
    assert_same_rows(
        result,
        [
            row | {"total": plain.total(get_preceding_values(series, row)[-5:])}
            for row in series
        ],
    )


def test_group_aggregates(spark, series):
    groups = plain.group_by(series, lambda row: row["key"])
    result = with_group_aggregates(
        create_series_df(spark, series),
        ["key"],
        "value",
        size=MergeableAggregate(F.sum, F.lit(1)),
    )
    assert_same_rows(
        result, [row | {"size": len(groups[row["key"]])} for row in series]
    )


def test_runs_span_multiple_day_boundaries(spark, series):
    expected = []
    for key, rows in plain.group_by(series, lambda row: row["key"]).items():
        for previous, row in itertools.pairwise([None, *rows]):
            if row["time"] % 37 == 0:
                continue
            timestamp = datetime(1970, 1, 1) + timedelta(hours=3 * row["time"])
            if (
                previous
                and previous["time"] % 37
                and row["time"] - previous["time"] <= 4
            ):
                expected[-1] |= {"last_at": timestamp, "size": expected[-1]["size"] + 1}
            else:
                expected.append(
                    {"key": key, "first_at": timestamp, "last_at": timestamp, "size": 1}
                )
    samples_df = create_series_df(spark, series).withColumn(
        "at", F.timestamp_seconds(F.col("time") * 3 * 3600)
    )
    runs_df = find_runs(
        samples_df,
        ["key"],
        "at",
        F.col("time") % 37 != 0,
        12 * 3600,
        size=MergeableAggregate(F.sum, F.lit(1)),
    )
    assert max(run["last_at"] - run["first_at"] for run in expected) > timedelta(days=2)
    assert_same_rows(runs_df, expected)


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize("nodes_per_task", [4, 1000])
def test_connected_components_on_chain_star_and_ring_graphs(spark, nodes_per_task):
    rng = random.Random(2)
    nodes = [str(number) for number in rng.sample(range(1000), 100)]
    chain = nodes[:30]
    star = nodes[30:90]
    ring = nodes[90:]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *itertools.pairwise(ring * 2),
    ]
    rng.shuffle(edges)
    result = connected_components(
        spark.createDataFrame(edges, "one string, other string"), nodes_per_task
    )
    assert_same_rows(
        result,
        [
            {"node": n, "component": c}
            for n, c in find_connected_components(nodes, edges).items()
        ],
    )


def haversine_metres(point1, point2) -> float:
    (lat1, lon1), (lat2, lon2) = map(math.radians, point1), map(math.radians, point2)
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_METRES
        * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))
    )


@pytest.mark.parametrize("probes", [2, 64])
def test_distance_clustering_handles_dense_areas_pole_and_antimeridian(spark, probes):
    rng = random.Random(3)
    sparse_points = [(rng.uniform(48, 48.12), rng.uniform(2, 2.2)) for _ in range(80)]
    dense_points = [
        (lat + rng.uniform(0, 0.002), rng.uniform(0, 0.002))
        for lat in (0, 0.015, 0.031)
        for _ in range(30)
    ]
    edge_cases = [
        (90.0, 0.0),
        (89.99, 120.0),
        (-10.0, 179.995),
        (-10.0, -179.995),
        (-10.0, -179.97),
        *[(5.0, 5.0)] * 40,
    ]
    points = {
        f"p{i}": point
        for i, point in enumerate(sparse_points + dense_points + edge_cases)
    }
    edges = [
        (a, b)
        for a, b in itertools.combinations(points, 2)
        if haversine_metres(points[a], points[b]) <= 1500
    ]

    points_df = spark.createDataFrame(
        [(n, *point) for n, point in points.items()], ["name", "latitude", "longitude"]
    )
    result = cluster_by_distance(points_df, "name", 1500, probes).select(
        "name", "cluster_id"
    )
    assert_same_rows(
        result,
        [
            {"name": n, "cluster_id": c}
            for n, c in find_connected_components(points, edges).items()
        ],
    )


def compute_sigma_clipped_stats(values: list[float]) -> dict:
    retained = values
    for passes in itertools.count():
        mean, max_deviation = statistics.fmean(retained), (
            3 * statistics.stdev(retained) if len(retained) > 1 else 0
        )
        inliers = [
            value for value in retained if abs(value - mean) <= max_deviation + 1e-6
        ]
        if inliers == retained:
            counts = {
                "n_values": len(values),
                "n_kept": len(retained),
                "passes": passes,
            }
            return counts | {
                "mean": mean,
                "kept_min": min(retained),
                "kept_max": max(retained),
            }
        retained = inliers


@pytest.mark.parametrize("values_per_task", [10, 1000])
def test_sigma_clipping_matches_reference(spark, values_per_task):
    rng = random.Random(4)
    groups = {
        "layered": [rng.gauss(0, 1) for _ in range(60)] + [50.0, -3e4, 1e15],
        "calm": [float(number) for number in range(30)],
        "flat": [0.1] * 40 + [7.0],
        "lone": [5.0],
    }
    df = spark.createDataFrame(
        [(key, value) for key, group in groups.items() for value in group], ["key", "x"]
    )
    result = clip_outliers(df, ["key"], "x", 3.0, values_per_task)
    assert_same_rows(
        result,
        [
            {"key": key} | compute_sigma_clipped_stats(group)
            for key, group in groups.items()
        ],
    )


def test_counter_baselines_match_reference(spark, data_dir):
    records = {
        row["record_id"]: row for row in read_table_rows(data_dir, "radio_counters")
    }.values()
    valid_rows = [
        row
        for row in records
        if None not in (row["node_id"], row["kpi_name"], plain.number(row["kpi_value"]))
    ]
    expected = [
        {"node_id": node_id, "kpi_name": kpi_name}
        | compute_sigma_clipped_stats([plain.number(row["kpi_value"]) for row in rows])
        for (node_id, kpi_name), rows in plain.group_by(
            valid_rows, lambda row: (row["node_id"], row["kpi_name"])
        ).items()
    ]
    result = clipped_counter_baselines(spark, data_dir)
    assert_same_rows(result.toDF(*expected[0]), expected)
