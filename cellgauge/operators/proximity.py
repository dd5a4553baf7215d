"""Single-linkage clustering of geographic points with a distance threshold.

Points are bucketed into a 3D grid of boxes small enough that all points in a box are within the
threshold. Two neighbouring boxes are linked if any point in one is within the threshold of a point in
the other, which is tested on a few probe points per box. Dense boxes that remain unresolved are split
into octants until the probes cover all their points. The result is exact and avoids an all-pairs
comparison in dense areas.
"""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellgauge.operators.components import connected_components
from cellgauge.operators.frames import union_all
from cellgauge.operators.ranking import top_n_per_group
from cellgauge.workspace import truncate_lineage

EARTH_RADIUS_METRES = 6_371_000
PROBES_PER_BOX = 64

# The distance threshold in box side lengths: slightly more than a box diagonal.
_SCALED_RADIUS = math.sqrt(3) + 1e-6
_NEIGHBOUR_OFFSETS = [
    list(offset)
    for offset in itertools.product(range(-2, 3), repeat=3)
    if offset > (0, 0, 0)
]
_OCTANT_OFFSETS = [list(corner) for corner in itertools.product(range(2), repeat=3)]


def cluster_by_distance(
    points: DataFrame,
    id_col: str,
    radius_metres: float,
    num_probes: int = PROBES_PER_BOX,
) -> DataFrame:
    """Add `cluster_id`, the smallest `id_col` value reachable from a point in hops of at most `radius_metres`.

    `points` must have a unique `id_col`, plus `latitude` and `longitude` in degrees.
    """
    projected_points = truncate_lineage(
        points.withColumn("position", _cartesian_position(radius_metres))
    )
    unique_points = projected_points.groupBy("position").agg(
        F.min(id_col).alias("name")
    )
    boxes = _build_boxes(unique_points, 0, num_probes)
    clusters = connected_components(
        _find_linked_boxes(unique_points, boxes, num_probes)
    )
    box_clusters = boxes.join(clusters, F.col("name") == F.col("node"), "left").select(
        "box", F.coalesce("component", "name").alias("cluster_id")
    )
    return (
        projected_points.withColumn("box", _box_index(0))
        .join(box_clusters, "box")
        .drop("box", "position")
    )


def _cartesian_position(radius_metres: float) -> Column:
    """Return Cartesian coordinates, scaled so that a surface distance of `radius_metres` maps to `_SCALED_RADIUS`."""
    sphere_radius = _SCALED_RADIUS / (
        2 * math.sin(radius_metres / (2 * EARTH_RADIUS_METRES))
    )
    lat = F.radians("latitude")
    lon = F.radians("longitude")
    unit_vector = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return F.array(*(F.round(coord * sphere_radius, 10) for coord in unit_vector))


def _box_index(depth: int) -> Column:
    return F.transform("position", lambda coord: F.floor(coord * 2.0**depth))


def _build_boxes(points: DataFrame, depth: int, num_probes: int) -> DataFrame:
    """Return the non-empty boxes after `depth` subdivisions, each with its smallest `name` and its probe points."""
    probe_points = top_n_per_group(
        points.withColumn("box", _box_index(depth)), ["box"], ["name"], num_probes + 1
    )
    return truncate_lineage(
        probe_points.groupBy("box").agg(
            F.min("name").alias("name"),
            F.collect_list("position").alias("probes"),
            (F.count("*") > num_probes).alias("crowded"),
        )
    )


def _find_linked_boxes(
    points: DataFrame, boxes: DataFrame, num_probes: int
) -> DataFrame:
    """Return an edge (`name_a`, `name_b`) for each pair of boxes with points within the distance threshold."""
    neighbours = boxes.select(
        F.col("box").alias("box_a"),
        _explode_box_offsets("box", 1, _NEIGHBOUR_OFFSETS).alias("box_b"),
    )
    pairs = _probe_box_pairs(neighbours, boxes).withColumn(
        "ends", F.struct("name_a", "name_b")
    )
    edge_dfs = []
    for depth in itertools.count(1):
        pairs = truncate_lineage(
            pairs.select("ends", "box_a", "box_b", "linked", "crowded")
        )
        edge_dfs.append(pairs.where("linked").select("ends").distinct())
        unresolved_pairs = pairs.where(F.col("crowded") & ~F.col("linked"))
        if unresolved_pairs.isEmpty():
            return union_all(edge_dfs).select("ends.*")
        octant_pairs = (
            unresolved_pairs.join(edge_dfs[-1], "ends", "left_anti")
            .select(
                "ends",
                _explode_box_offsets("box_a", 2, _OCTANT_OFFSETS).alias("box_a"),
                "box_b",
            )
            .select(
                "ends",
                "box_a",
                _explode_box_offsets("box_b", 2, _OCTANT_OFFSETS).alias("box_b"),
            )
        )
        gaps = [
            F.greatest(F.abs(F.col("box_a")[i] - F.col("box_b")[i]) - 1, F.lit(0))
            / 2.0**depth
            for i in range(3)
        ]
        pairs = _probe_box_pairs(
            octant_pairs.where(_is_within_radius(gaps)),
            _build_boxes(points, depth, num_probes),
        )


def _explode_box_offsets(box_col: str, scale: int, offsets: list[list[int]]) -> Column:
    """Explode to one row per offset, holding the box index times `scale` plus that offset."""
    offsets_array = F.from_json(F.lit(str(offsets)), "array<array<bigint>>")
    return F.explode(
        F.transform(
            offsets_array,
            lambda offset: F.zip_with(box_col, offset, lambda x, dx: x * scale + dx),
        )
    )


def _probe_box_pairs(pairs: DataFrame, boxes: DataFrame) -> DataFrame:
    """Keep pairs of non-empty boxes and flag those with probe points within the distance threshold."""
    for side in "ba":
        pairs = pairs.join(
            boxes.toDF(*(f"{name}_{side}" for name in boxes.columns)), f"box_{side}"
        )
    is_linked = F.exists(
        "probes_a",
        lambda a: F.exists(
            "probes_b", lambda b: _is_within_radius([a[i] - b[i] for i in range(3)])
        ),
    )
    return pairs.withColumns(
        {"linked": is_linked, "crowded": F.col("crowded_a") | F.col("crowded_b")}
    )


def _is_within_radius(offsets: list[Column]) -> Column:
    return sum(offset * offset for offset in offsets) <= _SCALED_RADIUS**2
