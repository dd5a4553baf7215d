from collections import Counter

import numpy as np
import pyarrow as pa

from cellgauge.llm.tiles import assign_tiles, intersection_sizes, min_reachable_labels


def test_intersection_sizes_with_frequent_and_rare_elements():
    rng = np.random.default_rng(0)
    sets = [
        {*rng.integers(0, 1500, 900), *rng.integers(-50_000, 0, 300)} for _ in range(90)
    ]
    left, right = (
        pa.chunked_array([pa.array(map(list, side))]) for side in (sets[:50], sets[50:])
    )
    assert intersection_sizes(left, right).tolist() == [
        [len(a & b) for b in sets[50:]] for a in sets[:50]
    ]
    assert intersection_sizes(
        pa.chunked_array([[[1]]]), pa.chunked_array([[[2]]])
    ).tolist() == [[0]]


def test_min_labels_propagate_transitively():
    adjacency = np.array([[1, 0, 0], [1, 1, 0], [0, 0, 0]], bool)
    assert min_reachable_labels(np.array([9, 8, 1, 7, 2, 5]), adjacency).tolist() == [
        2,
        2,
        1,
        2,
        2,
        5,
    ]


def test_small_groups_are_merged_within_parent_group_when_it_reduces_pairs(spark):
    large = [("large", "a")] * 3000
    singletons = [(f"{parent}{i}", parent) for parent in "ab" for i in range(300)]
    too_large_to_merge = [(f"c{i}", "c") for i in range(24) for _ in range(500)]
    rows = [
        (member, member, 100, *group_keys)
        for member, group_keys in enumerate(large + singletons + too_large_to_merge)
    ]
    members = spark.createDataFrame(
        rows, "member long, component long, size long, family string, clan string"
    )
    tiles = (
        assign_tiles(members)
        .join(members, "member")
        .selectExpr("IF(family = 'large', family, clan)", "tile")
    )
    assert tiles.count() == len(rows)
    assert Counter(name for name, _ in tiles.distinct().collect()) == {
        "large": 2,
        "a": 1,
        "b": 1,
        "c": 24,
    }
    assert tiles.select("tile").distinct().count() == 28
