"""Tiled all-pairs comparison of large groups of sets, without materializing a row per pair.

The comparisons that filtering cannot prune are still quadratic in the group size, but they run as
matrix products within a task, and a set is shuffled only once per few thousand comparisons.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellgauge.llm.arrays import lengths_to_segment_ids, concat_ranges, find_runs
from cellgauge.llm.corpus import materialize
from cellgauge.operators.windows import MergeableAggregate, with_group_aggregates

SHINGLES_PER_TILE = 1 << 19

_MAX_SETS_PER_TILE = 2048
_BANDS_PER_LOG_UNIT = 50
_COLUMNS_PER_BATCH = 1024


def assign_tiles(members: DataFrame) -> DataFrame:
    """Assign each `member` a `tile` based on its `family`, `clan` (group of related families), `component` and `size`.

    Sets are grouped into a `kind` by family and size band, and also by component if it is large. Each
    kind gets its own tiles, so most tile pairs can be pruned. Small kinds are pooled to avoid shuffling
    the large tiles of their clan to each one, unless the pool would have more tile pairs than it
    has kinds.
    """
    load = MergeableAggregate(
        F.sum, F.greatest("size", F.lit(SHINGLES_PER_TILE // _MAX_SETS_PER_TILE))
    )
    size_band = F.floor(F.log("size") * _BANDS_PER_LOG_UNIT)
    load_threshold = SHINGLES_PER_TILE // 4

    def with_load(
        df: DataFrame, key: str, **extra_aggs: MergeableAggregate
    ) -> DataFrame:
        return materialize(
            with_group_aggregates(
                df, [key], "member", **{f"{key}_load": load}, **extra_aggs
            ),
            f"{key}-loads",
        )

    def count_tiles(key: str) -> Column:
        return F.ceil(F.col(f"{key}_load") / SHINGLES_PER_TILE)

    def hash_to_tile(key: str) -> Column:
        return F.xxhash64(key, F.pmod(F.xxhash64("member"), count_tiles(key)))

    kind_key = F.xxhash64(
        "family",
        size_band,
        F.when(F.col("component_load") > load_threshold, F.col("component")),
    )
    kind_loads = with_load(
        with_load(members, "component").withColumn("kind", kind_key), "kind"
    )
    pool_key = F.when(F.col("kind_load") > load_threshold, F.col("kind")).otherwise(
        F.xxhash64(size_band, "clan")
    )
    pool_loads = with_load(
        kind_loads.withColumn("pool", pool_key),
        "pool",
        n_kinds=MergeableAggregate(F.sum, load.value / F.col("kind_load")),
    )
    tile = F.when(
        count_tiles("pool") ** 2 <= F.round("n_kinds"), hash_to_tile("pool")
    ).otherwise(hash_to_tile("kind"))
    return pool_loads.select("member", "component", tile.alias("tile"))


def compare_tiles(
    sets: DataFrame,
    tile_pairs: DataFrame,
    compare_fn: Callable[[pa.Table, pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `compare_fn` to the sets of each (`tile`, `other_tile`) pair and their `shared` intersection sizes."""

    def compare_pair(key: tuple[pa.Scalar, pa.Scalar], table: pa.Table) -> pa.Table:
        left, right = (table.filter(pc.equal(table["own_tile"], tile)) for tile in key)
        return compare_fn(
            left, right, intersection_sizes(left["shared"], right["shared"])
        )

    exploded_pairs = tile_pairs.withColumn(
        "own_tile", F.explode(F.array_distinct(F.array("tile", "other_tile")))
    )
    joined = sets.withColumnRenamed("tile", "own_tile").join(exploded_pairs, "own_tile")
    return joined.groupBy("tile", "other_tile").applyInArrow(compare_pair, schema)


def intersection_sizes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return the matrix of intersection sizes between each set in `left` and each set in `right`.

    Rare elements increment their pair counts directly. Frequent ones are counted with a dense matrix product.
    """
    left_index = _InvertedIndex(left)
    right_index = _InvertedIndex(right)
    _, left_pos, right_pos = np.intersect1d(
        left_index.elements,
        right_index.elements,
        assume_unique=True,
        return_indices=True,
    )
    n_pairs = left_index.counts[left_pos] * right_index.counts[right_pos]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for batch in np.split(
        np.argsort(-n_pairs),
        range(_COLUMNS_PER_BATCH, len(n_pairs), _COLUMNS_PER_BATCH),
    ):
        if n_pairs[batch].sum() > overlaps.size:
            overlaps += (
                left_index.matrix(left_pos[batch])
                @ right_index.matrix(right_pos[batch]).T
            ).astype(np.int64)
        else:
            repeated_right_pos = np.repeat(
                right_pos[batch], left_index.counts[left_pos[batch]]
            )
            np.add.at(
                overlaps,
                (
                    np.repeat(
                        left_index.of(left_pos[batch]),
                        right_index.counts[repeated_right_pos],
                    ),
                    right_index.of(repeated_right_pos),
                ),
                1,
            )
    return overlaps


class _InvertedIndex:
    """An index from each distinct element to the sets that contain it."""

    def __init__(self, sets: pa.ChunkedArray):
        values = pc.list_flatten(sets).to_numpy()
        order = np.argsort(values)
        self.starts, self.counts = find_runs(values[order])
        self.elements = values[order[self.starts]]
        self.n_sets = len(sets)
        self.sets = lengths_to_segment_ids(pc.list_value_length(sets).to_numpy())[order]

    def of(self, element_idx: np.ndarray) -> np.ndarray:
        return self.sets[
            concat_ranges(self.starts[element_idx], self.counts[element_idx])
        ]

    def matrix(self, element_idx: np.ndarray) -> np.ndarray:
        incidence = np.zeros((self.n_sets, len(element_idx)), np.float32)
        incidence[
            self.of(element_idx), lengths_to_segment_ids(self.counts[element_idx])
        ] = 1
        return incidence


def min_reachable_labels(labels: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest label reachable from each node of a bipartite graph, ordered as rows and then columns."""
    n_rows, max_label = len(adjacency), labels.max()
    while True:
        row_labels, column_labels = np.broadcast_arrays(
            labels[:n_rows, None], labels[n_rows:]
        )
        min_neighbor_labels = [
            column_labels.min(1, where=adjacency, initial=max_label),
            row_labels.min(0, where=adjacency, initial=max_label),
        ]
        labels, previous_labels = (
            np.minimum(labels, np.concatenate(min_neighbor_labels)),
            labels,
        )
        if (labels == previous_labels).all():
            return labels
