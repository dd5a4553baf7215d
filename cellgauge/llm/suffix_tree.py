"""Top-down, level-by-level suffix tree construction, based on Giegerich, Kurtz and Stoye (1999)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cellgauge.llm.arrays import (
    lengths_to_offsets,
    common_prefix_lengths,
    lengths_to_segment_ids,
    find_runs,
)


class Nodes(NamedTuple):
    """Internal nodes: the string depth and leaf count of each, and their leaves concatenated in node order."""

    depth: np.ndarray
    size: np.ndarray
    leaves: np.ndarray

    def where(self, mask: np.ndarray) -> "Nodes":
        return Nodes(
            self.depth[mask], self.size[mask], self.leaves[np.repeat(mask, self.size)]
        )


def iter_internal_nodes(suffixes: np.ndarray) -> Iterator[Nodes]:
    """Yield the internal nodes of the compacted trie over the rows of a byte matrix, level by level.

    Each edge extends to the longest common prefix of the leaves below it. Identical rows end in the
    same full-depth node. The leaves of each node stay in row order.
    """
    leaves = np.arange(len(suffixes))
    leaf_counts = np.array([len(suffixes)])
    while len(leaves) > 1:
        node_starts = lengths_to_offsets(leaf_counts)[:-1]
        symbols = suffixes.take(leaves, axis=0)
        lcp = common_prefix_lengths(
            symbols, np.repeat(symbols[node_starts], leaf_counts, axis=0)
        )
        level = Nodes(np.minimum.reduceat(lcp, node_starts), leaf_counts, leaves)
        yield level

        branching = level.where(level.depth < suffixes.shape[1])
        parent_ids = lengths_to_segment_ids(branching.size)
        child_keys = (
            parent_ids << 8 | suffixes[branching.leaves, branching.depth[parent_ids]]
        )
        child_keys, leaves = np.divmod(
            np.sort(child_keys * len(suffixes) + branching.leaves), len(suffixes)
        )
        _, leaf_counts = find_runs(child_keys)
        leaves = leaves[np.repeat(leaf_counts > 1, leaf_counts)]
        leaf_counts = leaf_counts[leaf_counts > 1]


def duplicate_row_mask(suffixes: np.ndarray) -> np.ndarray:
    """Return a mask of rows that duplicate an earlier row: all but the first leaf of each full-depth node."""
    is_duplicate = np.zeros(len(suffixes), bool)
    for level in iter_internal_nodes(suffixes):
        full_depth_nodes = level.where(level.depth == suffixes.shape[1])
        is_duplicate[
            np.delete(
                full_depth_nodes.leaves, lengths_to_offsets(full_depth_nodes.size)[:-1]
            )
        ] = True
    return is_duplicate
