"""Suffix array construction by two-stage sorting, based on Itoh and Tanaka (1999) and Ko and Aluru (2003)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cellgauge.llm.arrays import (
    lengths_to_offsets,
    common_prefix_lengths,
    concat_ranges,
    find_runs,
)

_PAIRS_PER_BATCH = 1 << 14


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of the byte array `text`, sorted by their first `depth` bytes.

    Only S-type suffixes (those smaller than their successors) are sorted by comparison. They fill
    the end of the bucket for their first byte. One scan over the buckets then induces the position
    of each L-type suffix from its successor, which is smaller and therefore already placed.
    """
    if not len(text):
        return np.empty(0, np.int64)
    is_s_type = _is_s_type(text)
    bucket_bounds = lengths_to_offsets(np.bincount(text, minlength=256))
    suffix_array = np.empty(len(text), np.int64)

    s_suffixes = np.flatnonzero(is_s_type)
    s_suffixes = s_suffixes[
        np.argsort(
            _prefixes(text, depth)[s_suffixes].view(f"S{depth}").ravel(), kind="stable"
        )
    ]
    s_counts = np.bincount(text[s_suffixes], minlength=256)
    suffix_array[concat_ranges(bucket_bounds[1:] - s_counts, s_counts)] = s_suffixes

    bucket_heads = bucket_bounds[:-1].copy()

    def induce_l_suffixes(sorted_suffixes: np.ndarray) -> None:
        l_suffixes = sorted_suffixes[sorted_suffixes > 0] - 1
        l_suffixes = l_suffixes[~is_s_type[l_suffixes]]
        first_bytes = text[l_suffixes]
        counts = np.bincount(first_bytes, minlength=256)
        suffix_array[concat_ranges(bucket_heads, counts)] = l_suffixes[
            np.argsort(first_bytes, kind="stable")
        ]
        bucket_heads[:] += counts

    induce_l_suffixes(np.array([len(text)]))
    for byte in np.flatnonzero(np.diff(bucket_bounds)):
        cursor = bucket_bounds[byte]
        # Runs of the same byte append to the bucket currently being scanned.
        while cursor < bucket_heads[byte]:
            pending = suffix_array[cursor : bucket_heads[byte]]
            cursor = bucket_heads[byte]
            induce_l_suffixes(pending)
        induce_l_suffixes(suffix_array[cursor : bucket_bounds[byte + 1]])
    return suffix_array


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and the previous one, capped at `depth`."""
    prefixes = _prefixes(text, depth)
    lcp = np.zeros(len(suffix_array), np.int64)
    for batch_start in range(1, len(suffix_array), _PAIRS_PER_BATCH):
        starts = suffix_array[batch_start - 1 : batch_start + _PAIRS_PER_BATCH]
        rows = prefixes[starts]
        min_lengths = len(text) - np.maximum(starts[1:], starts[:-1])
        lcp[batch_start : batch_start + _PAIRS_PER_BATCH] = np.minimum(
            common_prefix_lengths(rows[1:], rows[:-1]), min_lengths
        )
    return lcp


def _is_s_type(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes: those whose first byte is smaller than the next differing byte."""
    starts, lengths = find_runs(text)
    return np.repeat(np.append(text[starts[:-1]] < text[starts[1:]], False), lengths)


def _prefixes(text: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.concatenate([text, np.zeros(depth, np.uint8)]), depth)
