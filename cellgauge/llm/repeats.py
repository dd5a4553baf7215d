"""Pre- and post-processing for a suffix index: prune text that cannot be a duplicate, and merge matched spans.

Positions are measured in symbols, which are bytes or words. The anchor (minimizer) of a window of
symbols is its smallest n-gram hash. Identical windows have identical anchors, so a window whose anchor
occurs only once in the corpus has no duplicate and does not need to be indexed.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellgauge.llm.arrays import (
    lengths_to_offsets,
    merge_spans,
    lengths_to_segment_ids,
    find_runs,
)

SPANS_TYPE = "array<struct<start: long, end: long>>"

_WINDOWS_PER_BATCH = 1 << 15


class Anchors:
    """All sliding windows in a batch of texts, grouped into runs of consecutive windows with the same anchor.

    `starts` and `ends` are the texts' offsets in one symbol sequence. `hash_ngrams(a, b)` hashes each
    n-gram of `ngram_size` symbols in the range [a, b). Run `i` contains `count[i]` windows starting at
    `first[i]`, belongs to text `text[i]`, and has the anchor `hashes[i]`.
    """

    def __init__(
        self,
        hash_ngrams: Callable[[int, int], np.ndarray],
        starts: np.ndarray,
        ends: np.ndarray,
        window: int,
        ngram_size: int,
    ):
        n_windows = max(int(ends.max(initial=0)) - window + 1, 0)
        anchors = np.empty(n_windows, np.uint64)
        is_run_start = np.zeros(n_windows + 1, bool)
        for batch_start in range(0, n_windows, _WINDOWS_PER_BATCH):
            batch_end = min(batch_start + _WINDOWS_PER_BATCH, n_windows)
            hashes = hash_ngrams(batch_start, batch_end + window - 1)
            anchors[batch_start:batch_end] = _sliding_minimum(
                hashes, window - ngram_size + 1
            )
            # A run ends when its anchor n-gram leaves the window, even if periodic text repeats the same n-gram.
            is_run_start[batch_start + 1 : batch_end + 1] = (
                anchors[batch_start:batch_end] == hashes[: batch_end - batch_start]
            )

        window_stops = np.maximum(ends - window + 1, starts)
        is_run_start[1:n_windows] |= anchors[1:] != anchors[:-1]
        is_run_start[np.minimum(np.concatenate([starts, window_stops]), n_windows)] = (
            True
        )
        run_starts = np.flatnonzero(is_run_start[:n_windows])
        text_idx = np.searchsorted(starts, run_starts, "right") - 1
        in_bounds = run_starts < window_stops[text_idx]
        self.first = run_starts[in_bounds]
        self.count = np.diff(run_starts, append=n_windows)[in_bounds]
        self.text, self.hashes = text_idx[in_bounds], anchors[self.first]

    def stretches(
        self, is_selected: np.ndarray, *labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge adjacent selected runs with equal `labels`; return each group's first run index and window count."""
        run_idx = np.flatnonzero(is_selected)
        n_skipped = self.first[run_idx] - lengths_to_offsets(self.count[run_idx])[:-1]
        group_starts, _ = find_runs(
            n_skipped, self.text[run_idx], *(label[run_idx] for label in labels)
        )
        return run_idx[group_starts], np.add.reduceat(self.count[run_idx], group_starts)


def build_spans_array(
    starts: np.ndarray, ends: np.ndarray, spans_per_row: np.ndarray
) -> pa.Array:
    """Build a `SPANS_TYPE` column in which row `i` holds the next `spans_per_row[i]` spans."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(spans_per_row),
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
    )


def merge_document_spans(
    spans: pa.Array, doc_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Merge each document's spans into maximal spans. `doc_starts` holds the documents' offsets in one sequence.

    Returns the merged spans' start and end offsets in that sequence, and the spans as a `SPANS_TYPE` column.
    """
    input_doc_idx = lengths_to_segment_ids(
        pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    flat_spans = spans.flatten()
    padded_starts = doc_starts + np.arange(len(doc_starts))
    starts, ends = merge_spans(
        *(
            flat_spans.field(name).to_numpy() + padded_starts[input_doc_idx]
            for name in ("start", "end")
        )
    )
    doc_idx = np.searchsorted(padded_starts, starts, "right") - 1
    column = build_spans_array(
        starts - padded_starts[doc_idx],
        ends - padded_starts[doc_idx],
        np.bincount(doc_idx, minlength=len(spans)),
    )
    return starts - doc_idx, ends - doc_idx, column


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
