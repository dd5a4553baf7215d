"""Word-level substring deduplication using prefix-partitioned suffix trees.

The partitioning follows Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree
Construction for Very Long Strings" (2011).

1. Count anchor hashes to filter out text that cannot contain duplicates.
2. Hash each word to one of 256 symbols. Count prefixes, and extend those that match more suffixes
   than fit in a task.
3. Shuffle suffixes by prefix and build the subtrees of each group. A node at full window depth
   is a duplicate, and all its leaves except the earliest are marked.
4. Merge consecutive marked positions in a document into maximal duplicate spans.

A suffix is encoded as the symbols of one window followed by a 64-bit fingerprint of its words, so
different windows with colliding symbols branch before reaching full depth.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgauge.llm.arrays import (
    find_sorted,
    hash_ngrams,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
)
from cellgauge.llm.census import (
    BLOCK_BYTES,
    DocumentBlock,
    HashCounts,
    process_with_hash_counts,
)
from cellgauge.llm.corpus import (
    DOC_KEY_SCHEMA,
    add_computed_columns,
    join_on_doc_key,
    compute_group_count,
    materialize,
    total_span_length,
)
from cellgauge.llm.parcels import PackedRecordLayout
from cellgauge.llm.repeats import (
    SPANS_TYPE,
    Anchors,
    merge_document_spans,
    build_spans_array,
)
from cellgauge.llm.suffix_tree import duplicate_row_mask
from cellgauge.llm.texts import TextBatch, iter_slices

WINDOW_WORDS = 20
SUFFIXES_PER_GROUP = 200_000
# Maximum number of prefixes to extend at each length. If a corpus would need more, groups grow instead.
MAX_HOT_PREFIXES = 2_000_000

_PREFIX_LENGTHS = (1, 2, 4, 8)
# Prefixes are hash-partitioned into groups, so each group needs several to avoid skew.
_PREFIXES_PER_GROUP = 16
_FINGERPRINT_BYTES = 8
_SPANS_PER_GROUP = 1_000_000
_BYTES_PER_BATCH = 3 << 20
_SEGMENTS_SCHEMA = f"{DOC_KEY_SCHEMA}, start long, n_windows long, content binary"
_POSITION_DTYPES = {"doc_rank": np.int64, "text_hash": np.int64, "start": np.int32}


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    suffixes_per_group: int = SUFFIXES_PER_GROUP,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs at an earlier position.

    Positions are ordered by `doc_id`, then by offset within the document. Words are split on ASCII
    whitespace and compared without normalization, and windows are matched against the original input.
    Adds `n_words` (before removal), `n_removed` and `removed_spans` (maximal duplicate spans, as 0-based
    word offsets). Those words and their trailing whitespace are removed from `text`; the rest is preserved.

    Null and empty texts, and those shorter than `window`, are unchanged. Duplicate rows are not matched
    against each other. Different texts with the same `doc_id` are ordered by hash, and a null `doc_id`
    sorts last. Other columns pass through unless an output column replaces them. Empty input gives empty
    output. `suffixes_per_group` and `block_bytes` bound task memory and do not affect the result.
    """
    if window < 1:
        raise ValueError("window must be at least 1.")
    segments = process_with_hash_counts(
        docs,
        partial(_WordBlockProcessor, window=window),
        _SEGMENTS_SCHEMA,
        window + 4,
        block_bytes,
    )
    duplicate_spans = _search_subtrees(
        materialize(segments, "stretches"), window, suffixes_per_group
    )
    schema = f"n_words long, removed_spans {SPANS_TYPE}, text binary"
    deduplicated = add_computed_columns(
        join_on_doc_key(docs, duplicate_spans),
        _remove_word_spans,
        schema,
        F.col("removed_spans"),
    )
    return deduplicated.withColumn("n_removed", total_span_length("removed_spans"))


class PrefixPartition:
    """A partitioning of suffixes by variable-length prefix.

    `crowded` holds, for each prefix length, the hashes of the hot prefixes: those matching too many
    suffixes. A suffix is keyed by its shortest prefix that is not hot, falling back to its fingerprint.
    """

    def __init__(self, crowded: tuple[np.ndarray, ...] = ()):
        self.crowded = crowded

    @classmethod
    def plan(cls, segments: DataFrame, window: int, capacity: int) -> "PrefixPartition":
        """Extend prefixes until none matches more than `capacity` suffixes, with one counting pass per length."""
        partition = cls()
        for _ in _PREFIX_LENGTHS:
            counts = (
                partition._count_longest(segments, window)
                .groupBy("prefix")
                .agg(F.sum("size").alias("size"))
            )
            hot_prefixes = (
                counts.where(F.col("size") > capacity)
                .select("prefix")
                .toArrow()["prefix"]
                .to_numpy()
            )
            if not len(hot_prefixes):
                break
            partition = cls((*partition.crowded, np.sort(hot_prefixes.view(np.uint64))))
        return partition

    def prefixes(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's prefix hash, and the indices of suffixes at the current maximum prefix length."""
        prefix_hashes = np.empty(len(suffixes), np.uint64)
        active_idx = np.arange(len(suffixes))
        leading_bytes, fingerprints = (
            part.copy().view(">u8").ravel()
            for part in (suffixes[:, :8], suffixes[:, -8:])
        )
        for length, hot_prefixes in zip(
            (*_PREFIX_LENGTHS, None), (*self.crowded, None)
        ):
            prefix_hashes[active_idx] = (
                mix64(mix64(leading_bytes[active_idx] >> (64 - 8 * length)) + length)
                if length
                else fingerprints[active_idx]
            )
            if hot_prefixes is not None:
                active_idx = active_idx[
                    find_sorted(hot_prefixes, prefix_hashes[active_idx]) >= 0
                ]
        return prefix_hashes, active_idx

    def _count_longest(self, segments: DataFrame, window: int) -> DataFrame:
        def count_prefixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for suffixes, _ in encode_suffixes(batches, window):
                prefix_hashes, longest_idx = self.prefixes(suffixes)
                unique_hashes, counts = np.unique(
                    prefix_hashes[longest_idx], return_counts=True
                )
                yield pa.record_batch(
                    {"prefix": unique_hashes.view(np.int64), "size": counts}
                )

        return segments.mapInArrow(count_prefixes, "prefix long, size long")


class _WordBlockProcessor:
    """Computes a block's anchors, then extracts the text segments around those that occur more than once."""

    def __init__(self, block: DocumentBlock, window: int):
        self.block = block
        self.window = window
        self.words = block.texts.words()
        hashes = block.texts.hashes(self.words)
        bounds = self.words.bounds
        ngram_size = math.ceil(0.7 * window)
        self.anchors = Anchors(
            lambda start, end: hash_ngrams(hashes[start:end], ngram_size),
            bounds[:-1],
            bounds[1:],
            window,
            ngram_size,
        )
        self.hashes = self.anchors.hashes

    def conclude(self, counts: HashCounts) -> pa.Table:
        anchor_idx, n_windows = self.anchors.stretches(counts.total > 1)
        doc_idx = self.anchors.text[anchor_idx]
        word_idx = self.anchors.first[anchor_idx]
        spans = zip(
            self.words.starts[word_idx].tolist(),
            self.words.ends[word_idx + n_windows + self.window - 2].tolist(),
        )
        return pa.table(
            {
                "doc_rank": self.block.doc_rank[doc_idx],
                "text_hash": self.block.text_hash[doc_idx],
                "start": word_idx - self.words.bounds[doc_idx],
                "n_windows": n_windows,
                "content": pa.array(
                    [self.block.texts.raw[start:end] for start, end in spans],
                    pa.binary(),
                ),
            }
        )


def encode_suffixes(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[tuple[np.ndarray, dict]]:
    """Yield a byte matrix of encoded suffixes and their corpus positions for each slice of segments."""
    for segments in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["content"], _BYTES_PER_BATCH)
    ):
        texts = TextBatch(segments["content"])
        words, n_windows = texts.words(), segments["n_windows"].to_numpy()
        hashes = texts.hashes(words)
        window_starts = concat_ranges(words.bounds[:-1], n_windows)
        symbols = sliding_window_view(hashes.astype(np.uint8), window)[window_starts]
        fingerprints = (
            hash_ngrams(hashes, window)[window_starts]
            .view(np.uint8)
            .reshape(-1, _FINGERPRINT_BYTES)
        )
        positions = {
            name: segments[name].to_numpy()[lengths_to_segment_ids(n_windows)]
            for name in _POSITION_DTYPES
        }
        positions["start"] += concat_ranges(0, n_windows)
        yield np.hstack([symbols, fingerprints]), positions


def _argsort_by_position(positions: dict) -> np.ndarray:
    return np.lexsort(
        [positions["start"], positions["text_hash"], positions["doc_rank"]]
    )


def _search_subtrees(
    segments: DataFrame, window: int, suffixes_per_group: int
) -> DataFrame:
    n_suffixes = segments.agg(F.sum("n_windows")).first()[0] or 0
    capacity = math.ceil(
        max(suffixes_per_group / _PREFIXES_PER_GROUP, n_suffixes / MAX_HOT_PREFIXES)
    )
    partition = (
        PrefixPartition.plan(segments, window, capacity)
        if n_suffixes > capacity
        else PrefixPartition()
    )
    n_groups = compute_group_count(
        segments.sparkSession, n_suffixes, suffixes_per_group
    )
    suffix_layout = PackedRecordLayout(
        n_groups,
        spelled=(np.uint8, window + _FINGERPRINT_BYTES),
        is_repeat=bool,
        **_POSITION_DTYPES,
    )
    position_layout = PackedRecordLayout(
        compute_group_count(segments.sparkSession, n_suffixes, _SPANS_PER_GROUP),
        **_POSITION_DTYPES,
    )

    def hash_doc_key(positions: dict) -> np.ndarray:
        return mix64(
            mix64(positions["doc_rank"].view(np.uint64))
            + positions["text_hash"].view(np.uint64)
        )

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Assign suffixes to groups, flagging duplicates map-side so that a frequent window does not cause skew."""
        # Read the whole input split first, so that no input queues up while the much larger output is written.
        for suffixes, positions in encode_suffixes(list(batches), window):
            order = _argsort_by_position(positions)
            is_duplicate = np.empty(len(suffixes), bool)
            is_duplicate[order] = duplicate_row_mask(suffixes.take(order, axis=0))
            group_ids = (
                np.where(
                    is_duplicate,
                    hash_doc_key(positions),
                    partition.prefixes(suffixes)[0],
                )
                % n_groups
            )
            suffixes[is_duplicate] = 0
            yield from suffix_layout.pack(
                group_ids, spelled=suffixes, is_repeat=is_duplicate, **positions
            ).to_batches()

    def find_duplicates(table: pa.Table) -> pa.Table:
        columns = vars(suffix_layout.unpack(table))
        order = _argsort_by_position(columns)
        is_duplicate = columns["is_repeat"].copy()
        order = order[~is_duplicate[order]]
        is_duplicate[order] = duplicate_row_mask(columns["spelled"].take(order, axis=0))
        positions = {name: columns[name][is_duplicate] for name in _POSITION_DTYPES}
        return position_layout.pack(
            hash_doc_key(positions) % position_layout.n_buckets, **positions
        )

    def merge_into_spans(table: pa.Table) -> pa.Table:
        columns = vars(position_layout.unpack(table))
        order = _argsort_by_position(columns)
        doc_rank, text_hash, start = (
            columns[name][order].astype(np.int64) for name in _POSITION_DTYPES
        )
        run_starts, n_windows = find_runs(
            doc_rank, text_hash, start - np.arange(len(start))
        )
        doc_starts, n_spans = find_runs(doc_rank[run_starts], text_hash[run_starts])
        spans = build_spans_array(
            start[run_starts], start[run_starts] + n_windows + window - 1, n_spans
        )
        return pa.table(
            {
                "doc_rank": doc_rank[run_starts[doc_starts]],
                "text_hash": text_hash[run_starts[doc_starts]],
                "removed_spans": spans,
            }
        )

    suffix_groups = suffix_layout.deliver(
        segments.mapInArrow(partition_suffixes, suffix_layout.schema)
    )
    doc_groups = position_layout.deliver(
        suffix_groups.applyInArrow(find_duplicates, position_layout.schema)
    )
    return doc_groups.applyInArrow(
        merge_into_spans, f"{DOC_KEY_SCHEMA}, removed_spans {SPANS_TYPE}"
    )


def _remove_word_spans(texts: TextBatch, marks: pa.Array) -> dict:
    words = texts.words()
    span_starts, span_ends, spans = merge_document_spans(marks, words.bounds[:-1])
    byte_starts = words.starts[span_starts]
    text_ends = texts.bounds[np.searchsorted(texts.bounds, byte_starts, "right")] - 1
    byte_ends = np.minimum(
        np.append(words.starts, len(texts.raw))[span_ends], text_ends
    )
    return {
        "n_words": words.counts,
        "removed_spans": spans,
        "text": texts.without(byte_starts, byte_ends),
    }
