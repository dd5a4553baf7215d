"""Exact byte-level substring deduplication across documents, using sharded suffix arrays.

1. Corpus-wide anchor counts identify the text segments that may be duplicated. All segments around
   an anchor share a partition key (`route`), derived from the page of the anchor's first occurrence.
   This co-locates equal substrings while keeping a copied passage in long segments.
2. Each shard builds suffix arrays over its segments by two-stage sorting. Adjacent suffixes with a
   long enough common prefix share a substring, which is marked in all but the earliest document.
3. A hot anchor is salted across several partition keys. Each key leaves one document unmarked per
   substring, and a final aggregation over those finds the globally earliest one.

Hashes are used only for partitioning. Every match comes from an exact byte comparison.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgauge.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    lengths_to_offsets,
    sliding_uint64,
    merge_spans,
    mix64,
    lengths_to_segment_ids,
    find_runs,
)
from cellgauge.llm.census import (
    BLOCK_BYTES,
    DocumentBlock,
    HashCounts,
    process_with_hash_counts,
)
from cellgauge.llm.corpus import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    add_computed_columns,
    join_on_doc_key,
    compute_group_count,
    group_evenly,
    materialize,
    total_span_length,
)
from cellgauge.llm.repeats import (
    SPANS_TYPE,
    Anchors,
    merge_document_spans,
    build_spans_array,
)
from cellgauge.llm.suffix_array import build_lcp_array, build_suffix_array
from cellgauge.llm.texts import TextBatch

MIN_BYTES = 50
COPIES_PER_PARTITION_KEY = 4096
SHARD_BYTES = 4 << 20

_ANCHORS_PER_PAGE = 24
_WINDOWS_PER_SEGMENT = 4096
_BYTES_PER_SUFFIX_ARRAY = 1 << 18
_SEGMENTS_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, start long, content binary, route long, is_salted boolean"
)
# Spans to remove. An `undecided` substring (from a salted key) is removed only if it occurs earlier under another salt.
_MATCHES_SCHEMA = f"{DOC_KEY_SCHEMA}, spans {SPANS_TYPE}, undecided binary"


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    copies_per_route: int = COPIES_PER_PARTITION_KEY,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that also occurs in a document with a smaller `doc_id`.

    Substrings are matched against the original input, may overlap, and never cross documents. Adds
    `n_bytes` (original length), `n_removed`, `removed_spans` (maximal spans, as UTF-8 byte offsets) and
    `kept_bytes`. `text` is replaced by the remaining bytes, with U+FFFD where a character was split.

    Null, empty and too-short texts are unchanged. Duplicates within a document or between rows with the
    same `doc_id` are kept. A null `doc_id` sorts last. Other columns pass through unless they share a
    name with an output column, and empty input gives empty output. `copies_per_route` and
    `block_bytes` limit per-task memory and do not affect the result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8.")
    processor_factory = partial(
        _ByteBlockProcessor, min_bytes=min_bytes, copies_per_route=copies_per_route
    )
    segments = process_with_hash_counts(
        docs,
        processor_factory,
        _SEGMENTS_SCHEMA,
        min_bytes / 4,
        block_bytes,
        _ANCHORS_PER_PAGE,
    )
    matches = materialize(
        _search_shards(materialize(segments, "stretches"), min_bytes), "findings"
    )
    schema = f"n_bytes long, removed_spans {SPANS_TYPE}, kept_bytes binary"
    deduplicated = add_computed_columns(
        join_on_doc_key(docs, _collect_document_spans(matches)),
        _remove_byte_spans,
        schema,
        F.col("removed_spans"),
    )
    cleaned_text = F.when(
        F.col("text").isNotNull(), F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )
    return deduplicated.withColumns(
        {"n_removed": total_span_length("removed_spans"), "text": cleaned_text}
    )


class _ByteBlockProcessor:
    """Computes a block's anchors, then extracts the segments around the repeated ones."""

    def __init__(self, block: DocumentBlock, min_bytes: int, copies_per_route: int):
        self.block = block
        self.min_bytes = min_bytes
        self.copies_per_route = copies_per_route
        self.gram = max(min_bytes // 16, 1) * 8
        starts = block.texts.bounds[:-1]
        self.anchors = Anchors(
            self._gram_hashes,
            starts,
            starts + block.texts.lengths,
            min_bytes,
            self.gram,
        )
        self.hashes = self.anchors.hashes

    def conclude(self, counts: HashCounts) -> pa.Table:
        block, anchors = self.block, self.anchors
        offset = anchors.first - block.texts.bounds[anchors.text]
        chunk_id = offset // _WINDOWS_PER_SEGMENT
        # Round up to a power of two so that adjacent anchors of similar frequency get the same salt.
        n_salts = np.exp2(
            np.ceil(np.log2(np.maximum(counts.total / self.copies_per_route, 1)))
        ).astype(np.uint64)
        doc_seed = mix64(block.doc_rank.view(np.uint64)) + block.text_hash.view(
            np.uint64
        )
        salt = mix64(doc_seed[anchors.text] + chunk_id.view(np.uint64)) % n_salts
        partition_key = mix64(counts.home_page * GOLDEN_RATIO_64 + salt).view(np.int64)

        run_starts, n_windows = anchors.stretches(
            counts.total > 1, partition_key, n_salts > 1, chunk_id
        )
        lengths = n_windows + self.min_bytes - 1
        content = [
            block.texts.raw[start : start + size]
            for start, size in zip(anchors.first[run_starts].tolist(), lengths.tolist())
        ]
        return pa.table(
            {
                "doc_rank": block.doc_rank[anchors.text[run_starts]],
                "text_hash": block.text_hash[anchors.text[run_starts]],
                "start": offset[run_starts],
                "content": pa.array(content, pa.binary()),
                "route": partition_key[run_starts],
                "is_salted": n_salts[run_starts] > 1,
            }
        )

    def _gram_hashes(self, start: int, end: int) -> np.ndarray:
        uint64_hashes = mix64(sliding_uint64(self.block.texts.raw[start:end]).copy())
        n_hashes = end - start - self.gram + 1
        hashes = uint64_hashes[:n_hashes]
        for offset in range(8, self.gram, 8):
            hashes = (
                hashes * GOLDEN_RATIO_64 + uint64_hashes[offset : offset + n_hashes]
            )
        return hashes


def _search_shards(segments: DataFrame, min_bytes: int) -> DataFrame:
    total_bytes = segments.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    n_shards = compute_group_count(segments.sparkSession, total_bytes, SHARD_BYTES)
    sharded = segments.withColumn("shard", F.pmod("route", F.lit(n_shards)).cast("int"))

    def search_shard(shard: pa.Table) -> pa.Table:
        return pa.concat_tables(
            _find_duplicate_spans(chunk, min_bytes)
            for chunk in _split_shard_by_key(shard)
        )

    return group_evenly(sharded, "shard", n_shards).applyInArrow(
        search_shard, _MATCHES_SCHEMA
    )


def _split_shard_by_key(segments: pa.Table) -> Iterator[pa.Table]:
    """Split a shard at partition key boundaries into chunks whose suffix arrays fit in the CPU cache."""
    segments = segments.sort_by("route")
    key_starts, rows_per_key = find_runs(segments["route"].to_numpy())
    byte_offsets = lengths_to_offsets(pc.binary_length(segments["content"]).to_numpy())[
        key_starts
    ]
    for start, length in zip(
        *find_runs(np.repeat(byte_offsets // _BYTES_PER_SUFFIX_ARRAY, rows_per_key))
    ):
        yield segments.slice(start, length)


def _find_duplicate_spans(segments: pa.Table, min_bytes: int) -> pa.Table:
    """Build one suffix array over the segments and find duplicates in runs of suffixes that share a prefix."""
    texts = TextBatch(segments["content"])
    data = texts.data
    segment_ids = lengths_to_segment_ids(texts.lengths + 1)
    suffixes = build_suffix_array(data, min_bytes)
    suffixes = suffixes[suffixes + min_bytes < texts.bounds[segment_ids[suffixes] + 1]]
    is_new_substring = build_lcp_array(data, suffixes, min_bytes) < min_bytes
    substring_ids = np.cumsum(is_new_substring) - 1

    def get_segment_values(column: str, positions: np.ndarray) -> np.ndarray:
        return segments[column].to_numpy()[segment_ids[positions]]

    def build_span_columns(
        starts: np.ndarray,
        ends: np.ndarray,
        group_starts: np.ndarray,
        n_spans: np.ndarray,
    ) -> dict:
        shift = get_segment_values("start", starts) - texts.bounds[segment_ids[starts]]
        doc_key = {
            name: get_segment_values(name, starts[group_starts])
            for name in DOC_KEY_COLUMNS
        }
        return doc_key | {
            "spans": build_spans_array(starts + shift, ends + shift, n_spans)
        }

    rank = get_segment_values("doc_rank", suffixes)
    is_duplicate = (
        rank
        > np.minimum.reduceat(rank, np.flatnonzero(is_new_substring))[substring_ids]
    )
    starts, ends = merge_spans(
        suffixes[is_duplicate], suffixes[is_duplicate] + min_bytes
    )
    duplicate_spans = pa.table(
        build_span_columns(starts, ends, *find_runs(segment_ids[starts]))
    )

    # Shift each undecided substring into a disjoint position range so that only its own occurrences merge.
    shifted_starts = (substring_ids * len(data) + suffixes)[
        ~is_duplicate & get_segment_values("is_salted", suffixes)
    ]
    (substring_ids, starts), (_, ends) = (
        np.divmod(bound, len(data))
        for bound in merge_spans(shifted_starts, shifted_starts + min_bytes)
    )
    group_starts, n_spans = find_runs(
        substring_ids, get_segment_values("text_hash", starts)
    )
    substring_bytes = sliding_window_view(data, min_bytes)[starts[group_starts]]
    substrings = to_binary_array(
        substring_bytes, np.arange(len(substring_bytes) + 1) * min_bytes
    )
    undecided = pa.table(
        build_span_columns(starts, ends, group_starts, n_spans)
        | {"undecided": substrings}
    )
    return pa.concat_tables([duplicate_spans, undecided], promote_options="default")


def _collect_document_spans(matches: DataFrame) -> DataFrame:
    """Resolve duplicates across salts and collect the unmerged spans to remove from each document."""
    undecided = matches.where(F.col("undecided").isNotNull())
    rank_ranges = undecided.groupBy("undecided").agg(
        F.min("doc_rank").alias("earliest"), F.max("doc_rank").alias("latest")
    )
    shared_substrings = materialize(rank_ranges.where("earliest < latest"), "contested")
    salted_duplicates = (
        undecided.join(shared_substrings, "undecided")
        .where("doc_rank > earliest")
        .select(*matches.columns)
    )
    duplicate_spans = matches.where(F.col("undecided").isNull()).union(
        salted_duplicates
    )
    return duplicate_spans.groupBy(*DOC_KEY_COLUMNS).agg(
        F.flatten(F.collect_list("spans")).alias("removed_spans")
    )


def _remove_byte_spans(texts: TextBatch, marks: pa.Array) -> dict:
    starts, ends, spans = merge_document_spans(marks, texts.bounds[:-1])
    return {
        "n_bytes": texts.lengths,
        "removed_spans": spans,
        "kept_bytes": texts.without(starts, ends),
    }
