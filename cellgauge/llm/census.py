"""Corpus-wide occurrence counts for each document's hashes.

Documents are hash-partitioned into blocks. Each block pre-aggregates its hashes, so a passage that
appears in every document costs one record per block. Totals for repeated hashes are sent back to
the block, which rehashes its texts to recover their positions. The texts are shuffled only once.
"""

from collections.abc import Callable
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgauge.llm.arrays import find_sorted, mix64, find_runs
from cellgauge.llm.corpus import (
    DOC_KEY_COLUMNS,
    compute_group_count,
    group_evenly,
    build_doc_key,
)
from cellgauge.llm.parcels import PackedRecordLayout
from cellgauge.llm.texts import TextBatch
from cellgauge.operators.ranking import top_n_per_group

BLOCK_BYTES = 6 << 20
HASHES_PER_BUCKET = 1 << 20

_ROW_BYTES = 64


class DocumentBlock:
    """A block's documents, deduplicated and sorted by document key so that their order is deterministic."""

    def __init__(self, rows: pa.Table):
        rank, text_hash = (rows[name].to_numpy() for name in DOC_KEY_COLUMNS)
        order = np.lexsort([text_hash, rank])
        order = order[find_runs(rank[order], text_hash[order])[0]]
        self.doc_rank = rank[order]
        self.text_hash = text_hash[order]
        self.texts = TextBatch(rows["text"].take(order))


class HashCounts(NamedTuple):
    """The corpus-wide count of each hash in a block and, optionally, the page of its first occurrence.

    Hashes are truncated for the shuffle, so about one in 4,000 collides with another. Totals can
    therefore overcount but never undercount, and equal hashes always get the same values.
    """

    total: np.ndarray
    home_page: np.ndarray | None


class BlockProcessor(Protocol):
    """The interface an operator implements to process one block."""

    hashes: np.ndarray

    def conclude(self, counts: HashCounts) -> pa.Table:
        """Return the block's output, given the corpus-wide counts of `hashes`."""


def process_with_hash_counts(
    docs: DataFrame,
    processor_factory: Callable[[DocumentBlock], BlockProcessor],
    schema: str,
    bytes_per_hash: float,
    block_bytes: int = BLOCK_BYTES,
    hashes_per_page: int | None = None,
) -> DataFrame:
    """Process each block with its corpus-wide hash counts and return the output as rows of `schema`.

    `bytes_per_hash` is the estimated text size per hash and is used only to size the buckets. If
    `hashes_per_page` is set, each block's consecutive hashes are grouped into pages of that size.
    """
    keyed_docs = docs.select(*build_doc_key(), F.col("text").cast("string"))
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES
    doc_sizes = keyed_docs.groupBy(*DOC_KEY_COLUMNS).agg(
        F.sum(row_bytes).alias("all_rows"), F.max(row_bytes).alias("one_row")
    )
    total_bytes, max_duplicate_bytes = (
        doc_sizes.selectExpr("sum(all_rows)", "max(all_rows - one_row)")
        .fillna(0)
        .first()
    )
    if max_duplicate_bytes > block_bytes:
        # Duplicate rows land in the same block and are dropped there, so deduplicate up front only if they won't fit.
        keyed_docs = top_n_per_group(
            keyed_docs, DOC_KEY_COLUMNS, DOC_KEY_COLUMNS, 1
        ).select(*keyed_docs.columns)
    n_blocks = compute_group_count(docs.sparkSession, total_bytes, block_bytes)
    n_buckets = compute_group_count(
        docs.sparkSession, total_bytes / bytes_per_hash, HASHES_PER_BUCKET
    )
    page_field, first_page_field = (
        ({"page": np.uint16}, {"home_page": np.uint64}) if hashes_per_page else ({}, {})
    )
    partials_layout = PackedRecordLayout(
        n_buckets, tag=np.uint32, count=np.uint32, block=np.uint32, **page_field
    )
    totals_layout = PackedRecordLayout(
        n_blocks, key=np.uint64, total=np.int64, **first_page_field
    )

    def truncate_hashes(hashes: np.ndarray) -> np.ndarray:
        """Map hashes to keys with the bucket id in the high 32 bits and an in-bucket tag in the low 32."""
        return mix64(hashes) % np.uint64(n_buckets << 32)

    def count_block_hashes(rows: pa.Table) -> pa.Table:
        keys = truncate_hashes(processor_factory(DocumentBlock(rows)).hashes)
        sorted_keys = np.sort(keys)
        starts, count = find_runs(sorted_keys)
        page = (
            np.minimum.reduceat(np.argsort(keys), starts) // hashes_per_page
            if hashes_per_page
            else None
        )
        block_ids = np.full(len(starts), rows["block"][0].as_py(), np.uint32)
        return partials_layout.pack(
            sorted_keys[starts] >> 32,
            tag=sorted_keys[starts],
            count=count,
            block=block_ids,
            page=page,
        )

    def sum_partial_counts(rows: pa.Table) -> pa.Table:
        partials = partials_layout.unpack(rows)
        order = np.argsort(partials.tag)
        starts, lengths = find_runs(partials.tag[order])
        total = np.repeat(
            np.add.reduceat(partials.count[order], starts, dtype=np.int64), lengths
        )
        first_page = None
        if hashes_per_page:
            pages = (partials.block.astype(np.uint64) << 16 | partials.page)[order]
            first_page = np.repeat(np.minimum.reduceat(pages, starts), lengths)[
                total > 1
            ]
        repeated_idx = order[total > 1]
        key = np.uint64(rows["bucket"][0].as_py() << 32) | partials.tag[repeated_idx]
        return totals_layout.pack(
            partials.block[repeated_idx],
            key=key,
            total=total[total > 1],
            home_page=first_page,
        )

    def process_block(rows: pa.Table, packed_totals: pa.Table) -> pa.Table:
        processor = processor_factory(DocumentBlock(rows))
        totals = totals_layout.unpack(packed_totals)
        order = np.argsort(totals.key)
        idx = find_sorted(totals.key[order], truncate_hashes(processor.hashes))
        # A hash with no total gets index -1, which selects the appended defaults for a single occurrence.
        first_page = (
            np.append(totals.home_page[order], np.uint64(0))[idx]
            if hashes_per_page
            else None
        )
        return processor.conclude(
            HashCounts(np.append(totals.total[order], 1)[idx], first_page)
        )

    block_id = F.pmod(F.xxhash64(*DOC_KEY_COLUMNS), F.lit(n_blocks)).cast("int")
    blocks = group_evenly(keyed_docs.withColumn("block", block_id), "block", n_blocks)
    buckets = partials_layout.deliver(
        blocks.applyInArrow(count_block_hashes, partials_layout.schema)
    )
    totals_by_block = totals_layout.deliver(
        buckets.applyInArrow(sum_partial_counts, totals_layout.schema)
    )
    return blocks.cogroup(totals_by_block).applyInArrow(process_block, schema)
