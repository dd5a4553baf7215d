"""Exact near-duplicate detection using a grouped prefix-filter join over word shingles.

The join follows Bouros, Ge and Mamoulis, "Spatio-Textual Similarity Joins" (2012).

1. Sort each document's shingles by ascending corpus frequency. Two similar sets must share one of
   their first few shingles, the prefix. Shingles that occur once cannot match and only count towards set size.
2. Deduplicate equivalent sets into one member, and group members with the same prefix and size.
3. Apply size and positional filters to pairs of groups that share a prefix shingle. Only the
   remaining candidates are expanded into member pairs and verified.

A cluster of near duplicates would produce a quadratic number of pairs. To avoid this, the first pass
pairs each group only with the most central group of each of its prefix shingles, which connects most
of a cluster. The second pass checks the remaining cross-component pairs, since edges within a component
cannot change the result. Hot shingles that still have many members are verified in tiles instead of pairwise.
"""

import math
from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellgauge.llm.arrays import (
    lengths_to_offsets,
    hash_ngrams,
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
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    MAX_RANK,
    join_on_doc_key,
    build_doc_key,
    materialize,
    unique_column_name,
)
from cellgauge.llm.tiles import assign_tiles, compare_tiles, min_reachable_labels
from cellgauge.operators.components import NODES_PER_TASK, connected_components
from cellgauge.operators.frames import with_columns_evaluated_once

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
# A prefix shingle with more members than this is a hot key and is verified in tiles.
MAX_PAIRWISE_MEMBERS = 32

_BYTES_PER_SHINGLE = 6
_SETS_SCHEMA = f"{DOC_KEY_SCHEMA}, size long, copy_key binary, shared array<long>, prefix_length long"
_EDGES_SCHEMA = "component long, other_component long, similarity double"
_GROUP_COLUMNS = ["group", "size", "n_shared", "prefix"]


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the smallest `doc_id` in the document's connected component.

    Each document is represented by the set of 64-bit hashes of its n-grams of `shingle_words` words,
    split on ASCII whitespace and ASCII-lowercased. A shorter text is a single shingle. Two documents
    share an edge if the Jaccard similarity of their sets is at least `similarity`, compared without rounding.

    Null or blank texts have no shingles and no edges. Documents with a null `doc_id` are matched
    normally, and `component_id` is null if every id in the component is null. Matching uses only the
    text, even for rows that share an id. Other columns are preserved unless they collide with an
    output column. Empty input returns an empty DataFrame.
    """
    components = _compute_components(docs, shingle_words, similarity, block_bytes)
    component_id = F.nullif(F.col("first.doc_rank"), F.lit(MAX_RANK)).alias(
        "component_id"
    )
    return join_on_doc_key(
        docs,
        components.select(
            *DOC_KEY_COLUMNS, F.col("size").alias("n_shingles"), component_id
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep the row with the smallest `doc_id`, unchanged, from each of the `near_duplicate_components`.

    Ties on id are broken by text hash, and repeated rows are deduplicated. All null and blank texts are kept.
    """
    components = _compute_components(docs, shingle_words, similarity, block_bytes)
    key_cols = [unique_column_name(docs, name) for name in DOC_KEY_COLUMNS]
    row_number_col = unique_column_name(docs, "copy")
    is_blank = ~F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    representatives = materialize(
        components.where(F.col("first") == F.struct(*DOC_KEY_COLUMNS)).select(
            *DOC_KEY_COLUMNS
        ),
        "firsts",
    ).toDF(*key_cols)
    keyed_docs = docs.where(~is_blank).withColumns(dict(zip(key_cols, build_doc_key())))
    deduplicated = keyed_docs.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(*key_cols).orderBy(*key_cols)),
    ).where(F.col(row_number_col) == 1)
    return (
        deduplicated.join(representatives, key_cols, "left_semi")
        .drop(*key_cols, row_number_col)
        .union(docs.where(is_blank))
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all edges of `near_duplicate_components` as equivalence class pairs, plus class membership.

    Documents are in the same class if they match each other and are equally similar to every other
    document, as exact duplicates are. The first DataFrame has `class_id`, a greater `other_class_id`
    and their `similarity`. The second has the `doc_id` and `class_id` of each distinct document that
    could have an edge. A cluster of n distinct near duplicates produces about n * n / 2 pairs, a cost
    that computing only the components avoids.
    """
    threshold = _parse_threshold(shingle_words, similarity)
    sets, members = _build_sets_and_members(docs, shingle_words, threshold, block_bytes)
    edges = _find_cross_component_edges(
        _init_components(members), members, threshold, _extract_all_edges
    )
    distinct_edges = edges.where("component < other_component").distinct()
    doc_id = F.nullif(F.col("doc_rank"), F.lit(MAX_RANK))
    membership = sets.join(members.select("copy_key", "member"), "copy_key").select(
        doc_id, "member"
    )
    return distinct_edges.toDF(
        "class_id", "other_class_id", "similarity"
    ), membership.toDF("doc_id", "class_id")


class _ShingleBlockProcessor:
    """Builds the shingle set of each document in a block, then sorts it by ascending corpus frequency."""

    def __init__(self, block: DocumentBlock, shingle_words: int, threshold: Fraction):
        self.block, self.threshold = block, threshold
        words = block.texts.words()
        word_hashes = block.texts.hashes(words, fold_case=True)
        word_counts = words.counts
        ngrams = np.append(
            hash_ngrams(word_hashes, shingle_words), np.zeros(shingle_words, np.uint64)
        )
        for doc_idx in np.flatnonzero(
            (word_counts > 0) & (word_counts < shingle_words)
        ):
            ngrams[words.bounds[doc_idx]] = xxhash.xxh3_64_intdigest(
                word_hashes[words.bounds[doc_idx] : words.bounds[doc_idx + 1]]
            )
        ngram_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
        shingles = ngrams[concat_ranges(words.bounds[:-1], ngram_counts)]
        offsets = lengths_to_offsets(ngram_counts)
        for doc_shingles in np.split(shingles, offsets[1:-1]):
            doc_shingles.sort()
        run_starts, _ = find_runs(shingles, lengths_to_segment_ids(ngram_counts))
        self.hashes = shingles[run_starts]
        self.bounds = np.searchsorted(run_starts, offsets)

    def conclude(self, counts: HashCounts) -> pa.Table:
        rank = self.block.doc_rank
        text_hash = self.block.text_hash
        size = np.diff(self.bounds)
        n_shared = np.diff(lengths_to_offsets(counts.total > 1)[self.bounds])
        min_overlap = -(-size * self.threshold.numerator // self.threshold.denominator)
        prefix_length = n_shared - min_overlap + 1
        copy_keys = [None] * len(size)
        shared = [None] * len(size)
        for doc_idx in np.flatnonzero(n_shared >= np.maximum(min_overlap, 1)):
            doc_slice = slice(self.bounds[doc_idx], self.bounds[doc_idx + 1])
            frequency_order = np.argsort(counts.total[doc_slice], kind="stable")
            shared[doc_idx] = self.hashes[doc_slice][
                frequency_order[-n_shared[doc_idx] :]
            ].view(np.int64)
            # Same-size sets that differ only in unique shingles become one member if they meet the threshold.
            can_merge = _meets_threshold(
                n_shared[doc_idx], 2 * size[doc_idx], self.threshold
            )
            key_fields = (
                [size[doc_idx]]
                if can_merge
                else [size[doc_idx], rank[doc_idx], text_hash[doc_idx]]
            )
            copy_keys[doc_idx] = xxhash.xxh3_128_digest(
                np.append(key_fields, shared[doc_idx])
            )
        return pa.table(
            {
                "doc_rank": rank,
                "text_hash": text_hash,
                "size": size,
                "copy_key": pa.array(copy_keys, pa.binary()),
                "shared": pa.array(shared, pa.list_(pa.int64())),
                "prefix_length": prefix_length,
            }
        )


def _meets_threshold(overlap, size_sum, threshold: Fraction):
    """Check whether two sets meet the Jaccard threshold, given their overlap and total size as numbers or columns."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _parse_threshold(shingle_words: int, similarity: float) -> Fraction:
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and similarity above 0 and at most 1."
        )
    return Fraction(similarity).limit_denominator(1_000_000)


def _compute_components(
    docs: DataFrame, shingle_words: int, similarity: float, block_bytes: int
) -> DataFrame:
    """Return each document key with its set `size` and `first`, the smallest key in its component."""
    threshold = _parse_threshold(shingle_words, similarity)
    sets, members = _build_sets_and_members(docs, shingle_words, threshold, block_bytes)
    member_components = _merge_components(
        _init_components(members),
        _verify_pairs(_pair_with_leaders(members, threshold), members, threshold),
    )
    member_components = _merge_components(
        member_components,
        _find_cross_component_edges(
            member_components, members, threshold, _extract_spanning_edges
        ),
    )

    doc_components = sets.select(*DOC_KEY_COLUMNS, "size", "copy_key").join(
        member_components.select("copy_key", "component"), "copy_key"
    )
    representatives = doc_components.groupBy("component").agg(
        F.min(F.struct(*DOC_KEY_COLUMNS)).alias("first")
    )
    with_representative = doc_components.join(
        materialize(representatives, "firsts"), "component"
    ).select(*DOC_KEY_COLUMNS, "size", "first")
    return with_representative.union(
        sets.where(F.col("copy_key").isNull()).select(
            *DOC_KEY_COLUMNS, "size", F.struct(*DOC_KEY_COLUMNS)
        )
    )


def _build_sets_and_members(
    docs: DataFrame, shingle_words: int, threshold: Fraction, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the per-document shingle sets and the members: those sets deduplicated by `copy_key` and assigned ids."""
    processor_factory = partial(
        _ShingleBlockProcessor, shingle_words=shingle_words, threshold=threshold
    )
    sets = materialize(
        process_with_hash_counts(
            docs, processor_factory, _SETS_SCHEMA, _BYTES_PER_SHINGLE, block_bytes
        ),
        "shingle-sets",
    )
    distinct_sets = (
        sets.where(F.col("copy_key").isNotNull())
        .drop(*DOC_KEY_COLUMNS)
        .dropDuplicates(["copy_key"])
    )
    with_prefix = distinct_sets.withColumns(
        {
            "n_shared": F.size("shared"),
            "prefix": F.slice("shared", 1, F.col("prefix_length").cast("int")),
        }
    )
    id_cols = {
        "member": F.monotonically_increasing_id(),
        "group": F.xxhash64("size", "n_shared", "prefix"),
    }
    return sets, materialize(
        with_prefix.withColumns(id_cols).drop("prefix_length"), "members"
    )


def _init_components(members: DataFrame) -> DataFrame:
    return members.drop("shared").withColumn("component", F.col("member"))


def _merge_components(
    member_components: DataFrame, verified_edges: DataFrame
) -> DataFrame:
    edges = materialize(verified_edges.drop("similarity"), "links")
    n_edges = edges.count()
    if not n_edges:
        return member_components
    # Larger partitions let each task merge more edges locally, which leaves fewer iterations.
    components = connected_components(
        edges.coalesce(math.ceil(n_edges / NODES_PER_TASK))
    )
    merged = member_components.join(
        components.toDF("component", "merged"), "component", "left"
    )
    return materialize(
        merged.withColumn("component", F.coalesce("merged", "component")).drop(
            "merged"
        ),
        "components",
    )


def _build_postings(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one posting per group and prefix shingle. `largest` bounds the size of a match sharing no earlier shingle."""
    exploded = groups.select("*", F.posexplode("prefix").alias("position", "shingle"))
    max_size_sum = f"(n_shared - position) * {threshold.numerator + threshold.denominator}L DIV {threshold.numerator}"
    return exploded.withColumn("largest", F.expr(max_size_sum) - F.col("size")).drop(
        "prefix", "n_shared", "position"
    )


def _add_other_prefix(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"other_{name}" for name in df.columns if name != "shingle"}
    )


def _join_candidate_pairs(postings: DataFrame, other_postings: DataFrame) -> DataFrame:
    return postings.join(_add_other_prefix(other_postings), "shingle").where(
        "other_size <= largest AND size <= other_largest"
    )


def _aggregate_postings(postings: DataFrame, *keys: str) -> DataFrame:
    """Aggregate postings by key into a summary that passes the candidate filter whenever any of them does."""
    return postings.groupBy(*keys).agg(
        F.min("size").alias("size"),
        F.max("largest").alias("largest"),
        F.min("component").alias("lowest"),
        F.max("component").alias("highest"),
        F.sum("n_members").alias("n_members"),
    )


def _pair_with_leaders(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each member with its group's leader and with the leader of each prefix shingle's most central group."""
    groups = members.groupBy(*_GROUP_COLUMNS).agg(F.min("member").alias("leader"))
    postings = _build_postings(groups, threshold)
    centrality = F.struct(
        (F.col("largest") / F.col("size")).alias("slack"), "size", "largest", "leader"
    )
    centres = postings.groupBy("shingle").agg(
        F.max(centrality).alias("centre"), F.count("*").alias("n_groups")
    )
    # Materialize aggregates before joining them back; otherwise Spark cannot split a skewed join.
    centres = materialize(
        centres.where("n_groups > 1").select("shingle", "centre.*"), "centres"
    )
    centre_pairs = _join_candidate_pairs(postings, centres).select(
        "group", "other_leader"
    )
    group_pairs = centre_pairs.union(groups.select("group", "leader")).distinct()
    pairs = (
        _init_components(members)
        .join(group_pairs, "group")
        .where("member != other_leader")
    )
    return pairs.selectExpr(
        "member",
        "component",
        "other_leader AS other_member",
        "other_leader AS other_component",
    )


def _filter_cross_component_postings(postings: DataFrame) -> DataFrame:
    """Keep candidate postings whose shingle spans multiple components, and add its member count as `crowd`."""
    shingle_summaries = materialize(
        _aggregate_postings(postings, "shingle").where("lowest < highest"), "contested"
    )
    posting_cols = [name for name in postings.columns if name != "crowd"]
    return materialize(
        _join_candidate_pairs(postings, shingle_summaries).selectExpr(
            *posting_cols, "other_n_members AS crowd"
        ),
        "postings",
    )


def _find_cross_component_edges(
    member_components: DataFrame,
    members: DataFrame,
    threshold: Fraction,
    extract_edges: Callable[..., list],
) -> DataFrame:
    """Verify all cross-component member pairs whose groups pass the candidate filter."""
    groups = member_components.groupBy(*_GROUP_COLUMNS, "component").agg(
        F.count("*").alias("n_members")
    )
    # Filter twice: pruning postings that cannot match leaves many shingles with a single component.
    postings = _filter_cross_component_postings(
        _filter_cross_component_postings(_build_postings(groups, threshold))
    )
    pairwise_postings, hot_postings = (
        postings.where(f"crowd {op} {MAX_PAIRWISE_MEMBERS}") for op in ("<=", ">")
    )

    join_keys = ["group", "component"]
    other_join_keys = ["other_group", "other_component"]
    membership = member_components.select("member", *join_keys)
    group_pairs = (
        _join_candidate_pairs(pairwise_postings, pairwise_postings)
        .where("component < other_component")
        .select(*join_keys, *other_join_keys)
        .distinct()
    )
    edges = _verify_pairs(
        group_pairs.join(membership, join_keys).join(
            _add_other_prefix(membership), other_join_keys
        ),
        members,
        threshold,
    )
    if hot_postings.isEmpty():
        return edges
    return edges.union(
        _verify_in_tiles(
            hot_postings.join(membership, join_keys), members, threshold, extract_edges
        )
    )


def _verify_pairs(
    pairs: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the component ids and Jaccard similarity of the member pairs that meet the threshold."""
    sets = members.select("member", "size", "shared")
    paired_sets = pairs.join(sets, "member").join(
        _add_other_prefix(sets), "other_member"
    )
    with_overlap = with_columns_evaluated_once(
        paired_sets,
        overlap=F.size(F.array_intersect("shared", "other_shared")).cast("long"),
    )
    overlap = F.col("overlap")
    size_sum = F.col("size") + F.col("other_size")
    matches = with_overlap.where(_meets_threshold(overlap, size_sum, threshold))
    return matches.select(
        "component",
        "other_component",
        (overlap / (size_sum - overlap)).alias("similarity"),
    )


def _verify_in_tiles(
    postings: DataFrame,
    members: DataFrame,
    threshold: Fraction,
    extract_edges: Callable[..., list],
) -> DataFrame:
    """Find the edges among the members of `postings` by comparing them in tiles.

    A member's `family` is its hottest shingle, and its `clan` is the hottest `family` among members it shares a shingle with.
    """
    postings = materialize(postings, "crowds")
    hottest_shingle = F.max(F.struct("crowd", "shingle")).alias("family")
    with_family = postings.join(
        postings.groupBy("member").agg(hottest_shingle), "member"
    )
    clan_by_shingle = materialize(
        with_family.groupBy("shingle").agg(F.max("family").alias("clan")), "clans"
    )
    by_member = postings.join(clan_by_shingle, "shingle").groupBy(
        "member", "component", "size"
    )
    tiles = assign_tiles(
        materialize(
            by_member.agg(hottest_shingle, F.max("clan").alias("clan")), "families"
        )
    )
    summaries = _aggregate_postings(
        postings.join(tiles.drop("component"), "member"), "shingle", "tile"
    )
    cross_component_filter = "tile <= other_tile AND least(lowest, other_lowest) < greatest(highest, other_highest)"
    tile_pairs = (
        _join_candidate_pairs(summaries, summaries)
        .where(cross_component_filter)
        .select("tile", "other_tile")
        .distinct()
    )

    def verify_tile_pair(
        left: pa.Table, right: pa.Table, overlap: np.ndarray
    ) -> pa.Table:
        size_sum = np.add.outer(left["size"].to_numpy(), right["size"].to_numpy())
        components = left["component"].to_numpy(), right["component"].to_numpy()
        edges = extract_edges(
            *components,
            _meets_threshold(overlap, size_sum, threshold),
            overlap,
            size_sum,
        )
        return pa.table(edges, names=["component", "other_component", "similarity"])

    sets = members.select("member", "size", "shared").join(tiles, "member")
    return compare_tiles(sets, tile_pairs, verify_tile_pair, _EDGES_SCHEMA)


def _extract_all_edges(
    left: np.ndarray, right: np.ndarray, is_linked: np.ndarray, *sizes: np.ndarray
) -> list:
    (row_idx, col_idx), (overlap, size_sum) = np.nonzero(is_linked), (
        matrix[is_linked] for matrix in sizes
    )
    return [
        *np.sort([left[row_idx], right[col_idx]], axis=0),
        overlap / (size_sum - overlap),
    ]


def _extract_spanning_edges(
    left: np.ndarray, right: np.ndarray, is_linked: np.ndarray, *_: np.ndarray
) -> list:
    """Return at most one edge per member, to the smallest component id reachable within the two tiles."""
    components = np.concatenate([left, right])
    min_labels = min_reachable_labels(components, is_linked)
    is_relabelled = min_labels < components
    return [
        min_labels[is_relabelled],
        components[is_relabelled],
        pa.nulls(is_relabelled.sum(), pa.float64()),
    ]
