import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellgauge.llm.substring_dedup import (
    PrefixPartition,
    remove_repeated_passages,
    encode_suffixes,
)
from cellgauge.llm.suffix_tree import iter_internal_nodes, duplicate_row_mask
from tests.llm.corpora import (
    split_on_whitespace,
    collect_in_order,
    make_indexed_documents,
    generate_text,
    get_doc_rank,
    positions_to_spans,
    generate_edge_case_corpus,
)


def brute_force_dedup(rows: list[tuple], window: int = 20) -> list[tuple]:
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: get_doc_rank(row[0])):
        words, removed = split_on_whitespace(row[1]), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        remaining_words = [word for i, word in enumerate(words) if i not in removed]
        results[row] = (
            len(words),
            len(removed),
            positions_to_spans(removed),
            remaining_words,
        )
    return [results[row] for row in rows]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", min_size=5, max_size=5), max_size=30))
def test_internal_nodes_match_pairwise_common_prefixes(rows):
    matrix = np.frombuffer("".join(rows).encode(), np.uint8).reshape(-1, 5)
    nodes = {}
    for level in iter_internal_nodes(matrix):
        for depth, leaves in zip(
            level.depth, np.split(level.leaves, np.cumsum(level.size))
        ):
            nodes[rows[leaves[0]][:depth]] = list(leaves)
    labels = {
        os.path.commonprefix([a, b]) for i, a in enumerate(rows) for b in rows[:i]
    }
    assert nodes == {
        label: [i for i, row in enumerate(rows) if row.startswith(label)]
        for label in labels
    }
    assert list(duplicate_row_mask(matrix)) == [
        row in rows[:i] for i, row in enumerate(rows)
    ]


@pytest.mark.parametrize(
    "window, options",
    [(20, {}), (20, {"suffixes_per_group": 150, "block_bytes": 8000}), (4, {})],
)
def test_matches_brute_force_on_edge_case_corpus(spark, window, options):
    rows = generate_edge_case_corpus()
    actual = collect_in_order(
        remove_repeated_passages(make_indexed_documents(spark, rows), window, **options)
    )
    for row, expected in zip(actual, brute_force_dedup(rows, window), strict=True):
        assert (
            row["n_words"],
            row["n_removed"],
            row["removed_spans"],
            split_on_whitespace(row["text"]),
        ) == expected


def test_two_stage_shuffle_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr("cellgauge.llm.parcels.MAX_DIRECT_BUCKETS", 4)
    rows = generate_edge_case_corpus()
    actual = collect_in_order(
        remove_repeated_passages(
            make_indexed_documents(spark, rows), block_bytes=20_000
        )
    )
    assert [row["removed_spans"] for row in actual] == [
        spans for _, _, spans, _ in brute_force_dedup(rows)
    ]


def test_preserves_whitespace_around_remaining_words(spark):
    rows = [
        (2, " x\ty a  b c\n\nz "),
        (1, "a b c"),
        (3, "A b c"),
        (4, "q q q q q"),
        (5, None),
    ]
    actual = collect_in_order(
        remove_repeated_passages(make_indexed_documents(spark, rows), window=3)
    )
    assert [row["text"] for row in actual] == [" x\ty z ", "a b c", "A b c", "q ", None]


def test_skewed_prefix_is_partitioned_by_longer_prefixes(spark):
    rng = random.Random(0)
    rows = [
        (i, 0, 0, 1, f"of the {generate_text(rng, 8)}".encode()) for i in range(3000)
    ]
    chunks_df = spark.createDataFrame(
        rows,
        "doc_rank long, text_hash long, start long, n_windows long, content binary",
    )
    partition = PrefixPartition.plan(chunks_df, window=10, capacity=100)
    batches = encode_suffixes(chunks_df.toArrow().to_batches(), window=10)
    sizes = Counter(
        prefix for suffixes, _ in batches for prefix in partition.prefixes(suffixes)[0]
    )
    assert (
        len(partition.crowded) == 2
        and max(sizes.values()) <= 100
        and sizes.total() == 3000
    )
