import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellgauge.llm.byte_dedup import remove_repeated_bytes
from cellgauge.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.corpora import (
    collect_in_order,
    make_indexed_documents,
    generate_text,
    get_doc_rank,
    positions_to_spans,
    generate_edge_case_corpus,
)


def brute_force_dedup(rows: list[tuple], min_bytes: int = 50) -> list[dict]:
    encoded_docs = [
        (get_doc_rank(doc_id), (text or "").encode()) for doc_id, text in rows
    ]
    min_ranks = {}
    results = []
    for rank, data in sorted(encoded_docs):
        for pos in range(len(data) - min_bytes + 1):
            min_ranks.setdefault(data[pos : pos + min_bytes], rank)
    for rank, data in encoded_docs:
        starts = [
            pos
            for pos in range(len(data) - min_bytes + 1)
            if min_ranks[data[pos : pos + min_bytes]] < rank
        ]
        removed = {pos for start in starts for pos in range(start, start + min_bytes)}
        kept_bytes = bytes(byte for pos, byte in enumerate(data) if pos not in removed)
        results.append(
            {
                "n_bytes": len(data),
                "n_removed": len(removed),
                "removed_spans": positions_to_spans(removed),
                "kept_bytes": kept_bytes,
            }
        )
    return results


def assert_matches_brute_force(spark, rows, min_bytes=50, **options):
    results = collect_in_order(
        remove_repeated_bytes(make_indexed_documents(spark, rows), min_bytes, **options)
    )
    for row, expected in zip(results, brute_force_dedup(rows, min_bytes), strict=True):
        assert {name: row[name] for name in expected} == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=60).map(bytes),
    st.integers(1, 70),
)
def test_suffix_array_is_sorted_and_lcp_matches_brute_force(data, depth):
    text = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(text, depth)
    prefixes = [data[pos : pos + depth] for pos in suffix_array]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert sorted(suffix_array) == list(range(len(data))) and padded == sorted(padded)
    for previous, current, lcp in zip(
        prefixes, prefixes[1:], build_lcp_array(text, suffix_array, depth)[1:]
    ):
        assert lcp == max(
            n
            for n in range(min(len(previous), len(current)) + 1)
            if previous[:n] == current[:n]
        )


@pytest.mark.parametrize(
    "options", [{}, {"copies_per_route": 2, "block_bytes": 8000}, {"min_bytes": 9}]
)
def test_edge_case_corpus_matches_brute_force(spark, options):
    assert_matches_brute_force(spark, generate_edge_case_corpus(), **options)


def test_salting_frequent_passage_preserves_exact_results(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 30)
    rows = [
        (doc_id, f"{generate_text(rng, 5, 3)} {passage} {generate_text(rng, 5, 3)}")
        for doc_id in range(600)
    ]
    assert_matches_brute_force(spark, rows, copies_per_route=16)


def test_default_minimum_match_length_is_50_bytes(spark):
    text = "".join(map(chr, range(48, 98)))
    rows = [(1, text), (2, f"<{text[:49]}>"), (3, f"!{text}!"), (1, text + text)]
    results = collect_in_order(
        remove_repeated_bytes(make_indexed_documents(spark, rows))
    )
    assert [row["text"] for row in results] == [text, rows[1][1], "!!", text + text]


def test_splitting_multibyte_character_yields_valid_utf8(spark):
    rows = [(1, "x" * 49 + "é"), (2, "x" * 49 + "è"), (3, None)]
    _, split_row, null_row = collect_in_order(
        remove_repeated_bytes(make_indexed_documents(spark, rows))
    )
    assert (split_row["kept_bytes"], split_row["text"], null_row["text"]) == (
        b"\xa8",
        "�",
        None,
    )
