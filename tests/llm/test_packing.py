import base64
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from cellgauge.llm.packing import (
    SEQUENCE_COSTS,
    best_fit_decreasing,
    pack_documents,
    pack_lengths,
    build_training_sequences,
)
from cellgauge.llm.tokens import DEFAULT_VOCABULARY, SPLIT_PATTERN, with_token_counts
from tests.llm.corpora import (
    documents,
    collect_in_order,
    make_indexed_documents,
    generate_edge_case_corpus,
)


def test_assigns_item_to_best_fit_bin():
    packing = best_fit_decreasing(np.array([1, 7, 5, 4]), {10: 1})
    assert (list(packing.bin), list(packing.offset), list(packing.load)) == (
        [1, 0, 1, 1],
        [9, 0, 0, 5],
        [7, 10],
    )


def test_opens_bin_with_lowest_cost_per_token_then_downsizes():
    costs = {4: 6, 8: 8, 16: 20}
    assert list(best_fit_decreasing(np.array([3, 3, 3, 3, 3]), costs).capacity) == [
        8,
        8,
        4,
    ]
    assert list(best_fit_decreasing(np.array([12, 4, 4]), costs).capacity) == [16, 4]
    assert list(best_fit_decreasing(np.array([6, 6, 6]), {6: 7, 10: 10}).capacity) == [
        6,
        6,
        6,
    ]


def test_plan_assigns_each_token_once_with_low_padding(spark):
    rng = random.Random(0)
    rows = [(doc_id, int(rng.lognormvariate(6, 1.3)) + 1) for doc_id in range(3000)]
    rows += [(None, 20_000), (1, 8192), (2, 8193), *[(5, 100)] * 5000]
    lengths_df = spark.createDataFrame(
        [*rows, (7, None), (8, 0)], "doc_id long, n_tokens long"
    )
    plan = pack_lengths(lengths_df, pieces_per_shard=2000).collect()

    expected_chunks = [
        (doc_id, start // 8192, start, min(8192, n - start))
        for doc_id, n in rows
        for start in range(0, n, 8192)
    ]
    assert Counter(tuple(row)[:4] for row in plan) == Counter(expected_chunks)
    sequences = defaultdict(list)
    for row in sorted(plan, key=lambda row: row.offset):
        assert row.offset == sum(chunk.n_tokens for chunk in sequences[row.sequence_id])
        sequences[row.sequence_id].append(row)
    for *_, last in sequences.values():
        assert last.sequence_tokens == last.offset + last.n_tokens
        assert last.sequence_length == min(
            length for length in SEQUENCE_COSTS if length >= last.sequence_tokens
        )
    assert sum(n for _, n in rows) > 0.995 * sum(
        chunks[0].sequence_length for chunks in sequences.values()
    )
    assert Counter(
        pack_lengths(lengths_df.repartition(3), pieces_per_shard=2000).collect()
    ) == Counter(plan)


@pytest.fixture(scope="module")
def encoding() -> tiktoken.Encoding:
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_sequences_contain_exactly_the_input_tokens(spark, encoding):
    rows = generate_edge_case_corpus()
    expected = Counter()
    actual = Counter()
    for doc_id, text in rows:
        tokens = (*encoding.encode_ordinary(text or ""), encoding.n_vocab)
        expected.update(
            (doc_id, tokens[start : start + 8192])
            for start in range(0, len(tokens), 8192)
        )
    for row in build_training_sequences(documents(spark, rows)).collect():
        assert len(row.token_ids) <= row.sequence_length
        actual.update(
            zip(row.doc_ids, map(tuple, np.split(row.token_ids, row.offsets[1:])))
        )
    assert actual == expected


def test_token_counts_match_full_text_encoding(spark, encoding):
    rows = [
        *generate_edge_case_corpus(),
        (1, "it's  two   spaces \n\n  <|endoftext|> a  b   c 12 345 ! "),
    ]
    token_counts = [
        row["n_tokens"]
        for row in collect_in_order(
            with_token_counts(make_indexed_documents(spark, rows))
        )
    ]
    assert token_counts == [
        len(encoding.encode_ordinary(text or "")) for _, text in rows
    ]


def test_empty_text_counts_as_one_token_and_empty_table_yields_empty_plan(spark):
    docs = documents(
        spark,
        [(1, None), (2, ""), (None, "the end")],
        n_tokens=[9, 9, 9],
        shard=[0, 1, 2],
    )
    assert {row.doc_id: row.n_tokens for row in pack_documents(docs).collect()} == {
        1: 1,
        2: 1,
        None: 3,
    }
    assert pack_documents(documents(spark, [])).isEmpty()
