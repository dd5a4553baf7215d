"""All names, addresses, numbers and keys in this file are synthetic test data."""

import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellgauge.llm.crf import Beliefs, Graph, Weights
from cellgauge.llm.identifiers import find_candidates
from cellgauge.llm.mentions import prior_weights
from cellgauge.llm.personal_data import (
    find_personal_data,
    fit_tagger,
    mask_personal_data,
)
from tests.llm.corpora import documents, collect_in_order, make_indexed_documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    "a",
    "_",
    "@",
    "b.c",
    ".",
    " ",
    "-",
    "+",
    "(",
    "é",
    "0",
    "1.2",
    "255.",
    "256",
    "4242 4242",
    "+49 30 1234",
]


def find_reference_matches(text: str) -> list[tuple]:
    def is_valid(kind: str, match: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", match)]
        luhn_digits = [
            digit * 2 % 9 or digit if i % 2 else digit
            for i, digit in enumerate(reversed(digits))
        ]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in match.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and sum(luhn_digits) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def mask_texts(spark, texts: list, tagger: Weights) -> list:
    docs = make_indexed_documents(spark, [(None, text) for text in texts]).coalesce(1)
    return [row["text"] for row in collect_in_order(mask_personal_data(docs, tagger))]


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_valid_identifiers_match_reference_regexes(text):
    assert [
        candidate[:3] for candidate in find_candidates(text) if candidate.is_valid
    ] == find_reference_matches(text)


@pytest.mark.parametrize("n_edges, tolerance", [(3, 1e-3), (4, 0.03)])
def test_marginals_are_exact_on_chain_and_approximate_with_skip_edge(
    n_edges, tolerance
):
    rng = np.random.default_rng(0)
    weights = Weights(rng.normal(size=(4, 3)), rng.normal(size=(2, 3, 3)))
    edges = np.array([(0, 1, 0), (1, 2, 0), (2, 3, 0), (0, 3, 1)])[:n_edges]
    exact = np.zeros((4, 3))
    for labels in itertools.product(range(3), repeat=4):
        edge_score = sum(
            weights.edges[kind, labels[tail], labels[head]]
            for tail, head, kind in edges
        )
        exact[range(4), labels] += np.exp(
            weights.nodes[range(4), labels].sum() + edge_score
        )
    beliefs = Beliefs(Graph(np.arange(4)[:, None], *edges.T), weights)
    assert beliefs.marginals() == pytest.approx(
        exact / exact.sum(axis=1, keepdims=True), abs=tolerance
    )


def test_labels_propagate_to_distant_mentions_only_within_document(spark):
    filler = " and so on" * 300
    expected = {
        f"ask Dr. Okafor{filler}; then Okafor left": f"ask Dr. [PERSON]{filler}; then [PERSON] left",
        "then Okafor left": "then Okafor left",
        "Émile came. My name is Émile.": "[PERSON] came. My name is [PERSON].",
        'use a1b2c3d4e5 for it\ntoken = "A1B2C3D4E5"': 'use [SECRET] for it\ntoken = "[SECRET]"',
        "use a1b2c3d4e5 for it": "use a1b2c3d4e5 for it",
        "tel: 555-010-9999, or dial 5550109999": "tel: [PHONE], or dial [PHONE]",
        f"sign in with AKIA{'X' * 16} today": "sign in with [SECRET] today",
        "order 5550109999": "order 5550109999",
        "The cat sat. " * 2000: "The cat sat. " * 2000,
        "Very " * 500 + "12 " * 500: "Very " * 500 + "12 " * 500,
    }
    assert mask_texts(spark, list(expected), prior_weights()) == list(expected.values())


@pytest.mark.parametrize("n_repeats", [1, 8, 40, 20_000])
def test_single_cue_labels_all_preceding_and_following_mentions(spark, n_repeats):
    def make_text(cue: str, entity: str) -> str:
        return (
            f"so {entity} came, " * n_repeats
            + f"{cue} {entity}"
            + f", and {entity} 12 went" * n_repeats
        )

    cases = [
        ("Dr.", "Okafor", "[PERSON]"),
        ("token =", "a1b2c3d4e5", "[SECRET]"),
        ("Dr.", "Ada Okafor", "[PERSON]"),
    ]
    cases += [
        ("the", "Okafor", "Okafor"),
        ("the", "Big Apple", "Big Apple"),
        ("the", "a1b2c3d4e5", "a1b2c3d4e5"),
    ]
    actual = mask_texts(
        spark, [make_text(cue, entity) for cue, entity, _ in cases], prior_weights()
    )
    assert [
        text == make_text(cue, mask) for text, (cue, _, mask) in zip(actual, cases)
    ] == [True] * len(cases)


def test_label_propagates_to_surname_and_cued_name_stays_masked_despite_non_person_uses(
    spark,
):
    places = "Green Park, Green Lane, Green Hill, Green Bay"
    expected = {
        "Dr. Ada Okafor"
        + ", then Okafor" * 30: "Dr. [PERSON]"
        + ", then [PERSON]" * 30,
        f"Dr. Green saw {places}": f"Dr. [PERSON] saw {places}",
    }
    assert mask_texts(spark, list(expected), prior_weights()) == list(expected.values())


def test_spans_use_code_point_offsets_and_are_empty_for_degenerate_texts(spark):
    texts = [
        "🙂 é a@example.com 192.0.2.1",
        None,
        "",
        "9" * 300_000,
        "a" * 300_000 + "@",
        "+4242424242424242",
    ]
    actual = collect_in_order(
        find_personal_data(
            make_indexed_documents(spark, [(1, text) for text in texts]),
            prior_weights(),
        )
    )
    spans = [
        [(span["kind"], span["start"], span["end"]) for span in row["spans"]]
        for row in actual
    ]
    assert spans == [
        [("email", 4, 17), ("ip", 18, 27)],
        [],
        [],
        [],
        [],
        [("card", 1, 17)],
    ]


def test_tagger_trained_on_pattern_matches_detects_mistyped_cards(spark):
    docs = documents(
        spark,
        [(i, f"order {i} was paid with 4242424242424242 today") for i in range(50)],
    )
    mistyped = ["paid with 4242424242424243 in 2024"]
    assert mask_texts(spark, mistyped, prior_weights()) == mistyped
    assert mask_texts(spark, mistyped, fit_tagger(docs)) == ["paid with [CARD] in 2024"]


def test_tagger_trained_on_annotations_generalizes_to_held_out_texts(spark):
    rng = random.Random(0)
    texts = [
        f"key {rng.randbytes(16).hex()} of build b{rng.randrange(10**6, 10**7)}"
        for _ in range(250)
    ]
    schema = (
        "text string, annotations array<struct<kind: string, start: long, end: long>>"
    )
    annotated_df = spark.createDataFrame(
        [(text, [("secret", 4, 36)]) for text in texts[:200]], schema
    )
    actual = mask_texts(spark, texts[200:], fit_tagger(annotated_df, ["secret"]))
    assert actual == [f"key [SECRET]{text[36:]}" for text in texts[200:]]
