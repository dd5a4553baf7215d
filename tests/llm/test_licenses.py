import itertools
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellgauge.llm.licenses import scan_licenses
from cellgauge.llm.templates import Automaton, tokenize_words
from tests.llm.corpora import collect_in_order, make_indexed_documents

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
 * associated documentation files (the "Software"), to deal in the Software without restriction, including without
 * limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
 * Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
 * The above copyright notice and this permission notice shall be included in all copies or substantial portions of
 * the Software."""
GPL_NOTICE = """under the terms of the GNU General Public License as published by the Free Software Foundation; either
version 2 of the License"""


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("abc", max_size=9))
def test_automaton_matches_equivalent_regex(letters):
    optional = "<<beginOptional>>b <<beginOptional>>a<<endOptional>> c<<endOptional>>"
    automaton = Automaton(f'A, {optional} <<var;name="x";words="1-2">> b')
    match = automaton.match(tokenize_words(" ".join(letters)))
    assert bool(match) == bool(re.match("a(ba?c)?.{1,2}b", letters))
    assert not match or re.fullmatch("a(ba?c)?.{1,2}b", letters[: match.n_words])


def test_templates_support_leading_regions_and_few_required_words(spark):
    patterns = {
        "a b": "ab",
        "c": "c",
        "a b <<var>> c": "ab.{0,12}c",
        '<<var;words="1-2">> a <<var;words="1-1">> b': ".{1,2}a.b",
        '<<beginOptional>>c <<beginOptional>>b<<endOptional>> a<<endOptional>> <<var;words="1-1">> b': "(cb?a)?.b",
        "a <<beginOptional>>b c<<endOptional>>": "a(bc)?",
    }
    inputs = [
        "".join(letters)
        for length in range(7)
        for letters in itertools.product("abc", repeat=length)
    ]
    docs = make_indexed_documents(
        spark, [(None, " ".join(letters)) for letters in inputs]
    )
    results = collect_in_order(
        scan_licenses(
            docs, [(pattern, template) for template, pattern in patterns.items()]
        )
    )
    for letters, row in zip(inputs, results):
        assert row["labels"] == sorted(
            pattern for pattern in patterns.values() if re.search(pattern, letters)
        )
        assert all(
            re.fullmatch(match["label"], letters[match["start"] : match["end"]])
            for match in row["matches"]
        )


def test_match_includes_optional_title_and_variable_region_of_original_length(spark):
    holders = "the first holder and " * 5
    template = f'<<beginOptional>>Tiny License<<endOptional>> <<var;original="{holders}";match=".+">> Use it freely.'
    rows = [
        (1, f"See: Tiny License. {holders} Use it freely!"),
        (2, "See: use it freely"),
        (3, "Tiny License, use it"),
    ]
    results = collect_in_order(
        scan_licenses(make_indexed_documents(spark, rows), [("tiny", template)])
    )
    spans = [
        [(match["start"], match["end"], match["n_literal"]) for match in row["matches"]]
        for row in results
    ]
    assert spans == [[(1, 26, 5)], [(1, 4, 3)], []]


@pytest.mark.parametrize(
    "template",
    [
        "a b c <<beginOptional>>d",
        "a b c <<endOptional>>",
        "<<other>> a",
        "<<beginOptional>>a<<endOptional>>",
        "",
    ],
)
def test_rejects_malformed_templates(spark, template):
    with pytest.raises(ValueError):
        scan_licenses(make_indexed_documents(spark, []), [("label", template)])


def test_required_text_must_match_while_marked_regions_may_vary(spark):
    expected = {
        MIT_GRANT: ["mit"],
        MIT_GRANT.replace("Software is", "Materials are")
        .replace("Software", "Materials")
        .upper(): ["mit"],
        MIT_GRANT.replace(
            "notice shall", "notice (including the next paragraph) shall"
        ): ["mit"],
        MIT_GRANT.replace("and/or sell", "but not sell"): [],
        MIT_GRANT[:300]: [],
        GPL_NOTICE: ["gpl-2"],
        "GNU General Public License (GPL), version 3. All rights reserved": [
            "all-rights-reserved",
            "gpl-3",
        ],
        "thunder the MIT license, cc by ncs": [],
        "word " * 200_000 + "Apache License, Version 2.0": ["apache-2"],
        "": [],
        None: [],
    }
    results = collect_in_order(
        scan_licenses(
            make_indexed_documents(spark, [(None, text) for text in expected])
        )
    )
    assert [row["labels"] for row in results] == list(expected.values())
    assert all(
        0.5 <= row["score"] < 1 if row["labels"] else row["score"] == 0
        for row in results
    )


def test_reports_all_matches_without_crossing_document_boundaries(spark):
    rows = [(1, "é cc_by-NC; CC BY NC under the"), (2, "MIT license cc by"), (3, "nc")]
    results = collect_in_order(
        scan_licenses(make_indexed_documents(spark, rows).coalesce(1))
    )
    assert [
        [(match["start"], match["end"]) for match in row["matches"]] for row in results
    ] == [[(1, 4), (4, 7)], [], []]
    assert [row["n_words"] for row in results] == [9, 4, 1]
