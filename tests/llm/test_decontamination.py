import random
import re

import pytest

from cellgauge.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from tests.llm.corpora import (
    documents,
    collect_in_order,
    make_indexed_documents,
    tokenize_words,
    positions_to_spans,
    generate_edge_case_corpus,
)


def make_benchmark(spark, items: list[tuple]):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[pos : pos + ngram_size])
            for pos in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in range(len(words) - ngram_size + 1):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        positions_to_spans(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions),
    )


@pytest.mark.parametrize("hashes_per_pass", [1 << 20, 40])
def test_single_and_multi_pass_match_brute_force(spark, hashes_per_pass):
    rows = generate_edge_case_corpus()
    rng = random.Random(0)
    sources = [tokenize_words(text) for _, text in rng.sample(rows, 25)]
    items = [
        (item_id, ", ".join(words[3 : 3 + rng.choice([2, 9, 10, 11, 30])]))
        for item_id, words in enumerate(sources)
    ]
    items += [
        items[0],
        (None, items[1][1]),
        (None, "ONE"),
        (90, None),
        (91, "?!"),
        (92, "GRößE übermäßig"),
    ]
    results = collect_in_order(
        find_contamination(
            make_indexed_documents(spark, rows),
            make_benchmark(spark, items),
            10,
            hashes_per_pass,
        )
    )
    for row, (_, text) in zip(results, rows, strict=True):
        actual = (
            row["n_words"],
            row["n_hit"],
            row["hit_spans"],
            row["item_ids"],
            row["contaminated"],
        )
        assert actual == brute_force_contamination(text, items)


def test_removes_contaminated_spans_or_documents(spark):
    rows = [
        (1, '"Keep" What_is, two+two? this; what is two two'),
        (2, "What is two?"),
        (3, None),
        (1, "Keep"),
    ]
    docs = make_indexed_documents(spark, rows)
    benchmark = make_benchmark(spark, [(1, "what is two two")])
    cleaned = [
        row["text"]
        for row in collect_in_order(remove_contaminated_spans(docs, benchmark))
    ]
    assert cleaned == ['"Keep" this; ', "What is two?", None, "Keep"]
    assert [
        row["row"] for row in collect_in_order(drop_contaminated(docs, benchmark))
    ] == [1, 2, 3]


def test_empty_benchmark_flags_no_contamination(spark):
    assert not find_contamination(
        documents(spark, [(1, "a b")]), make_benchmark(spark, [])
    ).first()["contaminated"]


def test_uses_broadcast_semi_join_without_python_udfs(spark, executed_plans):
    find_contamination(
        documents(spark, [(1, "a b")]), make_benchmark(spark, [(1, "a")])
    ).collect()
    plans = "".join(executed_plans)
    assert re.search("BroadcastHashJoin .* LeftSemi", plans) and not re.search(
        "Python|Arrow|Pandas", plans
    )
