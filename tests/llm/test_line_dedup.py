import numpy as np
import pytest

from cellgauge.llm.line_dedup import LineIndex, build_line_index, remove_shared_lines
from cellgauge.llm.perfect_hash import PerfectHash
from tests.llm.corpora import (
    ascii_lower,
    documents,
    collect_in_order,
    make_indexed_documents,
    get_doc_rank,
    generate_edge_case_corpus,
)


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    first_doc_by_line, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: get_doc_rank(row[0])):
        for line in (text or "").split("\n"):
            first_doc_by_line.setdefault(normalize(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or first_doc_by_line[normalize(line)] == doc_id
        ]
        results.append(
            (text and "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return results


@pytest.mark.parametrize("n_keys", [0, 1, 2, 65, 50_000])
def test_perfect_hash_is_minimal_and_compact(n_keys):
    keys = np.random.default_rng(0).integers(0, 2**64, (n_keys, 2), np.uint64)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n_keys))
    assert sum(array.nbytes for array in perfect_hash) <= 0.7 * n_keys + 200


@pytest.mark.parametrize("resident_bytes", [1 << 20, 0])
def test_in_memory_and_sharded_lookups_match_brute_force(spark, resident_bytes):
    rows = generate_edge_case_corpus()
    docs = make_indexed_documents(spark, rows)
    index = build_line_index(docs, lines_per_shard=20)
    results = collect_in_order(
        remove_shared_lines(docs, index, resident_bytes=resident_bytes)
    )
    assert index.n_shards > 5
    assert [
        (row["text"], row["n_lines"], row["n_dropped"]) for row in results
    ] == brute_force_dedup(rows)


def test_keys_ignore_ascii_case_and_surrounding_whitespace_and_count_code_points(spark):
    first_text = "Ten chars.\nnine char\néééééééé\nÉcole normale\nTen chars."
    rows = [
        (1, first_text),
        (2, " TEN CHARS.\r\nnine char\néééééééé\nécole normale\nten chars.\n"),
    ]
    results = collect_in_order(remove_shared_lines(make_indexed_documents(spark, rows)))
    assert [row["text"] for row in results] == [
        first_text,
        "nine char\néééééééé\nécole normale\n",
    ]


def test_saved_index_deduplicates_new_documents_without_shuffle(spark, tmp_path):
    path = str(tmp_path / "line index")
    build_line_index(
        documents(
            spark,
            [(1, "accept all cookies\nseen only once"), (2, "accept all cookies")],
        ),
        path,
    )
    new_lines = "\n".join(f"a new line {i}" for i in range(2000))
    new_docs = documents(
        spark, [(3, f"Accept all cookies\nseen only once\n{new_lines}")]
    )
    cleaned = remove_shared_lines(new_docs, LineIndex.load(spark, path))
    assert cleaned.first()["text"] == f"seen only once\n{new_lines}"
    assert "Exchange" not in cleaned._jdf.queryExecution().executedPlan().toString()
