"""Check the reports on the sample tables against their SQL or a Python reference implementation."""

import hashlib
import zlib

import duckdb
import pytest

from cellgauge.llm import reports
from cellgauge.sources.tables import table_path
from tests.llm import test_byte_dedup, test_personal_data
from tests.llm.corpora import tokenize_words
from tests.support.rows import assert_same_rows, collect_rows, read_table_rows


@pytest.fixture(scope="module")
def docs(sample_dir) -> dict[int, dict]:
    return {row["doc_id"]: row for row in read_table_rows(sample_dir, "documents")}


def run_report_by_doc_id(report, spark, sample_dir, docs) -> dict[int, dict]:
    rows = collect_rows(report(spark, sample_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(docs)
    return {row["doc_id"]: row for row in rows}


@pytest.mark.parametrize(
    "report",
    [
        reports.nearest_embeddings,
        reports.benchmark_overlap,
        reports.deduplicated_lines,
        reports.deduplicated_passages,
        reports.similar_document_groups,
    ],
)
def test_report_matches_reference_sql(spark, sample_dir, report):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(table_path(sample_dir, name)).create_view(name)
        result = connection.execute(reports.get_report_sql(report))
        expected = [
            dict(zip((column[0] for column in result.description), row))
            for row in result.fetchall()
        ]
    assert_same_rows(report(spark, sample_dir), expected)


def test_deduplicated_bytes(spark, sample_dir, docs):
    actual = run_report_by_doc_id(reports.deduplicated_bytes, spark, sample_dir, docs)
    expected_rows = test_byte_dedup.brute_force_dedup(
        [(doc_id, doc["text"]) for doc_id, doc in docs.items()]
    )
    for doc_id, expected in zip(docs, expected_rows):
        counts = (
            expected["n_bytes"],
            expected["n_removed"],
            len(expected["removed_spans"]),
        )
        assert tuple(actual[doc_id].values()) == (
            doc_id,
            *counts,
            hashlib.sha256(expected["kept_bytes"]).hexdigest(),
        )


def test_personal_data_spans_include_pattern_matches_and_ignore_prose(
    spark, sample_dir, docs
):
    for doc_id, row in run_report_by_doc_id(
        reports.personal_data_spans, spark, sample_dir, docs
    ).items():
        text = docs[doc_id]["text"]
        base_spans = [
            ":".join(map(str, span))
            for span in test_personal_data.find_reference_matches(text)
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == ",".join(base_spans).count(kind)
            for kind in test_personal_data.PATTERNS
        )
        assert set(base_spans) <= set(row["spans"].split(","))
        assert "secret" in row["spans"] or 'token = "' not in text
        assert not row["spans"] or any(character.isdigit() for character in text)


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir, docs):
    actual = run_report_by_doc_id(reports.document_languages, spark, sample_dir, docs)
    held_out = [doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 4 == 2]
    assert [doc_id for doc_id in docs if actual[doc_id]["held_out"]] == held_out
    assert sum(
        actual[doc_id]["lang_pred"] == docs[doc_id]["lang"] for doc_id in held_out
    ) >= 0.97 * len(held_out)


def test_document_licenses(spark, sample_dir, docs):
    phrases = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }
    for doc_id, row in run_report_by_doc_id(
        reports.document_licenses, spark, sample_dir, docs
    ).items():
        words = tokenize_words(docs[doc_id]["text"])
        ngrams = {
            (i, " ".join(words[i : i + n])) for i in range(len(words)) for n in (3, 4)
        }
        matches = {i: phrases[ngram] for i, ngram in ngrams if ngram in phrases}
        assert (row["n_words"], row["n_base"]) == (len(words), len(matches))
        assert (row["first_word"], row["last_word"]) == (
            min(matches, default=None),
            max(matches, default=None),
        )
        assert row["base_labels"] == ",".join(sorted(set(matches.values())))
        assert set(matches.values()) <= set(row["labels"].split(","))
        assert ("gpl-3" in row["labels"]) == (
            "general public license version 3" in " ".join(words)
        )
