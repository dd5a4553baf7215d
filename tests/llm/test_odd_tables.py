"""Contract tests for how operators and stages handle empty tables, nulls and column name collisions."""

import pytest
from pyspark.sql import functions as F

from cellgauge.llm.byte_dedup import remove_repeated_bytes
from cellgauge.llm.decontamination import find_contamination, remove_contaminated_spans
from cellgauge.llm.jaccard_join import near_duplicate_components
from cellgauge.llm.language import fit_language_model, identify_languages
from cellgauge.llm.licenses import scan_licenses
from cellgauge.llm.line_dedup import remove_shared_lines
from cellgauge.llm.personal_data import find_personal_data
from cellgauge.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import INTERNAL_COLUMN_NAMES, documents


def as_benchmark(docs):
    return docs.selectExpr("doc_id AS item_id", "text")


OPERATORS = {
    "bytes": (
        remove_repeated_bytes,
        ["n_bytes", "n_removed", "removed_spans", "kept_bytes"],
    ),
    "passages": (remove_repeated_passages, ["n_words", "n_removed", "removed_spans"]),
    "lines": (remove_shared_lines, ["n_lines", "n_dropped"]),
    "lines in shards": (
        lambda docs: remove_shared_lines(docs, resident_bytes=-1),
        ["n_lines", "n_dropped"],
    ),
    "components": (near_duplicate_components, ["n_shingles", "component_id"]),
    "contamination": (
        lambda docs: find_contamination(docs, as_benchmark(docs)),
        ["n_words", "n_hit", "hit_spans", "item_ids", "contaminated"],
    ),
    "spans": (
        lambda docs: remove_contaminated_spans(docs, as_benchmark(docs)),
        ["n_words", "n_hit", "hit_spans", "item_ids", "contaminated"],
    ),
    "languages": (
        lambda docs: identify_languages(docs, fit_language_model(docs)),
        ["lang_pred", "score", "lang_fit"],
    ),
    "licenses": (scan_licenses, ["n_words", "matches", "labels", "score"]),
    "personal data": (find_personal_data, ["spans"]),
}


@pytest.mark.parametrize("name", OPERATORS)
@pytest.mark.parametrize(
    "rows",
    [[], [(None, None), (None, None), (1, ""), (2, "a few words of text")]],
    ids=len,
)
def test_preserves_rows_and_passthrough_columns_and_overwrites_output_columns(
    spark, name, rows
):
    operator, output_columns = OPERATORS[name]
    passthrough_columns = [
        column for column in INTERNAL_COLUMN_NAMES if column not in output_columns
    ]
    docs = documents(spark, rows).withColumns(
        dict.fromkeys([*passthrough_columns, *output_columns], F.lit("mine"))
    )
    docs = docs.withColumn("lang", F.lit(None).cast("string"))
    result_df = operator(docs)
    assert result_df.columns == docs.columns
    results = result_df.collect()
    assert len(results) == len(rows)
    assert all(
        row[column] == "mine" for row in results for column in passthrough_columns
    )
    assert not any(
        row[column] == "mine" for row in results for column in output_columns
    )
