import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cellgauge.sources.tables import table_path
from tests.llm.corpora import (
    INTERNAL_COLUMN_NAMES,
    documents,
    apply_random_edits,
    generate_text,
)

RNG = random.Random(0)
ARTICLE = generate_text(RNG, 300)
FOOTER = generate_text(RNG, 8)
QUESTION = generate_text(RNG, 25)
ROWS = [
    (1, f"{ARTICLE}\n{FOOTER}"),
    (2, f"{generate_text(RNG, 40)}\n{FOOTER}"),
    (3, "1234 ... 5678"),
    (4, None),
    (5, ""),
    (6, apply_random_edits(RNG, ARTICLE, 2)),
    (7, f"{generate_text(RNG, 50)} {QUESTION}"),
    *[(8, generate_text(RNG, 30))] * 2,
    (9, f"{FOOTER}\n"),
    (None, generate_text(RNG, 20_000)),
]


def write_tables(spark, data_dir, rows: list[tuple]) -> str:
    extra_columns = {
        "lang": F.when(F.col("doc_id") != 2, "en"),
        "n_chars": F.length("text").cast("long"),
    }
    docs = documents(spark, rows).withColumns(
        extra_columns
        | dict.fromkeys([*INTERNAL_COLUMN_NAMES, "n_lines"], F.lit("mine"))
    )
    docs.write.parquet(table_path(data_dir, "documents"))
    documents(spark, [(1, QUESTION)]).toDF("item_id", "text").write.parquet(
        table_path(data_dir, "benchmark")
    )
    return str(data_dir)


def test_each_stage_filters_documents_and_preserves_schema(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, ROWS)
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    schema, doc_ids_by_stage = docs.schema, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(table_path(data_dir, name))
        docs = spark.read.parquet(table_path(data_dir, name))
        assert docs.schema == schema
        doc_ids_by_stage[name] = [
            row.doc_id for row in docs.orderBy("doc_id").collect()
        ]
    assert doc_ids_by_stage == {
        "language_id": [None, 1, 2, 6, 7, 8, 8, 9],
        "line_dedup": [None, 1, 2, 6, 7, 8, 8],
        "jaccard_join": [None, 1, 2, 7, 8],
        "decontamination": [None, 1, 2, 8],
    }
    remaining_rows = docs.collect()
    assert [row.doc_id for row in remaining_rows if FOOTER in row.text] == [1]
    assert all(
        row.n_chars == len(row.text) and row.n_lines == row.score == "mine"
        for row in remaining_rows
    )


@pytest.mark.parametrize(
    "rows, packed", [(ROWS, {None, 1, 2, 8}), ([], set())], ids=["odd rows", "no rows"]
)
def test_run_packs_remaining_documents(spark, tmp_path, rows, packed):
    plan = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows))
    assert {row.doc_id for row in plan.collect()} == packed
