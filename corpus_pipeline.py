"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents`
and `benchmark` tables. Every stage except the last preserves the columns of `documents`, and
empty input produces empty output. Usage: `spark-submit corpus_pipeline.py TABLES OUTPUT`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.llm.corpus import materialize, read_corpus_table
from cellgauge.llm.decontamination import drop_contaminated
from cellgauge.llm.jaccard_join import drop_near_duplicates
from cellgauge.llm.language import fit_language_model, filter_by_language
from cellgauge.llm.line_dedup import remove_shared_lines
from cellgauge.llm.packing import pack_documents
from cellgauge.session import build_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as one of the languages in `lang` with probability above 0.5.

    Drops null texts, texts with no letters and texts that fit no language better than chance.
    Rows with a null `lang` are classified like any other. If every `lang` is null, there are no
    training labels and the result is empty.
    """
    return filter_by_language(docs, fit_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in its first document, and recompute `n_chars`.

    Drops documents whose resulting text is null or blank. Duplicate rows are preserved.
    """
    cleaned = remove_shared_lines(docs, with_counts=False).where(
        F.col("text").rlike(r"\S")
    )
    return (
        cleaned.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles).

    Duplicate rows are reduced to one. Null and blank texts never match and are all preserved.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are preserved."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row's tokens to positions in sequences. A null or empty text counts as one end-of-text token."""
    return pack_documents(docs)


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and plan its training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the plan")
    args = parser.parse_args()
    with build_session("corpus pipeline") as spark:
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
