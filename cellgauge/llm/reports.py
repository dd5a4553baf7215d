"""Reports that apply each operator to a full table in a data directory, as functions of `(spark, data_dir)`.

Reports contain counts and SHA-256 digests instead of texts, so that two runs can be compared cheaply.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.catalog import Job
from cellgauge.llm.byte_dedup import remove_repeated_bytes
from cellgauge.llm.corpus import read_corpus_table
from cellgauge.llm.decontamination import find_contamination
from cellgauge.llm.identifiers import IDENTIFIER_KINDS
from cellgauge.llm.jaccard_join import near_duplicate_components
from cellgauge.llm.language import fit_language_model, identify_languages
from cellgauge.llm.license_templates import KEY_PHRASES
from cellgauge.llm.licenses import scan_licenses
from cellgauge.llm.line_dedup import remove_shared_lines
from cellgauge.llm.packing import pack_documents
from cellgauge.llm.personal_data import format_spans, find_personal_data
from cellgauge.llm.search import quantize, top_inner_products
from cellgauge.llm.substring_dedup import remove_repeated_passages


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan for packing document pieces into training sequences of 512 to 8,192 tokens."""
    return pack_documents(_read_texts(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding by inner product, quantizing to steps of 1/64."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 64).alias("vector"))
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document fall in a ten-word benchmark n-gram, and which items match."""
    contamination = find_contamination(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    n_items = F.size("item_ids").cast("long").alias("n_items")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        _sha256(item_ids, "items"),
        "contaminated",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of each document: counts and a digest of what the patterns find, and all spans."""
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(_read_texts(spark, data_dir)).select(
        "doc_id",
        *map(count_matches, IDENTIFIER_KINDS),
        _sha256(format_spans(pattern_spans), "base"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% split marked `held_out`."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    model = fit_language_model(docs.where(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line deduplication per document, keeping each shared line only in the first document containing it."""
    deduplicated = remove_shared_lines(_read_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", _sha256(F.coalesce("text", F.lit("")), "kept")
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report passage deduplication per document, keeping only the first occurrence of each 20-word sequence."""
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir))
    remaining_words = F.concat_ws(
        " ", F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0)
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(remaining_words, "kept")
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with at least 0.85 Jaccard similarity on four-word shingles."""
    components = near_duplicate_components(
        _read_texts(spark, data_dir), shingle_words=4, similarity=0.85
    )
    return components.select("doc_id", "n_shingles", "component_id")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document names or quotes. The `base` columns cover only key phrase matches."""
    phrase_matches = F.filter(
        "matches", lambda match: match["template"] < len(KEY_PHRASES)
    )
    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(phrase_matches).cast("long").alias("n_base"),
        F.array_min(phrase_matches["start"]).alias("first_word"),
        F.array_max(phrase_matches["start"]).alias("last_word"),
        F.array_join(
            F.sort_array(F.array_distinct(phrase_matches["label"])), ","
        ).alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def deduplicated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report byte-level deduplication per document, removing 50-byte substrings found in an earlier document."""
    deduplicated = remove_repeated_bytes(_read_texts(spark, data_dir))
    n_spans = F.size("removed_spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id", "n_bytes", "n_removed", n_spans, _sha256(F.col("kept_bytes"), "kept")
    )


def get_report_sql(report: Job) -> str | None:
    """Return the report's equivalent DuckDB query over the same tables, or None if it cannot be expressed in SQL."""
    sql_file = resources.files(__package__) / f"{report.__name__}.sql"
    return sql_file.read_text("utf-8") if sql_file.is_file() else None


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _sha256(column: Column, prefix: str) -> Column:
    return F.sha2(column, 256).alias(f"{prefix}_sha256")
