"""Full-text search over the stored indices."""

import re
from collections.abc import Collection, Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.catalog import job
from cellgauge.functions.jsontext import extract_string_fields
from cellgauge.functions.values import all_of
from cellgauge.operators.frames import with_columns_evaluated_once
from cellgauge.plans.dashboards.hardware import passes
from cellgauge.streaming.router import read_indices, route_table, stored_indices

PHRASE_SEPARATOR = ";"
SAVED_SEARCHES = (
    "metrohub; CPU load",
    "eNB=100001; ho.out",
    "l1800; fdd",
    "unknown",
    "ABRI ÉTÉ",
)


def search_documents(
    documents: DataFrame, searches: Sequence[Sequence[str]]
) -> DataFrame:
    """Return one row per search (numbered from 1) and document that matches all of its phrases.

    Text is tokenized into lowercase alphanumeric terms. A phrase matches a top-level string field
    containing its terms consecutively; a phrase with no terms never matches. All searches share one
    scan, and a substring prefilter limits parsing to candidate documents.
    """
    normalized_fields = F.transform(
        extract_string_fields("document"),
        lambda field: field.withField("text", _normalize_terms(field["text"])),
    )

    def find_matching_fields(phrase: str) -> Column:
        terms = F.nullif(_normalize_terms(F.lit(phrase)), F.lit(" "))
        return F.filter("fields", lambda field: field["text"].contains(terms))["name"]

    lowercased = with_columns_evaluated_once(documents, lowered=F.lower("document"))
    candidates = lowercased.where(
        reduce(or_, map(_may_match, searches), F.col("document").contains("\\u"))
    )
    hits = F.array(
        *(F.array(*map(find_matching_fields, phrases)) for phrases in searches)
    ).cast("array<array<array<string>>>")
    return (
        with_columns_evaluated_once(candidates, fields=normalized_fields)
        .select("*", F.posexplode(hits).alias("at", "hits"))
        .where(F.forall("hits", lambda field_names: F.array_size(field_names) > 0))
        .select(
            (F.col("at") + 1).alias("search_no"),
            *documents.columns,
            F.array_join(F.sort_array(F.array_distinct(F.flatten("hits"))), "|").alias(
                "matched_fields"
            ),
        )
    )


def _normalize_terms(text: Column) -> Column:
    """Normalize text to lowercase terms, separated and surrounded by single spaces."""
    return F.lower(
        F.regexp_replace(F.concat(F.lit(" "), text, F.lit(" ")), r"[^\p{L}\p{N}]+", " ")
    )


def _may_match(phrases: Sequence[str]) -> Column:
    """Build a substring prefilter. Uses only ASCII, since lowercasing other letters can be context-sensitive."""
    return all_of(
        F.col("lowered").contains(token.lower())
        for token in re.findall("[A-Za-z0-9]+", " ".join(phrases))
    )


@job
def index_search(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    searches: Collection[str] = SAVED_SEARCHES,
    indices: Collection[str] = (),
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Search the stored indices for words and phrases in any field, and list every matching document.

    Each search is a semicolon-separated list of phrases that must all match. If `data_dir` has no
    `indices`, its messages are first routed into `state_dir`. Returns one row per search and document.
    """
    index_dir = stored_indices(spark, data_dir) or route_table(
        spark, data_dir, state_dir
    )
    documents = read_indices(spark, index_dir, start, end).where(
        passes({"index_name": indices})
    )
    matches = search_documents(
        documents, [search.split(PHRASE_SEPARATOR) for search in searches]
    )
    return matches.select(
        "search_no", "index_name", "msg_offset", "event_time", "matched_fields"
    )
