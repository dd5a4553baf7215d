"""Finding and removing benchmark passages in training documents, with built-in functions only.

The benchmark becomes a hash set of its normalised word windows. Every window of every document
probes that set where the document is read. Only the hits are shuffled, to compare their words.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellgauge.llm.corpus import (
    DOC_KEY_COLUMNS,
    join_on_doc_key,
    build_doc_key,
    materialize,
    unique_column_name,
    total_span_length,
)
from cellgauge.operators.frames import broadcast_if_small, union_all

WINDOW_WORDS = 10
# This many hashes make a broadcast of about 200 MB.
HASHES_PER_PASS = 4_000_000

# ASCII other than digits and letters separates words. Java matches listed characters three times as fast as ranges.
_SEPARATORS = "".join(
    f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    hashes_per_pass: int = HASHES_PER_PASS,
) -> DataFrame:
    """Mark the words of each document that lie in a window of a `benchmark` item (`item_id`, `text`).

    A window is `window` consecutive words of an item, or all of a shorter one. Words are runs of
    digits, letters and non-ASCII characters, with A to Z in lower case. Adds `n_words`, `n_hit`,
    `hit_spans` (maximal, in words from 0), `item_ids` (sorted) and `contaminated`. A benchmark
    with more windows than `hashes_per_pass` is broadcast in parts, with one pass over the documents each.

    A null or empty text has no words, on either side. An item with a null id hits, but is not
    listed, and repeated items count once. Every row gets its own text's result, whatever its
    `doc_id`. Other columns pass through, unless named like a result. An empty benchmark hits nothing.
    """
    n_words = F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    hits = _aggregate_hits_by_document(
        _find_window_hits(docs, benchmark, window, hashes_per_pass)
    )
    # Counting before the join lets a caller who needs no text leave it out of the shuffle.
    marked = join_on_doc_key(docs.withColumn("n_words", n_words), hits)
    filled = marked.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("hit_spans", "item_ids")}
    )
    return filled.withColumns(
        {
            "n_hit": total_span_length("hit_spans"),
            "contaminated": F.size("hit_spans") > 0,
        }
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    hashes_per_pass: int = HASHES_PER_PASS,
) -> DataFrame:
    """As `find_contamination`, and `text` loses the hit words, each with the separators that follow it."""
    marked = find_contamination(docs, benchmark, window, hashes_per_pass)
    spans = F.col("hit_spans")

    def kept_words(words: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(words))
        gaps = F.zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return F.array_join(F.flatten(gaps), "")

    leading = F.regexp_extract("text", f"^[{_SEPARATORS}]*", 0)
    with_separators = F.regexp_extract_all(
        "text", F.lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0
    )
    # Passing the words through a lambda has them extracted once rather than for each gap.
    cleaned = F.concat(leading, F.transform(F.array(with_separators), kept_words)[0])
    return marked.withColumn(
        "text", F.when(F.col("contaminated"), cleaned).otherwise(F.col("text"))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    hashes_per_pass: int = HASHES_PER_PASS,
) -> DataFrame:
    """Keep, unchanged, the rows in which `find_contamination` finds nothing."""
    keys = [unique_column_name(docs, name) for name in DOC_KEY_COLUMNS]
    hits = _find_window_hits(docs, benchmark, window, hashes_per_pass)
    contaminated = broadcast_if_small(
        materialize(hits.select(*DOC_KEY_COLUMNS).distinct(), "contaminated").toDF(
            *keys
        )
    )
    return (
        docs.withColumns(dict(zip(keys, build_doc_key())))
        .join(contaminated, keys, "left_anti")
        .drop(*keys)
    )


def _tokenize_words() -> Column:
    return F.regexp_extract_all(
        F.translate("text", _UPPER_CASE, _UPPER_CASE.lower()), F.lit(_WORD_PATTERN), 0
    )


def _explode_windows(rows: DataFrame) -> DataFrame:
    """One row for each `window` of `length` consecutive `words`, with its `start` and `hash`."""
    starts = rows.select("*", F.posexplode("words").alias("start", "word"))
    whole = starts.where(F.col("start") + F.col("length") <= F.size("words"))
    windows = whole.withColumn(
        "window", F.slice("words", F.col("start") + 1, F.col("length"))
    )
    return windows.withColumn("hash", F.xxhash64("window")).drop("words", "word")


def _find_window_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, hashes_per_pass: int
) -> DataFrame:
    """One row for each place at which a document holds a window, with the `item_ids` that have the window."""
    if window < 1:
        raise ValueError("window must be at least 1.")
    items = benchmark.select(
        "item_id", F.explode(F.array(_tokenize_words())).alias("words")
    )
    item_windows = _explode_windows(
        items.withColumn("length", F.least(F.size("words"), F.lit(window)))
    )
    distinct = item_windows.groupBy("hash", "window").agg(
        F.collect_set("item_id").alias("item_ids")
    )
    known = materialize(distinct, "benchmark-windows")
    n_windows, lengths = known.agg(
        F.count("*"), F.collect_set(F.size("window"))
    ).first()
    n_passes = max(math.ceil(n_windows / hashes_per_pass), 1)

    texts = docs.select(*build_doc_key(), "text").select(
        *DOC_KEY_COLUMNS, F.explode(F.array(_tokenize_words())).alias("words")
    )
    probes = _explode_windows(
        texts.withColumn("length", F.explode(F.lit(sorted(lengths) or [window])))
    )

    def suspects(part: int) -> DataFrame:
        hashes = known.select("hash").where(F.pmod("hash", F.lit(n_passes)) == part)
        return materialize(
            probes.join(F.broadcast(hashes), "hash", "left_semi"), "suspects"
        )

    verified = union_all(map(suspects, range(n_passes))).join(known, ["hash", "window"])
    return verified.select(*DOC_KEY_COLUMNS, "start", "length", "item_ids")


def _aggregate_hits_by_document(hits: DataFrame) -> DataFrame:
    places = F.collect_set(F.struct("start", "length"))
    words = F.transform(
        places,
        lambda place: F.sequence(place["start"], place["start"] + place["length"] - 1),
    )
    covered = hits.groupBy(*DOC_KEY_COLUMNS).agg(
        F.sort_array(F.array_distinct(F.flatten(words)))
        .cast("array<long>")
        .alias("covered"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )
    firsts = F.filter(
        "covered", lambda word, i: ~F.get("covered", i - 1).eqNullSafe(word - 1)
    )
    lasts = F.filter(
        "covered", lambda word, i: ~F.get("covered", i + 1).eqNullSafe(word + 1)
    )
    spans = F.zip_with(
        firsts,
        lasts,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
    return covered.select(*DOC_KEY_COLUMNS, spans.alias("hit_spans"), "item_ids")
