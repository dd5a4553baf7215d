"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgauge.llm.arrays import lengths_to_offsets, find_runs
from cellgauge.llm.corpus import add_computed_columns, unique_column_name
from cellgauge.llm.texts import TextBatch, iter_slices

UNDETERMINED = "und"
MAX_LANGUAGES = 256
BUCKET_BITS = 16
MAX_NGRAM_LENGTH = 3
SMOOTHING = 0.1
MIN_SCORE = 0.5
MIN_FIT = 0.0

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Language log-priors and n-gram bucket log-probabilities (one row per language).

    Buckets unseen in training would bias predictions towards the language with the least text. They are
    set to 0 in every row, and their log-probability, `log_unused`, contributes only to the goodness of fit.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    log_unused: np.ndarray

    def classify(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the most probable language, its posterior probability and its goodness of fit for each text."""
        languages, (scores, fits) = np.full(len(texts), UNDETERMINED, object), np.zeros(
            (2, len(texts))
        )
        doc_idx, buckets, counts = _sparse_counts(texts)
        if not self.languages or not len(doc_idx):
            return languages, scores, fits
        row_starts, _ = find_runs(doc_idx)
        log_likelihoods = np.column_stack(
            [
                np.add.reduceat(weights.take(buckets) * counts, row_starts)
                for weights in self.log_probabilities
            ]
        )
        # Scale down the log-likelihoods: each character is in n-grams of every length, so they are highly correlated.
        logits = log_likelihoods / MAX_NGRAM_LENGTH + self.log_priors
        best_idx = logits.argmax(axis=1)
        languages[doc_idx[row_starts]] = np.array(self.languages, object)[best_idx]
        scores[doc_idx[row_starts]] = 1 / np.exp(
            logits - logits.max(axis=1, keepdims=True)
        ).sum(axis=1)

        n_unseen = np.add.reduceat(
            (self.log_probabilities[0] == 0).take(buckets) * counts, row_starts
        )
        total_log_likelihood = (
            log_likelihoods[np.arange(len(row_starts)), best_idx]
            + n_unseen * self.log_unused[best_idx]
        )
        fits[doc_idx[row_starts]] = (
            total_log_likelihood / np.add.reduceat(counts, row_starts) / np.log(2)
            + BUCKET_BITS
        )
        return languages, scores, fits


def fit_language_model(
    labelled_docs: DataFrame, smoothing: float = SMOOTHING
) -> LanguageModel:
    """Fit a model from the n-gram counts of `text` per `lang`, ignoring rows where either is null.

    Tasks emit only aggregated counts. Model size is independent of corpus size, at `2**BUCKET_BITS`
    weights per language. Raises `ValueError` if there are more than `MAX_LANGUAGES` languages.
    """
    training_docs = labelled_docs.selectExpr(
        "STRING(text) AS text", "STRING(lang) AS lang"
    ).dropna()
    doc_counts = dict(
        training_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values.")
    languages = tuple(sorted(doc_counts))
    shape = (len(languages), 1 << BUCKET_BITS)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for language in pc.unique(batch["lang"]):
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for row_slice in iter_slices(texts):
                    _, buckets = _extract_ngrams(TextBatch(texts[row_slice]))
                    counts[languages.index(language.as_py())] += np.bincount(
                        buckets, minlength=shape[1]
                    )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": flat_indices, "count": counts.ravel()[flat_indices]}
        )

    ngram_counts = (
        training_docs.mapInArrow(count_ngrams, "cell long, count long")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
    )
    totals = ngram_counts.toArrow()
    counts = np.zeros(shape)
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    smoothed_totals = (counts + smoothing).sum(axis=1)
    log_probabilities = np.log((counts + smoothing) / smoothed_totals[:, None])
    log_probabilities[:, ~counts.any(axis=0)] = 0
    priors = np.array(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    return LanguageModel(
        languages,
        np.log(priors),
        log_probabilities.astype(np.float32),
        np.log(smoothing / smoothed_totals),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its probability `score` and its goodness of fit `lang_fit`, based only on the full `text`.

    The score is relative to the trained languages, so it can be high for a text in none of them. Use the
    fit to detect such texts: it measures the bits saved per n-gram compared with a uniform distribution
    over buckets, and is negative for an unseen script or random letters.

    Null texts, texts without letters, and all texts under a model with no languages get `und` with
    score and fit 0. Ties go to the language that sorts first. Duplicate rows get the same result. Other
    columns are preserved unless they collide with an output column. Empty input returns an empty DataFrame.
    """
    return _add_language_predictions(docs, model, "lang_pred", "score", "lang_fit")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
    min_fit: float = MIN_FIT,
) -> DataFrame:
    """Keep rows, unchanged, that are in one of `languages` (default: all trained) and meet `min_score` and `min_fit`."""
    language_col, score_col, fit_col = (
        unique_column_name(docs, name) for name in ("language", "score", "fit")
    )
    is_target_language = F.col(language_col).isin(
        list(model.languages if languages is None else languages)
    )
    meets_thresholds = (F.col(score_col) >= min_score) & (F.col(fit_col) >= min_fit)
    return (
        _add_language_predictions(docs, model, language_col, score_col, fit_col)
        .where(is_target_language & meets_thresholds)
        .drop(language_col, score_col, fit_col)
    )


def _add_language_predictions(
    docs: DataFrame,
    model: LanguageModel,
    language_col: str,
    score_col: str,
    fit_col: str,
) -> DataFrame:
    # Broadcast only the model's fields, because this package may not be installed on executors.
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(model))

    def classify(texts: TextBatch) -> dict:
        return dict(
            zip(
                (language_col, score_col, fit_col),
                LanguageModel(**broadcast_params.value).classify(texts),
            )
        )

    return add_computed_columns(
        docs, classify, f"{language_col} string, {score_col} double, {fit_col} double"
    )


def _extract_ngrams(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and bucket of each n-gram, after lowercasing and collapsing non-letter runs to one space."""
    lowercased = [f" {text.decode(errors='replace').lower()} " for text in texts.each]
    code_points = np.frombuffer("".join(lowercased).encode("utf-32-le"), np.uint32)
    is_letter = np.char.isalpha(
        np.arange(code_points.max() + 1, dtype=np.uint32).view("U1")
    ).take(code_points)
    offsets = lengths_to_offsets(np.array([len(text) for text in lowercased]))
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = np.logical_or.reduceat(is_letter, offsets[:-1])

    symbols = np.where(is_letter, code_points, np.uint32(ord(" ")))[keep_mask]
    doc_idx = np.repeat(
        np.arange(len(texts), dtype=np.uint32),
        np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64),
    )
    ngram_doc_idx = []
    buckets = []
    hashes = np.zeros(len(symbols) + 1, np.uint32)
    for last_offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            (hashes[:-1] ^ hashes[:-1] >> 15) + symbols[last_offset:]
        ) * _HASH_MULTIPLIER
        is_within_doc = doc_idx[last_offset:] == doc_idx[: len(hashes)]
        ngram_doc_idx.append(doc_idx[last_offset:][is_within_doc])
        buckets.append(hashes[is_within_doc] >> (32 - BUCKET_BITS))
    return np.concatenate(ngram_doc_idx), np.concatenate(buckets)


def _sparse_counts(texts: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text-by-bucket count matrix in COO format (rows, columns, values), in row-major order."""
    doc_idx, buckets = _extract_ngrams(texts)
    flat_indices = np.sort(
        doc_idx.astype(np.min_scalar_type(len(texts) << BUCKET_BITS)) << BUCKET_BITS
        | buckets
    )
    run_starts, counts = find_runs(flat_indices)
    flat_indices = flat_indices[run_starts]
    return (
        flat_indices >> BUCKET_BITS,
        (flat_indices & (1 << BUCKET_BITS) - 1).astype(np.intp),
        counts.astype(np.float64),
    )
