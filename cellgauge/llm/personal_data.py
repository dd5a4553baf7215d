"""Finding and masking personal data with patterns and a skip-chain conditional random field.

Patterns find the identifiers that can be checked. The field labels every token that could be
personal data by its shape, its context and its other mentions: a name that is introduced once by
"Dr.", or a key that is assigned once to "token", is found wherever it recurs in the document.
"""

from collections.abc import Collection, Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellgauge.llm import crf
from cellgauge.llm.arrays import find_runs
from cellgauge.llm.corpus import add_computed_columns
from cellgauge.llm.identifiers import IDENTIFIER_KINDS, find_candidates
from cellgauge.llm.mentions import LABELS, Mentions, prior_weights
from cellgauge.llm.texts import TextBatch, iter_slices

SAMPLE_DOCUMENTS = 500
SAMPLE_DOCUMENT_BYTES = 20_000

_BATCH_BYTES = 1 << 16
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"


def fit_tagger(
    docs: DataFrame,
    annotated_kinds: Collection[str] = (),
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_document_bytes: int = SAMPLE_DOCUMENT_BYTES,
) -> crf.Weights:
    """Train the CRF on at most `sample_documents` distinct texts of at most `sample_document_bytes` each.

    Identifier labels come from pattern matches; a match that fails validation is left unlabelled.
    Labels for `annotated_kinds` come from the `annotations` column, an array of `kind`, `start` and
    `end` in code points. Other kinds keep their prior weights. Texts that could contain a label are
    sampled by hash; if there are none, the prior weights are returned.
    """
    annotations = (
        F.col("annotations") if annotated_kinds else F.array().cast(_SPANS_TYPE)
    )
    texts = docs.select(
        "text", annotations.alias("annotations"), F.xxhash64("text").alias("draw")
    )
    may_have_labels = (
        F.col("annotations").isNotNull()
        if annotated_kinds
        else F.col("text").rlike("[0-9@]")
    )
    eligible_docs = texts.where(
        (F.octet_length("text") <= sample_document_bytes) & may_have_labels
    )
    sample_hashes = (
        eligible_docs.select("draw").distinct().orderBy("draw").limit(sample_documents)
    )
    sampled_docs = eligible_docs.where(
        F.col("draw") <= F.lit(sample_hashes.agg(F.max("draw")).first()[0])
    )
    sample = sampled_docs.dropDuplicates(["draw"]).toArrow().sort_by("draw")

    is_trainable = np.isin(LABELS, [*IDENTIFIER_KINDS, *annotated_kinds])
    batches = [
        _build_training_batch(
            TextBatch(sample["text"][row_slice]),
            sample["annotations"][row_slice].to_pylist(),
            is_trainable,
        )
        for row_slice in iter_slices(sample["text"], _BATCH_BYTES)
    ]
    return crf.fit(prior_weights(), batches, is_trainable)


def find_personal_data(docs: DataFrame, tagger: crf.Weights | None = None) -> DataFrame:
    """Add `spans`: the `kind`, `start` and `end` in code points of each piece of personal data, by kind and start.

    The kinds are email, ip, card, phone, secret and person. Every pattern match that passes its
    check is a span with `by_pattern` set. The field adds the spans that those do not cover.
    `tagger` is by default fitted on `docs`.

    A null or empty text has no spans. Every row is judged by its own text, whatever its `doc_id`, and
    a token whose labels tie is no personal data. Other columns pass through, unless named like a
    result, and an empty table gives an empty one.
    """
    weights = tagger or fit_tagger(docs)
    return add_computed_columns(
        docs,
        lambda texts: {"spans": _tag_texts(texts, weights)},
        f"spans {_SPANS_TYPE}",
    )


def mask_personal_data(docs: DataFrame, tagger: crf.Weights | None = None) -> DataFrame:
    """Add `spans` as in `find_personal_data`, and replace each span in `text` with a placeholder such as `[EMAIL]`.

    Overlapping spans are merged into one placeholder, using the kind of the first span.
    """
    weights = tagger or fit_tagger(docs)

    def tag_and_mask(texts: TextBatch) -> dict:
        spans = _tag_texts(texts, weights)
        return {
            "spans": spans,
            "text": [
                _mask_spans(text, doc_spans)
                for text, doc_spans in zip(texts.each, spans)
            ],
        }

    return add_computed_columns(docs, tag_and_mask, f"spans {_SPANS_TYPE}, text binary")


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def _decode_text(text: bytes) -> str:
    return text.decode(errors="surrogateescape")


def _code_point_spans(
    texts: TextBatch, mentions: Mentions
) -> tuple[np.ndarray, np.ndarray]:
    continuation_offsets = np.flatnonzero(texts.data & 0xC0 == 0x80)
    doc_starts = texts.bounds[mentions.doc]

    def to_code_points(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    return to_code_points(mentions.starts) - to_code_points(doc_starts), to_code_points(
        mentions.ends
    ) - to_code_points(doc_starts)


def _build_training_batch(
    texts: TextBatch, annotations: list, is_trainable: np.ndarray
) -> tuple[crf.Graph, np.ndarray]:
    mentions = Mentions(texts)
    starts, ends = _code_point_spans(texts, mentions)
    known_labels = np.zeros((len(starts), len(LABELS)), bool)
    possible_labels = known_labels | ~is_trainable
    for doc_idx, (text, doc_annotations) in enumerate(zip(texts.each, annotations)):
        annotated_spans = [
            (span["kind"], span["start"], span["end"], True) for span in doc_annotations
        ]
        for kind, start, end, is_confirmed in [
            *find_candidates(_decode_text(text)),
            *annotated_spans,
        ]:
            overlaps_span = (mentions.doc == doc_idx) & (starts < end) & (ends > start)
            (known_labels if is_confirmed else possible_labels)[
                overlaps_span, LABELS.index(kind)
            ] = True
    return mentions.graph, np.where(
        known_labels.any(axis=1, keepdims=True), known_labels, possible_labels
    )


def _predict_spans(
    texts: TextBatch, weights: crf.Weights
) -> Iterator[tuple[int, str, int, int]]:
    """Yield the document index, kind, start and end of each run of adjacent mentions with the same entity label."""
    mentions = Mentions(texts)
    labels = crf.Beliefs(mentions.graph, weights).scores.argmax(axis=1)
    run_starts, run_lengths = find_runs(labels, np.cumsum(~mentions.continues))
    is_entity, (starts, ends) = labels[run_starts] > 0, _code_point_spans(
        texts, mentions
    )
    for first, last in zip(
        run_starts[is_entity], (run_starts + run_lengths - 1)[is_entity]
    ):
        yield mentions.doc[first], LABELS[labels[first]], int(starts[first]), int(
            ends[last]
        )


def _tag_texts(texts: TextBatch, weights: crf.Weights) -> list[list[tuple]]:
    spans = [[] for _ in texts.each]
    pattern_coverage = {}
    is_at_sign_or_digit = (texts.data == ord("@")) | (texts.data >= ord("0")) & (
        texts.data <= ord("9")
    )
    for doc_idx in np.flatnonzero(
        np.logical_or.reduceat(is_at_sign_or_digit, texts.bounds[:-1])
    ):
        pattern_coverage[doc_idx] = np.zeros(texts.lengths[doc_idx], bool)
        for kind, start, end, is_valid in find_candidates(
            _decode_text(texts.each[doc_idx])
        ):
            if is_valid:
                spans[doc_idx].append((kind, start, end, True))
                pattern_coverage[doc_idx][start:end] = True
    for doc_idx, kind, start, end in _predict_spans(texts, weights):
        if (
            doc_idx not in pattern_coverage
            or not pattern_coverage[doc_idx][start:end].all()
        ):
            spans[doc_idx].append((kind, start, end, False))
    return [
        sorted(doc_spans, key=lambda span: (LABELS.index(span[0]), span[1]))
        for doc_spans in spans
    ]


def _mask_spans(text: bytes, spans: Sequence[tuple]) -> bytes:
    decoded, parts, cursor = _decode_text(text), [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [decoded[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, decoded[cursor:]]).encode(errors="surrogateescape")
