"""License detection by matching template automata against the words of each document."""

import bisect
from collections import defaultdict
from collections.abc import Iterator, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgauge.llm.arrays import find_sorted, hash_ngrams
from cellgauge.llm.corpus import add_computed_columns
from cellgauge.llm.license_templates import TEMPLATES
from cellgauge.llm.templates import compile_anchored
from cellgauge.llm.texts import WORD_BYTE_TABLE, TextBatch

OPENING_WORDS = 3
# The number of literal words at which a match scores 0.5.
HALF_SCORE_WORDS = 3

_MATCHES_TYPE = "array<struct<label: string, template: int, start: long, end: long, n_literal: long>>"


def scan_licenses(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """Find all matches of the labelled `templates` in each document.

    See `cellgauge.llm.templates` for the markup. A template needs at least one mandatory word, and
    all mandatory words must match. Adds:

    - `n_words`: the word count, where a word is a run of digits, letters and non-ASCII characters
    - `matches`: `label`, `template` index, zero-based `start` and `end` word offsets, and `n_literal`,
      the number of literal words matched. Matches may overlap, and are ordered by start and template.
    - `labels`: the distinct matched labels, sorted
    - `score`: 0 without a match, approaching 1 as the best match's literal word count grows

    Null or empty texts have no words. Each row is scanned independently, regardless of `doc_id`. Other
    columns are preserved unless they collide with an output column. Empty input returns an empty DataFrame.
    """
    scanned = add_computed_columns(
        docs, _TemplateScanner(templates), f"n_words long, matches {_MATCHES_TYPE}"
    )
    n_literal = F.coalesce(F.array_max("matches.n_literal"), F.lit(0))
    labels = F.sort_array(F.array_distinct("matches.label"))
    return scanned.withColumns(
        {"labels": labels, "score": n_literal / (n_literal + HALF_SCORE_WORDS)}
    )


class _TemplateScanner:
    """Runs a template's automata only at positions whose n-gram hash matches the start of its mandatory text."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        self.labels = [label for label, _ in templates]
        self.automata = [compile_anchored(template) for _, template in templates]
        self.started_by = defaultdict(dict)
        for template_idx, (_, forward) in enumerate(self.automata):
            for prefix in forward.openings(OPENING_WORDS):
                prefix_batch = TextBatch(pa.array([b" ".join(prefix)]))
                prefix_hash = int(
                    hash_ngrams(prefix_batch.hashes(prefix_batch.words()), len(prefix))[
                        0
                    ]
                )
                self.started_by[len(prefix)].setdefault(prefix_hash, []).append(
                    template_idx
                )

    def __call__(self, texts: TextBatch) -> dict:
        words = texts.words(WORD_BYTE_TABLE)

        def iter_words(positions: range) -> Iterator[bytes]:
            return (
                texts.raw[words.starts[word_idx] : words.ends[word_idx]].lower()
                for word_idx in positions
            )

        matches = [[] for _ in texts.each]
        offsets = words.bounds.tolist()
        for position, template_idx in self._candidates(
            texts.hashes(words, fold_case=True)
        ):
            doc_idx, (backward, forward) = (
                bisect.bisect_right(offsets, position) - 1,
                self.automata[template_idx],
            )
            forward_match = forward.match(
                iter_words(range(position, offsets[doc_idx + 1]))
            )
            if backward_match := forward_match and backward.match(
                iter_words(range(offsets[doc_idx], position)[::-1])
            ):
                start = position - offsets[doc_idx] - backward_match.n_words
                end = position - offsets[doc_idx] + forward_match.n_words
                matches[doc_idx].append(
                    (
                        self.labels[template_idx],
                        template_idx,
                        start,
                        end,
                        backward_match.n_literal + forward_match.n_literal,
                    )
                )
        return {
            "n_words": words.counts,
            "matches": [
                sorted(doc_matches, key=itemgetter(2, 1, 3, 4))
                for doc_matches in matches
            ],
        }

    def _candidates(self, word_hashes: np.ndarray) -> set[tuple[int, int]]:
        """Return the (word position, template index) pairs where a template's prefix hash matches."""
        candidates = set()
        for prefix_length, templates_by_hash in self.started_by.items():
            ngrams = hash_ngrams(word_hashes, prefix_length)
            for position in np.flatnonzero(
                find_sorted(np.array(sorted(templates_by_hash), np.uint64), ngrams) >= 0
            ).tolist():
                candidates.update(
                    (position, template_idx)
                    for template_idx in templates_by_hash[int(ngrams[position])]
                )
        return candidates
