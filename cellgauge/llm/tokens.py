"""Document tokenization and token counting with a byte-level BPE vocabulary."""

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from cellgauge.llm.arrays import to_binary_array, lengths_to_offsets
from cellgauge.llm.corpus import add_computed_columns
from cellgauge.llm.texts import TextBatch

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that splits a text before byte-level BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SLICE_BYTES = 8 << 20
_CACHED_BYTES = 8 << 20


def with_token_counts(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Add `n_tokens`, which is 0 for a null or empty text. Special tokens are encoded as ordinary text.

    `vocabulary_path` is a tiktoken rank file on the driver. It defaults to `DEFAULT_VOCABULARY`
    in the directory given by the TOKENIZER_DIR environment variable.
    """
    return add_computed_columns(
        docs,
        _TokenCounter(_BroadcastVocabulary(docs, vocabulary_path)),
        "n_tokens long",
        slice_bytes=_SLICE_BYTES,
    )


def with_token_ids(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Add `token_ids`: the tokens counted by `with_token_counts`, followed by an end-of-text id (max rank + 1)."""
    vocabulary = _BroadcastVocabulary(docs, vocabulary_path)

    def encode_batch(texts: TextBatch) -> dict:
        return {
            "token_ids": [
                [*vocabulary.encode(text), vocabulary.end_of_text]
                for text in texts.each
            ]
        }

    return add_computed_columns(docs, encode_batch, "token_ids array<int>")


class _BroadcastVocabulary:
    """Broadcast BPE ranks from which each task lazily builds its encoder."""

    def __init__(self, docs: DataFrame, path: str | None):
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
            .read_bytes()
            .splitlines()
        )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
        self.ranks = docs.sparkSession.sparkContext.broadcast(ranks)
        self.end_of_text = max(ranks.values()) + 1
        self.encoding = None

    def encode(self, text: bytes) -> list[int]:
        if self.encoding is None:
            ranks = self.ranks.value
            self.encoding = tiktoken.Encoding(
                "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
            )
        return self.encoding.encode_ordinary(text.decode(errors="replace"))


class _TokenCounter:
    """Sums cached per-word token counts. This is exact, as no token spans a visible character followed by a space."""

    def __init__(self, vocabulary: _BroadcastVocabulary):
        self.vocabulary = vocabulary
        self.known = {}
        self.known_bytes = 0

    def __call__(self, texts: TextBatch) -> dict:
        if self.known_bytes > _CACHED_BYTES:
            self.known, self.known_bytes = {}, 0
        data = np.frombuffer(b"".join(texts.each), np.uint8)
        text_bounds = lengths_to_offsets(texts.lengths)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (data[1:] == ord(" ")) & (data[:-1] >= ord("!")) & (data[:-1] <= ord("~"))
        )
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(to_binary_array(data, word_bounds))
        token_counts = np.array(
            [
                self.known.get(word) or self._encode(word)
                for word in words.dictionary.to_pylist()
            ],
            int,
        )
        return {
            "n_tokens": np.diff(
                lengths_to_offsets(token_counts[words.indices.to_numpy()])[
                    np.searchsorted(word_bounds, text_bounds)
                ]
            )
        }

    def _encode(self, word: bytes) -> int:
        self.known[word] = n_tokens = len(self.vocabulary.encode(word))
        self.known_bytes += len(word)
        return n_tokens
