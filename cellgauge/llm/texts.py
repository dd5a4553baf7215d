"""Text batches stored in a single buffer for vectorized byte and word operations."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellgauge.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    find_runs,
    hash_spans,
    span_mask,
)

# Lookup tables indicating whether each byte value can be part of a word.
NON_WHITESPACE_TABLE = bytes(not bytes([value]).isspace() for value in range(256))
WORD_BYTE_TABLE = bytes(value > 127 or bytes([value]).isalnum() for value in range(256))

# Small enough that arrays derived from one slice fit in the CPU cache.
SLICE_BYTES = 1 << 19


class WordSpans(NamedTuple):
    """The byte spans of all words in a batch. The words of text `i` are at indices `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


class TextBatch:
    """A batch of UTF-8 texts, concatenated in `raw` with a newline after each. Nulls are treated as empty."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        self.each = [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]
        self.raw = b"\n".join([*self.each, b""])
        self.lengths = np.array([len(text) for text in self.each], np.int64)
        self.bounds = lengths_to_offsets(self.lengths + 1)

    def __len__(self) -> int:
        return len(self.each)

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.raw, np.uint8)

    def words(self, byte_table: bytes = NON_WHITESPACE_TABLE) -> WordSpans:
        """Return the maximal runs of word bytes, as defined by the lookup table `byte_table`."""
        return self.words_where(np.frombuffer(self.raw.translate(byte_table), bool))

    def words_where(self, word_mask: np.ndarray) -> WordSpans:
        """Return the maximal runs of bytes where `word_mask` is true."""
        starts, ends = (
            np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        return WordSpans(starts, ends, np.searchsorted(starts, self.bounds))

    def hashes(self, words: WordSpans, fold_case: bool = False) -> np.ndarray:
        """Return a 64-bit hash of each word. `fold_case` lowercases ASCII letters only."""
        return hash_spans(
            self.raw.lower() if fold_case else self.raw, words.starts, words.ends
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return each text's bytes with the given spans of `raw` removed. Spans must be sorted and not cross texts."""
        keep_mask = ~span_mask(starts, ends, len(self.raw))
        keep_mask[self.bounds[1:] - 1] = False
        cumulative_removed = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.bounds)
        ]
        return to_binary_array(
            self.data[keep_mask], lengths_to_offsets(self.lengths) - cumulative_removed
        )


def iter_slices(
    column: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of a text column, each about `slice_bytes` in size, without splitting any text."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy() + 1
    for start, length in zip(*find_runs(lengths_to_offsets(sizes)[:-1] // slice_bytes)):
        yield slice(start, start + length)
