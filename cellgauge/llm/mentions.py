"""Turning texts into the graph that the personal data tagger labels, and what it believes before any training.

A token of nothing but small letters is never personal data in this model. It is no node, and
serves only as the context of the others, which are called mentions.

Similar mentions in a document share one potential. One of them, their anchor, carries the odds
of their shape; the others are neutral and tied to it by skip edges. A pair of neighbours that recurs
is likewise chained only once with a cue and once without. So repetition speaks neither for nor
against an entity, and a cue at any mention reaches all the others in two steps.
"""

import enum

import numpy as np
import pyarrow as pa

from cellgauge.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    sliding_uint64,
    find_sorted,
    concat_ranges,
    find_runs,
    hash_spans,
)
from cellgauge.llm.crf import Graph, Weights
from cellgauge.llm.texts import WORD_BYTE_TABLE, TextBatch

LABELS = ("other", "email", "ip", "card", "phone", "secret", "person")

# Context words that typically precede personal data, grouped by cue type.
CUES = {
    "none": "",
    "title": "mr mrs ms miss dr prof professor herr frau monsieur madame mme señor señora",
    "name": "name named surname dear signed",
    "secret": "token password passwd passphrase secret apikey api_key api-key access_token secret_key bearer",
    "phone": "phone tel telephone mobile fax telefon téléphone teléfono",
    "card": "card visa mastercard amex",
}
# Four-character prefixes of the access keys issued by widely used services.
KEY_PREFIXES = (
    b"AKIA",
    b"ASIA",
    b"AIza",
    b"ghp_",
    b"gho_",
    b"glpa",
    b"xoxb",
    b"xoxp",
    b"sk_l",
)
_JOINERS = b"._%+-@"


class Shape(enum.IntEnum):
    """The token shape of a mention. The first matching shape takes precedence."""

    ADDRESS = 0
    DIALLING_CODE = 1
    DOTTED_QUAD = 2
    CARD_LENGTH_NUMBER = 3
    PHONE_LENGTH_NUMBER = 4
    NUMBER = 5
    ISSUED_KEY = 6
    LONG_CODE = 7
    CODE = 8
    SHORT_CODE = 9
    CUE = 10
    CAPITALISED = 11
    OTHER = 12


class Gap(enum.IntEnum):
    """The type of separator between a mention and the preceding token."""

    BREAK = 0
    SPACE = 1
    ASSIGNMENT = 2
    FULL_STOP = 3
    BRACKET = 4
    OTHER = 5


class Edge(enum.IntEnum):
    """Edge types. Adjacent mentions get a chain edge, or a boundary edge if they cannot share an entity label.

    Skip edges connect distant mentions that are equal ignoring case and punctuation.
    """

    CHAIN = 0
    SKIP = 1
    BOUNDARY = 2


# Allowed labels for each shape, with their log-odds relative to `other`.
_SHAPE_PRIOR_LOG_ODDS = {
    Shape.ADDRESS: {"email": 3},
    Shape.DOTTED_QUAD: {"ip": -1},
    Shape.CARD_LENGTH_NUMBER: {"card": -1},
    Shape.DIALLING_CODE: {"phone": -1},
    Shape.PHONE_LENGTH_NUMBER: {"phone": -2},
    Shape.NUMBER: {"card": -4, "phone": -4},
    Shape.ISSUED_KEY: {"secret": 9},
    Shape.LONG_CODE: {"secret": -3},
    Shape.CODE: {"secret": -4},
    Shape.CAPITALISED: {"person": -4},
}
_ALLOWED_LABELS_MASK = np.array(
    [
        [name in _SHAPE_PRIOR_LOG_ODDS.get(shape, ()) for name in LABELS]
        for shape in Shape
    ]
)
_COMPATIBLE_SHAPES_MASK = _ALLOWED_LABELS_MASK @ _ALLOWED_LABELS_MASK.T

# A mention has one feature per group: its shape crossed with whether it is tied to an anchor, with its gap,
# and with the cue type of each of the two preceding tokens.
_FEATURE_GROUPS = {
    "tied": 2,
    "gap": len(Gap),
    "cue": len(CUES),
    "earlier_cue": len(CUES),
}
_FEATURE_GROUP_OFFSETS = dict(
    zip(_FEATURE_GROUPS, lengths_to_offsets(np.array(list(_FEATURE_GROUPS.values()))))
)


def _feature_index(shape, group: str = "tied", value=0):
    return (_FEATURE_GROUP_OFFSETS[group] + value) * len(Shape) + shape


def prior_weights() -> Weights:
    """Return log-odds relative to `other` that suit most corpora, used to initialise and regularise training."""
    label_index = LABELS.index
    cue_index = list(CUES).index
    node_weights = np.zeros(
        (sum(_FEATURE_GROUPS.values()) * len(Shape), len(LABELS)), np.float32
    )
    for shape in Shape:
        node_weights[_feature_index(shape), 1:] = [
            _SHAPE_PRIOR_LOG_ODDS.get(shape, {}).get(label, -16) for label in LABELS[1:]
        ]
        node_weights[_feature_index(shape, "tied", 1), 1:] = np.where(
            _ALLOWED_LABELS_MASK[shape, 1:], 0, -16
        )
    for shapes, cue_type, label, cue_log_odds, earlier_cue_log_odds in (
        ((Shape.CAPITALISED,), "title", "person", 13, 0),
        ((Shape.CAPITALISED,), "name", "person", 10, 9),
        ((Shape.LONG_CODE, Shape.CODE), "secret", "secret", 12, 9),
        ((Shape.DIALLING_CODE, Shape.PHONE_LENGTH_NUMBER), "phone", "phone", 9, 7),
        ((Shape.CARD_LENGTH_NUMBER,), "card", "card", 9, 7),
    ):
        node_weights[
            _feature_index(np.array(shapes), "cue", cue_index(cue_type)),
            label_index(label),
        ] = cue_log_odds
        node_weights[
            _feature_index(np.array(shapes), "earlier_cue", cue_index(cue_type)),
            label_index(label),
        ] = earlier_cue_log_odds

    is_entity = np.arange(len(LABELS)) > 0
    is_same_label = np.eye(len(LABELS), dtype=bool)
    edge_weights = np.zeros((len(Edge), len(LABELS), len(LABELS)), np.float32)
    # Entities tend to extend to the right. Matching labels score zero, so repetition alone never creates an entity.
    edge_weights[Edge.CHAIN][is_entity] = np.where(is_same_label, 0, -5)[is_entity]
    edge_weights[Edge.SKIP] = np.where(is_same_label, 0, -8)
    return Weights(node_weights, edge_weights)


class Mentions:
    """The mentions in a batch: their `doc` index, `starts` and `ends` offsets in `TextBatch.raw`, and CRF `graph`."""

    def __init__(self, texts: TextBatch):
        data = texts.data
        tokens = texts.words_where(_token_mask(texts))
        candidate_idx = (
            np.searchsorted(
                tokens.starts,
                np.flatnonzero(_is_capital(data) | _is_digit(data)),
                "right",
            )
            - 1
        )
        token_idx = candidate_idx[find_runs(candidate_idx)[0]]
        self.starts = tokens.starts[token_idx]
        self.ends = tokens.ends[token_idx]
        self.doc = np.searchsorted(tokens.bounds, token_idx, "right") - 1
        position_in_doc = token_idx - tokens.bounds[self.doc]
        lowercased = texts.raw.lower()
        line_starts = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
        line_start = line_starts[np.searchsorted(line_starts, self.starts, "right") - 1]

        def get_cue_at_lag(lag: int) -> np.ndarray:
            lag_idx = np.maximum(token_idx - lag, 0)
            cue = _CUE_NUMBERS[
                find_sorted(
                    _CUE_HASHES,
                    hash_spans(
                        lowercased, tokens.starts[lag_idx], tokens.ends[lag_idx]
                    ),
                )
            ]
            return np.where(
                (position_in_doc >= lag) & (tokens.starts[lag_idx] >= line_start),
                cue,
                0,
            )

        mention_bytes = data[concat_ranges(self.starts, self.ends - self.starts)]
        offsets = lengths_to_offsets(self.ends - self.starts)
        shape = _classify_shapes(mention_bytes, offsets, get_cue_at_lag(0) > 0)
        previous_end = np.where(position_in_doc > 0, tokens.ends[token_idx - 1], 0)
        gap = np.where(
            previous_end <= line_start,
            Gap.BREAK,
            _classify_gaps(data, previous_end, self.starts),
        )
        in_sentence = gap != Gap.FULL_STOP
        cue = get_cue_at_lag(1)
        earlier_cue = get_cue_at_lag(2)
        has_cue = cue + earlier_cue > 0
        anchors = _find_anchors(
            mention_bytes,
            offsets,
            self.doc,
            ~np.isin(shape, _SKIP_EDGE_EXCLUDED_SHAPES),
            has_cue,
        )
        is_tied = anchors != np.arange(len(anchors))
        features = [
            _feature_index(shape, "tied", is_tied),
            _feature_index(shape, "gap", gap),
            _feature_index(
                shape, "cue", cue * (in_sentence | (cue == list(CUES).index("title")))
            ),
            _feature_index(shape, "earlier_cue", earlier_cue * in_sentence),
        ]

        self.continues = np.append(False, np.diff(token_idx) == 1)[
            : len(token_idx)
        ] & np.isin(gap, [Gap.SPACE, Gap.BRACKET])
        chain_idx = np.flatnonzero(self.continues)
        skip_idx = np.flatnonzero(is_tied)
        pair_keys = anchors[chain_idx - 1] * len(anchors) + anchors[chain_idx]
        chain_idx = chain_idx[
            np.unique(2 * pair_keys + has_cue[chain_idx - 1], return_index=True)[1]
        ]
        edge_types = np.where(
            _COMPATIBLE_SHAPES_MASK[shape[chain_idx - 1], shape[chain_idx]],
            Edge.CHAIN,
            Edge.BOUNDARY,
        )
        tails = np.append(chain_idx - 1, skip_idx)
        heads = np.append(chain_idx, anchors[skip_idx])
        self.graph = Graph(
            np.column_stack(features),
            tails,
            heads,
            np.append(edge_types, np.full(len(skip_idx), Edge.SKIP)),
        )


_SKIP_EDGE_EXCLUDED_SHAPES = [Shape.NUMBER, Shape.SHORT_CODE, Shape.CUE, Shape.OTHER]
_SKIP_EDGE_MIN_TOKEN_LENGTH = 3


def _build_cue_table() -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted cue word hashes and their cue type indices, with a trailing 0 for non-cue words."""
    texts = TextBatch(pa.array(CUES.values(), pa.string()))
    words = texts.words()
    hashes = texts.hashes(words)
    order = np.argsort(hashes)
    return hashes[order], np.append(
        np.repeat(np.arange(len(CUES)), words.counts)[order], 0
    )


_CUE_HASHES, _CUE_NUMBERS = _build_cue_table()


def _between(data: np.ndarray, low: int, high: int) -> np.ndarray:
    return (data >= low) & (data <= high)


def _is_digit(data: np.ndarray) -> np.ndarray:
    return _between(data, ord("0"), ord("9"))


def _is_capital(data: np.ndarray) -> np.ndarray:
    """Return a mask of A to Z and the leading UTF-8 byte of uppercase Latin-1, Greek and Cyrillic letters."""
    next_byte = np.roll(data, -1)
    is_capital = _between(data, ord("A"), ord("Z"))
    for lead_byte, low, high in (
        (0xC3, 0x80, 0x9E),
        (0xCE, 0x91, 0xA9),
        (0xD0, 0x80, 0xAF),
    ):
        is_capital |= (data == lead_byte) & _between(next_byte, low, high)
    return is_capital


def _is_one_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == character for character in characters])


def _token_mask(texts: TextBatch) -> np.ndarray:
    """Return a mask of token bytes: letters, digits, a joiner between two of them, and a plus sign before a digit."""
    data = texts.data
    in_word = np.frombuffer(texts.raw.translate(WORD_BYTE_TABLE), bool).copy()
    # These UTF-8 lead bytes start Latin-1 symbols and spaces, and typographic punctuation and symbols.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        for offset in range(length):
            in_word[offset:] &= data[: len(data) - offset] != lead_byte
    is_joiner = _is_one_of(data, _JOINERS) & np.roll(in_word, 1) & np.roll(in_word, -1)
    return (
        in_word
        | is_joiner
        | (data == ord("+")) & _is_digit(np.roll(data, -1))
        | _is_digit(data)
        | _is_capital(data)
    )


def _classify_shapes(
    mention_bytes: np.ndarray, offsets: np.ndarray, is_cue: np.ndarray
) -> np.ndarray:
    def count_per_mention(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, offsets[:-1], dtype=np.int64)

    length = np.diff(offsets)
    is_capital = _is_capital(mention_bytes)
    n_digits = count_per_mention(_is_digit(mention_bytes))
    n_dots = count_per_mention(mention_bytes == ord("."))
    is_number = (
        n_digits + count_per_mention(_is_one_of(mention_bytes, _JOINERS)) == length
    )
    prefix = (
        sliding_uint64(mention_bytes.tobytes())[offsets[:-1]].astype("<u4").view("S4")
    )
    conditions = {
        Shape.ADDRESS: (count_per_mention(mention_bytes == ord("@")) == 1)
        & (n_dots > 0),
        Shape.DIALLING_CODE: is_number & (mention_bytes[offsets[:-1]] == ord("+")),
        Shape.DOTTED_QUAD: is_number & (n_dots == 3) & (n_digits <= 12),
        Shape.CARD_LENGTH_NUMBER: is_number
        & (n_dots == 0)
        & _between(n_digits, 13, 19),
        Shape.PHONE_LENGTH_NUMBER: is_number
        & (n_dots == 0)
        & _between(n_digits, 7, 12),
        Shape.NUMBER: is_number,
        Shape.ISSUED_KEY: np.isin(prefix, KEY_PREFIXES) & (length >= 20),
        Shape.LONG_CODE: (n_digits > 0) & (length >= 20),
        Shape.CODE: (n_digits > 0) & (length >= 6),
        Shape.SHORT_CODE: n_digits > 0,
        Shape.CUE: is_cue,
        Shape.CAPITALISED: is_capital[offsets[:-1]]
        & (2 * count_per_mention(is_capital) <= length),
    }
    return np.select(list(conditions.values()), list(conditions), Shape.OTHER)


def _classify_gaps(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    is_space = data[starts] == ord(" ")
    separator = data[starts + is_space]
    conditions = {
        Gap.SPACE: is_space & (ends - starts == 1),
        Gap.ASSIGNMENT: _is_one_of(separator, b":="),
        Gap.FULL_STOP: _is_one_of(separator, b".!?"),
        Gap.BRACKET: _is_one_of(separator, b"()")
        & (ends - starts <= 2)
        & _is_digit(data[ends]),
    }
    return np.select(list(conditions.values()), list(conditions), Gap.OTHER)


def _find_anchors(
    mention_bytes: np.ndarray,
    offsets: np.ndarray,
    doc_idx: np.ndarray,
    is_eligible: np.ndarray,
    has_cue: np.ndarray,
) -> np.ndarray:
    """Return each mention's anchor among the similar mentions in its document. A mention may be its own anchor.

    The anchor is the first mention without a cue, if there is one: it must follow the majority label,
    while a mention with a cue keeps its label even if the others are labelled differently.
    """
    keep_mask = ~_is_one_of(mention_bytes, _JOINERS)
    offsets = lengths_to_offsets(keep_mask)[offsets]
    mention_idx = np.flatnonzero(
        is_eligible & (np.diff(offsets) >= _SKIP_EDGE_MIN_TOKEN_LENGTH)
    )
    keys = hash_spans(
        mention_bytes[keep_mask].tobytes().lower(),
        offsets[mention_idx],
        offsets[mention_idx + 1],
    )
    keys += doc_idx[mention_idx].astype(np.uint64) * GOLDEN_RATIO_64
    order = np.lexsort([has_cue[mention_idx], keys])
    group_starts, group_sizes = find_runs(keys[order])
    anchors = np.arange(len(doc_idx))
    anchors[mention_idx[order]] = np.repeat(
        mention_idx[order[group_starts]], group_sizes
    )
    return anchors
