"""Text templates with optional and replaceable regions, compiled into word-level automata.

The markup follows SPDX license templates, except that a replaceable region is measured in words:

    Copyright <<var;name="holder";words="1-12">> <<beginOptional>>All rights reserved.<<endOptional>>

A replaceable region without `words` matches up to 12 words or twice the word count of its `original`,
whichever is larger. Optional regions may nest. All other text is required and is compared word by
word, ignoring ASCII punctuation, whitespace and ASCII case.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

_MARKUP_RE = re.compile(r"<<(.*?)>>", re.DOTALL)
_WORD_RANGE_RE = re.compile(r'words="(\d+)-(\d+)"')
_ORIGINAL_RE = re.compile(r'original="(.*?)"(?:;|$)', re.DOTALL)
_WORD_RE = re.compile(rb"[0-9a-z\x80-\xff]+")
_DEFAULT_MAX_WORDS = 12
_ANY_WORD = None


def tokenize_words(text: str) -> list[bytes]:
    """Split a text into normalized words for template matching."""
    return _WORD_RE.findall(text.encode().lower())


class Match(NamedTuple):
    """The number of words an automaton accepted, and how many of them matched template literals."""

    n_words: int
    n_literal: int


class Automaton:
    """A nondeterministic finite automaton (NFA) with a linear sequence of states.

    `steps[i]` is the word that transitions from state i to the next, or None for a wildcard. `skips[i]`
    lists the later states reachable from i by an epsilon transition. The last state accepts.
    With `backwards`, it reads a text from the last word to the first.
    """

    def __init__(self, template: str, backwards: bool = False):
        self.steps: list[bytes | None] = []
        self.skips: dict[int, list[int]] = defaultdict(list)
        optional_starts = []
        for index, part in enumerate(_MARKUP_RE.split(template)):
            if index % 2 == 0:
                self.steps += tokenize_words(part)
            elif part.startswith("beginOptional"):
                optional_starts.append(len(self.steps))
            elif part == "endOptional" and optional_starts:
                self.skips[optional_starts.pop()].append(len(self.steps))
            elif part.split(";")[0] == "var":
                self._add_replaceable(part)
            else:
                raise ValueError(f"Unexpected markup <<{part}>>.")
        if optional_starts:
            raise ValueError("An optional region is not closed.")
        if backwards:
            self._reverse()
        self._closures = self._close()

    def openings(self, length: int) -> set[tuple[bytes, ...]]:
        """Return the `length`-word prefixes of all accepted texts, truncated at a wildcard or the end of the text."""

        def extend_prefix(
            state: int, prefix: tuple[bytes, ...]
        ) -> Iterator[tuple[bytes, ...]]:
            if len(prefix) == length:
                yield prefix
                return
            for target in self._closures[state]:
                if target == len(self.steps) or self.steps[target] is _ANY_WORD:
                    yield prefix
                else:
                    yield from extend_prefix(target + 1, (*prefix, self.steps[target]))

        return set(extend_prefix(0, ()))

    def match(self, words: Iterable[bytes]) -> Match | None:
        """Match a prefix of `words`, preferring the most literal words and then the shortest match."""
        active_states = dict.fromkeys(self._closures[0], 0)
        best = Match(0, 0) if len(self.steps) in active_states else None
        for n_words, word in enumerate(words, 1):
            next_states = {}
            for state, n_literal in active_states.items():
                if state < len(self.steps) and self.steps[state] in (word, _ANY_WORD):
                    for target in self._closures[state + 1]:
                        next_states[target] = max(
                            next_states.get(target, 0),
                            n_literal + (self.steps[state] is not _ANY_WORD),
                        )
            if not next_states:
                break
            active_states = next_states
            if next_states.get(len(self.steps), -1) > (best.n_literal if best else -1):
                best = Match(n_words, next_states[len(self.steps)])
        return best

    def _add_replaceable(self, markup: str) -> None:
        range_match = _WORD_RANGE_RE.search(markup)
        original_words = tokenize_words("".join(_ORIGINAL_RE.findall(markup)))
        min_words, max_words = (
            map(int, range_match.groups())
            if range_match
            else (0, max(_DEFAULT_MAX_WORDS, 2 * len(original_words)))
        )
        start = len(self.steps)
        self.steps += [_ANY_WORD] * max_words
        for state in range(start + min_words, start + max_words):
            self.skips[state].append(start + max_words)

    def _reverse(self) -> None:
        forward_skips, self.skips = self.skips, defaultdict(list)
        self.steps.reverse()
        for state, targets in forward_skips.items():
            for target in targets:
                self.skips[len(self.steps) - target].append(len(self.steps) - state)

    def _close(self) -> list[set[int]]:
        closures = [{state} for state in range(len(self.steps) + 1)]
        for state in sorted(self.skips, reverse=True):
            closures[state].update(*(closures[target] for target in self.skips[state]))
        return closures


def compile_anchored(template: str) -> tuple[Automaton, Automaton]:
    """Split a template before its first required word, and return backward and forward automata from that point."""
    depth = offset = 0
    for index, part in enumerate(_MARKUP_RE.split(template)):
        is_markup = index % 2 == 1
        if is_markup:
            depth += part.startswith("beginOptional") - (part == "endOptional")
        elif depth == 0 and tokenize_words(part):
            return Automaton(template[:offset], backwards=True), Automaton(
                template[offset:]
            )
        offset += len(f"<<{part}>>" if is_markup else part)
    raise ValueError("A template needs at least one mandatory word.")
