"""Multi-pattern search over word sequences.

A shift table keyed by word blocks lets the scan skip most of the text and compare only where a pattern
could end (Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching", 1994).
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import xxhash

from claimbook.llm.frames import ngrams

Words = tuple[bytes, ...]

# The maximum value of a signed byte. Capping a shift affects speed but not correctness.
MAX_SHIFT = 127

_BLOCK_WORDS = 2
# Millions of patterns contain nearly every common bigram, so the hashed table needs longer blocks.
_HASHED_BLOCK_WORDS = 3


def _find_candidate_starts(
    words: Words,
    pattern_length: int,
    block_words: int,
    get_shift: Callable[[Words, int], int],
) -> Iterator[int]:
    """Yield the start of each window of ``pattern_length`` words with a zero shift. ``get_shift`` works like ``dict.get``."""
    end = pattern_length
    default_shift = pattern_length - block_words + 1
    while end <= len(words):
        shift = get_shift(words[end - block_words : end], default_shift)
        if not shift:
            yield end - pattern_length
        end += shift or 1


class PatternTable:
    """An in-memory shift table, with patterns bucketed by the block that ends at the minimum pattern length."""

    def __init__(self, patterns: list[Words]):
        min_length = self._span = min(map(len, patterns))
        block_words = self._block = min(_BLOCK_WORDS, min_length)
        self._shifts, self._buckets = {}, {}
        for end in range(block_words, min_length + 1):
            self._shifts.update(
                (pattern[end - block_words : end], min_length - end)
                for pattern in patterns
            )
        for pattern in patterns:
            self._buckets.setdefault(
                pattern[min_length - block_words : min_length], {}
            ).setdefault(pattern[:block_words], []).append(pattern)

    def occurrences(self, words: Words) -> Iterator[tuple[int, Words]]:
        """Yield (start, pattern) for every match in ``words``."""
        min_length, block_words = self._span, self._block
        for start in _find_candidate_starts(
            words, min_length, block_words, self._shifts.get
        ):
            bucket = self._buckets[
                words[start + min_length - block_words : start + min_length]
            ]
            for pattern in bucket.get(words[start : start + block_words], ()):
                if words[start : start + len(pattern)] == pattern:
                    yield start, pattern


class HashedShiftTable(NamedTuple):
    """A shift table with a fixed number of ``slots`` for any number of patterns. ``spans`` holds the pattern lengths.

    Colliding blocks use the minimum of their shifts, so a saturated table slows the scan but never misses a match.
    """

    slots: bytes
    spans: list[int]

    def candidates(self, words: Words) -> Iterator[tuple[int, Words]]:
        """Yield (start, n-gram) for every pattern match. The results may include false positives."""
        for pattern_length in self.spans:
            yield from self._candidates(words, pattern_length)

    def _candidates(
        self, words: Words, pattern_length: int
    ) -> Iterator[tuple[int, Words]]:
        def get_shift(ngram: Words, max_shift: int) -> int:
            return min(
                self.slots[_hash_slot(ngram, pattern_length, len(self.slots))],
                max_shift,
            )

        for start in _find_candidate_starts(
            words, pattern_length, min(_HASHED_BLOCK_WORDS, pattern_length), get_shift
        ):
            if not get_shift(ngram := words[start : start + pattern_length], 1):
                yield start, ngram


def compute_hashed_shifts(
    words: Words, pattern_length: int, n_slots: int
) -> Iterator[tuple[int, int]]:
    """Yield the (slot, shift) entries a ``HashedShiftTable`` needs to find each n-gram of ``pattern_length`` in ``words``.

    Each full n-gram also gets a slot, which filters out most candidates that match only its suffix.
    """
    block_words = min(_HASHED_BLOCK_WORDS, pattern_length)
    for end, ngram in enumerate(ngrams(words, block_words), block_words):
        yield _hash_slot(ngram, pattern_length, n_slots), min(
            max(pattern_length - end, 0), MAX_SHIFT
        )
    for ngram in ngrams(words, pattern_length):
        yield _hash_slot(ngram, pattern_length, n_slots), 0


def _hash_slot(ngram: Words, pattern_length: int, n_slots: int) -> int:
    return xxhash.xxh3_64_intdigest(b" ".join(ngram), pattern_length) % n_slots
