"""Word shingles of texts as sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_RANDOM = np.random.default_rng(20_240_501)
_BYTE_CODES = _RANDOM.integers(1, 2 ** 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _RANDOM.integers(1, 2 ** 63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0xD1342543DE82EF95)
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over the whole result."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def word_hashes(text: str | None) -> np.ndarray:
    """A hash for each word, in order. Words end at ASCII white space; A-Z count as lower case."""
    data = np.frombuffer(text.encode("utf-8", "replace").lower() if text else b"", np.uint8)
    inside = ~_SPACES[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers = np.cumprod(np.full(sizes.max(), _BASE))
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    coded = _BYTE_CODES[data[inside]] * powers[place]
    return mix(np.add.reduceat(coded, np.cumsum(sizes) - sizes) + sizes.astype(np.uint64))


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted hashes of the distinct five-word shingles of the whole text.

    A shorter text is one shingle; a text without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(SHINGLE_WORDS, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for place in range(size):
        total += words[place:len(words) - size + 1 + place] * _PLACES[place]
    return np.unique(mix(total))
