"""Sets of word shingles as sorted arrays of 64-bit hashes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SHINGLE_WORDS = 5
PART_BYTES = 1 << 18
# Odd constants of the usual 64-bit mixers.
_ODD = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB,
                 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of unsigned 64-bit integers."""
    values = (values ^ values >> np.uint64(30)) * _ODD[1]
    values = (values ^ values >> np.uint64(27)) * _ODD[2]
    return values ^ values >> np.uint64(31)


@lru_cache(maxsize=None)
def _factor(place: int) -> np.uint64:
    """An odd number for each place in a shingle, so that word order matters."""
    return mixed(np.array([place + 1], np.uint64))[0] | np.uint64(1)


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64."""
    base = int(_ODD[0])
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(length, x, np.uint64)]),
                            dtype=np.uint64) for x in (base, pow(base, -1, 1 << 64)))


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of a text's words in order.

    Words are what lies between ASCII white space, with A-Z in lower case.
    A word's hash is a polynomial of its bytes: the difference of two running
    sums over the text, shifted back to the word's start. Long texts are
    taken in parts that end at white space.
    """
    # Methods of bytes know ASCII only, as the definition asks.
    data = np.frombuffer((text or "").encode().lower(), np.uint8)
    blank = (data == 32) | (data - np.uint8(9) < 5)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], blank, [True]])))
    starts, ends = edges[::2], edges[1::2]
    found, first = [], 0
    while first < len(starts):
        origin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, origin + PART_BYTES, "right")))
        part = data[origin:ends[last - 1]]
        # Sizes of tables double, so that few are ever made.
        powers, inverses = _powers(max(PART_BYTES, 1 << int(len(part)).bit_length()))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * powers[:len(part)], out=sums[1:])
        low, high = starts[first:last] - origin, ends[first:last] - origin
        found.append(mixed((sums[high] - sums[low]) * inverses[low]))
        first = last
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingles of a text, ascending.

    A text of fewer words is one shingle; a text without words has none.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    count = len(hashes) - width + 1
    total = np.full(count, width, np.uint64)
    for i in range(width):
        total += hashes[i:i + count] * _factor(i)
    total = np.sort(mixed(total))
    return total[np.concatenate([[True], total[1:] != total[:-1]])]
