"""Word shingles of whole texts as sorted arrays of 64-bit hashes."""

from __future__ import annotations

from functools import cache

import numpy as np

_BLANKS = frozenset([0x20, *range(0x09, 0x0E)])
#: 1 for bytes of words, 0 for blanks.
_WORD = bytes(b not in _BLANKS for b in range(256))
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 18


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number per byte value, equal for a letter in either case; powers of an odd base
    and of its inverse, modulo 2 ** 64."""
    values = np.random.default_rng(2).integers(1, 1 << 63, 256, np.uint64)
    values[65:91] = values[97:123]
    return values, *[np.cumprod(np.full(size, b, np.uint64)) for b in (_BASE, pow(_BASE, -1, 1 << 64))]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """A hash per word, A-Z in lower case; long texts go in blocks that end between words."""
    found, at = [], 0
    while at < len(text):
        end = min(at + _BLOCK, len(text))
        while end < len(text) and text[end] not in _BLANKS:
            end += 1
        # A blank on either side makes every word have a start and an end.
        block = b" " + text[at:end] + b" "
        values, powers, inverses = _powers(2 * _BLOCK if len(block) <= 2 * _BLOCK else 1 << len(block).bit_length())
        sums = values[np.frombuffer(block, np.uint8)]
        sums *= powers[:len(block)]
        np.cumsum(sums, out=sums)
        inside = np.frombuffer(block.translate(_WORD), bool)
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        found.append(mix((sums[ends] - sums[starts]) * inverses[starts]))
        at = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words.

    A shorter text is one shingle as a whole; without words the set is empty.
    """
    hashes = word_hashes(text or b"")
    if not len(hashes):
        return hashes
    length = min(words, len(hashes))
    runs = np.zeros(len(hashes) - length + 1, np.uint64)
    for k in range(length):
        runs = mix(runs + np.uint64(k + 1) + hashes[k:len(hashes) - length + 1 + k])
    runs.sort()
    return runs[np.append(True, runs[1:] != runs[:-1])]
