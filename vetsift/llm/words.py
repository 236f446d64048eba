"""Words of many texts at once, as NumPy arrays of 64-bit hashes.

A word is a run of bytes other than ASCII white space (space and 0x09 to 0x0D); in UTF-8 no other
character contains those bytes. Hashes are polynomial in the bytes, taken from running sums, so the
cost is a few array operations a byte and no Python step a word.
"""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240607)
_BYTE_CODES = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, np.uint64(base))
    powers[0] = 1
    return np.multiply.accumulate(powers)


def lower_ascii(content: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return content + ((content >= 65) & (content <= 90)).astype(np.uint8) * np.uint8(32)


def hashed_words(content: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row number and hash of every word, in text order. ``content`` and ``offsets`` are as
    returned by :func:`vetsift.llm.arrow.utf8`."""
    if len(content) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    inside = (content != 32) & ((content < 9) | (content > 13))
    filled = offsets[:-1][offsets[:-1] < offsets[1:]]
    before = np.concatenate(([False], inside[:-1]))
    before[filled] = False  # a text's first byte follows nothing
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate((inside[1:], [False]))
    after[offsets[1:][offsets[:-1] < offsets[1:]] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    sums = np.zeros(len(content) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[content] * _powers(_BASE, len(content)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(content) + 1)[starts])
    return np.searchsorted(offsets, starts, side="right") - 1, hashes


def distinct_by_row(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (row, hash) pairs, sorted."""
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return rows[new], hashes[new]


def shingles(rows: np.ndarray, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``length`` words of each row; a row of fewer words has all of them as its only one."""
    joined = hashes.copy()
    whole = np.diff(rows, prepend=-1) > 0  # a row's first word begins a shingle even if the row is short
    for k in range(1, length):
        same = rows[k:] == rows[:-k]
        joined[:-k] = np.where(same, mix(joined[:-k] * np.uint64(3) + hashes[k:]), joined[:-k])
    last = length - 1
    whole[: max(0, len(rows) - last)] |= rows[last:] == rows[: max(0, len(rows) - last)]
    return distinct_by_row(rows[whole], joined[whole])
