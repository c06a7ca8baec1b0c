"""Fast word and n-gram hashes of whole texts, for use inside tasks.

Words are runs of characters other than space and \\t..\\r.  Hashes are 64-bit and the same in
every process, so rows hashed by different tasks can be compared.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK = 1 << 20

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _grow(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * len(_powers))
        with np.errstate(over="ignore"):
            _powers = np.concatenate([[np.uint64(1)], np.cumprod(np.full(size - 1, _BASE, np.uint64))])
            _inverses = np.concatenate([[np.uint64(1)], np.cumprod(np.full(size - 1, _INVERSE, np.uint64))])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_SPACE_OR_PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _block_hashes(data: np.ndarray, between: np.ndarray) -> np.ndarray:
    word = np.zeros(len(data) + 2, np.int8)
    word[1:-1] = ~between[data]
    edge = np.diff(word)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    _grow(len(data) + 1)
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[: len(data)], out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * _inverses[starts])


def word_hashes(text: str | None, punctuation: bool = True) -> np.ndarray:
    """The hash of each word of the lower-cased text, in order.  Null and empty texts have none.

    Without ``punctuation``, ASCII signs other than letters and digits separate words as spaces do.
    """
    between = _SPACE if punctuation else _SPACE_OR_PUNCTUATION
    raw = (text or "").lower().encode("utf-8", "surrogatepass")
    if len(raw) <= _BLOCK:
        return _block_hashes(np.frombuffer(raw, np.uint8), between)
    parts, at = [], 0
    while at < len(raw):
        # A block ends at a space, so no word is cut.
        end = min(len(raw), at + _BLOCK)
        while end < len(raw) and raw[end] not in b" \t\n\x0b\x0c\r":
            end += 1
        parts.append(_block_hashes(np.frombuffer(raw, np.uint8, end - at, at), between))
        at = end
    return np.concatenate(parts)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of each run of n words; empty when there are fewer."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(n):
        total = total * np.uint64(_BASE) + words[i : i + count]
    return mix(total)


def longs(values: Iterable) -> pd.Series:
    """Whole numbers, given as such or as text, with None for null; pandas alone would make them floats."""
    return pd.Series(pd.array([None if v is None else int(v) for v in values], dtype="Int64"))
