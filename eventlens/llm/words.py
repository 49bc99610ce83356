"""Vectorised word hashing shared by the text operators.

A word is a maximal run of letters and digits of the lower-cased text. Its
64-bit hash comes from prefix sums of a polynomial over the characters, so a
batch of texts is hashed without a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

# Characters hashed at a time; one more word may follow.
WINDOW = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (splitmix64's finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _word_table() -> np.ndarray:
    return np.array([chr(c).isalnum() for c in range(1 << 16)] + [False])


@cache
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of an odd base modulo 2**64, kept for the next call."""
    return _powers(base, max(1 << 10, 1 << (n - 1).bit_length()))[:n]


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _windows(is_word: np.ndarray) -> Iterator[tuple[int, int]]:
    """Spans of about WINDOW characters that cut no word."""
    at, n = 0, len(is_word)
    while at < n:
        end = min(n, at + WINDOW)
        while end < n and is_word[end]:
            end += 1
        yield at, end
        at = end


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and where each text's words begin (and the last end)."""
    lowered = [(t or "").lower() for t in texts]
    codes = _code_points("\n".join(lowered))
    is_word = _word_table()[np.minimum(codes, 1 << 16)]
    beyond = np.flatnonzero(codes >= 1 << 16)
    is_word[beyond] = [chr(c).isalnum() for c in codes[beyond]]
    inverse = pow(_BASE, -1, 1 << 64)
    hashes, begins = [], []
    for at, end in _windows(is_word):
        inside = np.zeros(end - at + 2, np.int8)
        inside[1:-1] = is_word[at:end]
        edges = np.flatnonzero(np.diff(inside))
        first, last = edges[::2], edges[1::2]
        sums = np.zeros(end - at + 1, np.uint64)
        np.cumsum((codes[at:end].astype(np.uint64) + np.uint64(1)) * powers(_BASE, end - at), out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * powers(inverse, end - at + 1)[first]))
        begins.append(first + at)
    text_begins = np.cumsum([0] + [len(t) + 1 for t in lowered])
    all_begins = np.concatenate(begins) if begins else np.empty(0, np.int64)
    return (np.concatenate(hashes) if hashes else np.empty(0, np.uint64),
            np.searchsorted(all_begins, text_begins))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; fewer words make one shorter run, none make none."""
    n = len(words) - size + 1
    if n < 1:
        size, n = len(words), min(1, len(words))
    out = np.zeros(n, np.uint64)
    for k, weight in enumerate(powers(_WORD_BASE, size + 1)[1:]):
        out += words[k:k + n] * weight
    return mix(out)


def sequence_keys(words: np.ndarray) -> tuple[int, int]:
    """Two 64-bit keys of a word sequence; equal sequences have equal keys."""
    placed = mix(words + np.arange(1, len(words) + 1, dtype=np.uint64) * np.uint64(_WORD_BASE))
    return tuple(np.array([placed.sum(), mix(placed).sum()], np.uint64).view(np.int64).tolist())


def text_batches(texts: Sequence[str | None], chars: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts of about ``chars`` characters together."""
    begin = held = 0
    for k, t in enumerate(texts):
        held += len(t or "")
        if held >= chars:
            yield begin, k + 1
            begin, held = k + 1, 0
    if begin < len(texts):
        yield begin, len(texts)
