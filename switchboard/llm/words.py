"""Vectorised word splitting: words are runs of bytes other than the six ASCII white-space characters."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import xxhash

from switchboard.llm.batches import Texts

WHITE_SPACE = b" \t\n\v\f\r"
LONG_WORD = 64

_SPACE = np.isin(np.arange(256), np.frombuffer(WHITE_SPACE, np.uint8))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ODD = np.uint64(0x9E3779B97F4A7C15)
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)


class Words(NamedTuple):
    """Words of all texts in order: number of the text, first byte, end byte and a 64-bit hash each."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; equal values stay equal, different ones stay different."""
    h = (h ^ (h >> np.uint64(31))) * _ODD
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span, eight bytes at a time; spans over LONG_WORD bytes are hashed one by one."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    length = end - start
    h = length.astype(np.uint64)
    rows = np.arange(len(start))
    for at in range(0, LONG_WORD, 8):
        rows = rows[length[rows] > at]
        if not len(rows):
            break
        part = eight[start[rows] + at] & _KEEP[np.minimum(length[rows] - at, 8)]
        h[rows] = mixed(h[rows] * _ODD + part)
    for i in np.flatnonzero(length > LONG_WORD):
        h[i] = xxhash.xxh64_intdigest(data[start[i]:end[i]].tobytes())
    return h


def split_words(texts: Texts, lower: bool = False) -> Words:
    """All words of the texts; lower folds A-Z before hashing."""
    data, offsets = texts.data, texts.offsets
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[1:-1][cuts]
    stops[cuts - 1] = inside[1:-1][cuts - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    text = np.searchsorted(offsets, start, side="right") - 1
    return Words(text, start, end, span_hashes(_LOWER[data] if lower else data, start, end))


def ngram_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First word position and hash of every run of n words inside one text."""
    count = max(0, len(words.hash) - n + 1)
    h = words.hash[:count].copy()
    for k in range(1, n):
        h = mixed(h * _ODD + words.hash[k:count + k])
    at = np.flatnonzero(words.text[:count] == words.text[n - 1:n - 1 + count])
    return at, h[at]


def per_text(words: Words, texts: Texts, weights: np.ndarray | None = None) -> np.ndarray:
    """Number of words per text, or the sum of their integer weights."""
    if weights is None:
        return np.bincount(words.text, minlength=len(texts))
    total = np.zeros(len(words.text) + 1, dtype=np.int64)
    np.cumsum(weights, out=total[1:])
    edges = np.searchsorted(words.text, np.arange(len(texts) + 1))
    return total[edges[1:]] - total[edges[:-1]]
