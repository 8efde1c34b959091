"""Vectorised word and word-window hashes of Arrow text columns.

Texts stay in their Arrow buffer; every step is a numpy pass over the bytes of
a slice of a batch, so memory follows the slice and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
#: White space that parts words: the space and the bytes 0x09 to 0x0D.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII byte that is neither a letter nor a digit.
NON_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, 2 * SLICE_BYTES)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


@dataclass
class Words:
    """Words of several texts: hashes, byte spans, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``SLICE_BYTES`` of text; no text is cut."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    group = (np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES
    edges = [*np.flatnonzero(np.diff(group, prepend=-1)), len(group)]
    for a, b in zip(edges, edges[1:]):
        yield batch.slice(a, b - a)


def split_words(texts: pa.Array, lower: bool = False, separators: bytes = WHITE_SPACE) -> Words:
    """Words of every text; a null text has none. ``lower`` folds A-Z only."""
    texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    none = np.zeros(0, dtype=np.int64)
    if not len(texts) or offsets[-1] == offsets[0]:
        return Words(none.astype(np.uint64), none, none, np.zeros(len(texts) + 1, dtype=np.int64))
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    is_word = np.ones(256, dtype=bool)
    is_word[list(separators)] = False
    codes = _BYTE_CODES.copy()
    if lower:
        codes[65:91] = codes[97:123]
    codes[~is_word] = 0
    inside = is_word[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before, after = np.roll(inside, 1), np.roll(inside, -1)
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    if not len(starts):
        return Words(none.astype(np.uint64), none, none, np.zeros(len(texts) + 1, dtype=np.int64))
    up, down = _power_tables(len(data))
    sums = np.add.reduceat(codes[data] * up[:len(data)], starts)
    return Words(mix(sums * down[starts]), starts, ends, np.searchsorted(starts, offsets))


def windows(words: Words, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rabin-Karp hashes of every run of ``size`` words of one text.

    Returns (hashes, text of each window, index of its first word). With
    ``short`` a text of fewer words gives its whole sequence as one window.
    """
    counts = words.counts
    length = np.minimum(counts, size) if short else np.full(len(counts), size)
    n = np.where(length > 0, np.maximum(counts - length + 1, 0), 0)
    owner = np.repeat(np.arange(len(counts)), n)
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + words.first[owner]
    up, down = _power_tables(len(words.hashes) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes * up[:len(words.hashes)], dtype=np.uint64)])
    return mix((total[at + length[owner]] - total[at]) * down[at]), owner, at
