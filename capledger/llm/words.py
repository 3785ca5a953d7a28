"""Words of whole texts as NumPy arrays, read straight from Arrow buffers.

A word is a run of bytes other than the six ASCII white space characters
(space, tab, line feed, vertical tab, form feed, carriage return). UTF-8 never
uses those bytes inside another character, so splitting bytes splits text.

Word and window hashes are polynomials modulo 2**64: equal sequences always get
equal hashes, in every task, without a shared dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19  # text handled at once, small enough for the processor cache; a longer text is handled alone

WORD_BYTE = np.ones(256, dtype=bool)
WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = False

_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
_BASES = (0x9E3779B97F4A7C13, 0xC2B2AE3D27D4EB4B)  # odd, 3 modulo 8: powers repeat as late as possible
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, kept per process and grown when needed."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        factors = np.full(max(size, 1 << 16), base, dtype=np.uint64)
        factors[0] = 1
        table = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, which: int = 0) -> np.ndarray:
    """Hash of values[start:end] for every span; it depends on the values alone, not on the place."""
    base = _BASES[which]
    size = len(values) + 1
    sums = np.zeros(size, dtype=np.uint64)
    np.cumsum(values * _power_table(base, size)[: size - 1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(pow(base, -1, 2**64), size)[starts])


@dataclass
class Words:
    """Words of a block of texts: byte spans in ``data``; text i has words first[i] to first[i + 1]."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_index(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return span_hashes(_BYTE_VALUES[self.data], self.starts, self.ends)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and where each text begins; null counts as empty."""
    filled = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(filled.buffers()[1], dtype=np.int64)[filled.offset : filled.offset + len(filled) + 1]
    if not len(offsets) or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(filled) + 1, dtype=np.int64)
    data = np.frombuffer(filled.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, word_byte: np.ndarray = WORD_BYTE) -> Words:
    """Words of all texts; ``word_byte`` tells for each byte value whether words may hold it."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_byte[data]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]  # of texts that are not empty
    starts = inside[1:-1] & ~inside[:-2]
    starts[begins] = inside[1:-1][begins]
    ends = inside[1:-1] & ~inside[2:]
    ends[begins[1:] - 1] = inside[1:-1][begins[1:] - 1]
    starts = np.flatnonzero(starts)
    return Words(data, offsets, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of whole rows with about ``limit`` bytes of text each, to bound memory."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    piece = (np.cumsum(sizes) - sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def joined_words(words: Words) -> tuple[bytes, np.ndarray, np.ndarray]:
    """All words separated by one space, with each word's start and end in that byte string."""
    keep = np.zeros(len(words.data) + 1, dtype=bool)
    keep[:-1] = WORD_BYTE[words.data]
    lengths = words.ends - words.starts
    ends = np.cumsum(lengths + 1) - 1
    joined = np.full(int(ends[-1]) + 1 if len(ends) else 0, 0x20, dtype=np.uint8)
    place = np.ones(len(joined), dtype=bool)
    place[ends] = False
    joined[place] = words.data[keep[:-1]]
    return joined.tobytes(), ends - lengths, ends
