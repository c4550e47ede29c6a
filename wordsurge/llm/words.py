"""Words of whole Arrow text columns as NumPy arrays.

Words are runs of bytes other than the ASCII white space characters (space,
tab, line feed, vertical tab, form feed, carriage return).  A column is read
from its UTF-8 buffer without making a Python string for each word, which is
what lets the operators look at every word of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text handled at once.  Working arrays take about thirty times this;
# a single longer text is handled alone.
PIECE_BYTES = 2 << 20

_BYTES = np.arange(256, dtype=np.uint8)
_IS_SPACE = np.isin(_BYTES, np.frombuffer(b" \t\n\v\f\r", dtype=np.uint8))
_LOWER = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES).astype(np.uint8)
# Keeps the first n bytes of a little-endian 8-byte load.
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the SplitMix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of some texts: byte positions in ``data`` and, for text i, the
    word range ``first[i]:first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        loads = np.ndarray((len(self.data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
        length = self.ends - self.starts
        out = mix(length.astype(np.uint64) + _GOLDEN)
        todo, at = np.arange(len(out)), 0
        while len(todo):
            left = length[todo] - at
            part = loads[self.starts[todo] + at] & _KEEP[np.minimum(left, 8)]
            out[todo] = mix(out[todo] ^ part) + _GOLDEN
            todo, at = todo[left > 8], at + 8
        return out


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of the texts ``data[offsets[i]:offsets[i + 1]]``."""
    inside = ~_IS_SPACE[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside
    # A word never runs on into the next text.
    before[offsets] = False
    after[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def pieces(texts: pa.Array, *, lower: bool = False, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int, Words]]:
    """Row ranges of a text column with their words; a null text has none.

    ``lower`` turns A-Z into a-z first and leaves every other character.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        part = data[offsets[row]:offsets[end]]
        yield row, end, split_words(_LOWER[part] if lower else part, offsets[row:end + 1] - offsets[row])
        row = end


def shingles(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the bounds of each text's runs.

    A text of fewer words, but not none, gives its whole word sequence as one.
    """
    counts = words.counts
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(bounds[-1]) + np.repeat(words.first[:-1] - bounds[:-1], runs)
    stop = np.repeat(words.first[1:], runs)
    out = np.full(len(at), _GOLDEN)
    for k in range(size):
        use = at + k < stop
        if use.all():
            out = mix(out ^ hashes[at + k]) + _GOLDEN
        else:
            out[use] = mix(out[use] ^ hashes[at[use] + k]) + _GOLDEN
    return out, bounds
