"""Vectorised word splitting and hashing of whole texts inside Arrow tasks.

Texts arrive as Arrow batches of UTF-8 bytes.  A word is a maximal run of bytes
that belong to a :class:`Alphabet`; since every byte of a multi-byte character is
0x80 or above, byte classes state exactly the same words as character classes do.
A batch is worked through in blocks of a few hundred kilobytes, so memory stays
bounded by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
_RADIX = 0x9E3779B97F4A7C15 | 1


@dataclass(frozen=True)
class Alphabet:
    """Which bytes form words, and what each byte counts as when words are compared."""

    is_word: np.ndarray
    folded: np.ndarray

    @staticmethod
    def of(separators: bytes, fold_case: bool = True) -> Alphabet:
        is_word = np.ones(256, dtype=bool)
        is_word[list(separators)] = False
        folded = np.arange(256, dtype=np.uint8)
        if fold_case:
            folded[ord("A"):ord("Z") + 1] += 32
        return Alphabet(is_word, folded)


WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Words are whatever stands between white space.
SPACED = Alphabet.of(WHITE_SPACE)
#: Words are runs of ASCII letters, ASCII digits and any character beyond ASCII.
ALPHANUMERIC = Alphabet.of(bytes(c for c in range(128) if not chr(c).isalnum()))


@dataclass
class Block:
    """Words of some consecutive texts: ``bounds[i]:bounds[i + 1]`` are those of text ``i``."""

    first: int            # row of the batch that holds the first text
    data: np.ndarray      # the texts' bytes, one text after another
    offsets: np.ndarray   # byte offsets of the texts in ``data``
    starts: np.ndarray    # byte offsets of the words in ``data``
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray    # one 64-bit hash for each word

    def __len__(self) -> int:
        return len(self.bounds) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit number over all of its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each row's offsets in them; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, np.uint8), offsets


class _Powers:
    """Powers of the hash's radix and their inverses, as many as were needed so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, BLOCK_BYTES + 1)
            inverse = pow(_RADIX, -1, 1 << 64)
            self.up, self.down = (
                np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, r, dtype=np.uint64)])
                for r in (np.uint64(_RADIX), np.uint64(inverse)))
        return self.up, self.down


_powers = _Powers()
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_RADIX))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                folded: np.ndarray) -> np.ndarray:
    """Hash each span ``data[start:end]``; equal folded bytes give equal hashes anywhere."""
    out = np.empty(len(starts), dtype=np.uint64)
    values = _BYTE_VALUES[folded]
    at = 0
    while at < len(starts):
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, side="right")))
        up, down = _powers.get(int(ends[to - 1] - base) + 1)
        part = values[data[base:ends[to - 1]]]
        part *= up[:len(part)]
        sums = np.empty(len(part) + 1, dtype=np.uint64)
        sums[0] = 0
        np.cumsum(part, out=sums[1:])
        s, e = starts[at:to] - base, ends[at:to] - base
        out[at:to] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        at = to
    return out


def blocks(column: pa.Array, alphabet: Alphabet, hashed: bool = True) -> Iterator[Block]:
    """Split a string column into words, block by block."""
    data, offsets = text_bytes(column)
    row = 0
    while row < len(offsets) - 1:
        to = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1
        to = min(max(to, row + 1), len(offsets) - 1)
        part = data[offsets[row]:offsets[to]]
        yield _block(row, part, offsets[row:to + 1] - offsets[row], alphabet, hashed)
        row = to


def _block(first: int, data: np.ndarray, offsets: np.ndarray, alphabet: Alphabet,
           hashed: bool) -> Block:
    inside = alphabet.is_word[data]
    edges = np.zeros(len(data) + 1, dtype=bool)
    edges[offsets] = True  # a word ends where its text does
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1] | edges[1:-1]
    closes[:-1] &= ~inside[1:] | edges[1:-1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    bounds = np.searchsorted(starts, offsets)
    hashes = span_hashes(data, starts, ends, alphabet.folded) if hashed else np.empty(0, np.uint64)
    return Block(first, data, offsets, starts, ends, bounds, hashes)


def window_hashes(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words, and each text's bounds among them.

    A text with fewer words, but not none, has its whole sequence as its one window.
    """
    h, bounds = block.hashes, block.bounds
    counts = np.diff(bounds)
    left = np.repeat(bounds[1:], counts) - np.arange(len(h))  # words up to the text's end
    factors = mix(np.arange(1, width + 1, dtype=np.uint64))
    total = h * factors[0]
    for j in range(1, min(width, len(h))):
        total[:-j] += np.where(left[:-j] > j, mix(h[j:] + factors[j]), np.uint64(0))
    first = np.arange(len(h)) == np.repeat(bounds[:-1], counts)
    n_windows = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    return mix(total[first | (left >= width)]), np.r_[0, np.cumsum(n_windows)]
