"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

Words are runs of bytes above 0x20, so any ASCII white space separates them. Texts are
worked on in blocks of about two megabytes: memory is bounded by the larger of a block
and the longest single text, whatever the number of rows in an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
BLOCK_ROWS = 1 << 15
BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)

_powers = {BASE: np.ones(1, np.uint64), BASE_INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value spread evenly over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """An order-sensitive hash of values[start:end] for each of many runs."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers_of(BASE, len(values)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers_of(BASE_INVERSE, len(values) + 1)[starts])


@dataclass
class Block:
    """Consecutive texts: their bytes, and where each text starts and the last ends."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """The words of a block: hash, row within the block, and byte range."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_blocks(texts: pa.Array, lower: bool = False) -> Iterator[Block]:
    """The column in blocks; a null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if lower:
        texts = pc.utf8_lower(texts)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(at, at[row] + BLOCK_BYTES, "right")) - 1
        end = min(max(end, row + 1), row + BLOCK_ROWS, len(texts))
        yield Block(row, raw[at[row] : at[end]], at[row : end + 1] - at[row])
        row = end


def words_of(block: Block) -> Words:
    data, n = block.data, len(block.data)
    if not n:
        return Words(*(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64)))
    inside = data > 32
    edge = np.zeros(n + 1, bool)
    edge[block.bounds] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:n]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:n]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    rows = np.searchsorted(block.bounds, starts, "right") - 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):  # a long text takes no more memory at once than a block
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK_BYTES, "right")))
        first = starts[at]
        hashes[at:stop] = run_hashes(data[first : ends[stop - 1]].astype(np.uint64), starts[at:stop] - first, ends[at:stop] - first)
        at = stop
    return Words(hashes, rows, starts, ends)


def shingles_of(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, row) of every run of ``width`` words; a shorter text is one shingle."""
    n = len(words.hashes)
    rows = np.concatenate([words.rows, np.full(width, -1)])
    hashes = np.concatenate([words.hashes, np.zeros(width, np.uint64)])
    total = np.zeros(n, np.uint64)
    for k in range(width):
        same = rows[k : k + n] == words.rows
        total += np.where(same, hashes[k : k + n], np.uint64(0)) * np.uint64(pow(BASE, k + 1, 1 << 64))
    first = np.ones(n, bool)
    first[1:] = words.rows[1:] != words.rows[:-1]
    keep = (rows[width - 1 : width - 1 + n] == words.rows) | first
    return mixed(total[keep]), words.rows[keep]


def distinct_with_counts(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (48-bit hash, row) pairs in row order, and how often each occurs."""
    keys = np.sort((rows.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    at = np.flatnonzero(new)
    keys = keys[at]
    counts = np.diff(np.append(at, len(new)))
    return keys & np.uint64((1 << 48) - 1), (keys >> np.uint64(48)).astype(np.int64), counts
