"""Words and word n-grams of a batch of texts as 64-bit hashes, computed with numpy.

A word is a run of characters other than blank, tab, line feed, vertical tab, form
feed and carriage return.  Hashing works on the UTF-8 bytes of a whole Arrow column
at once, so no Python object is made per word.  Memory stays near 8 bytes a word plus
a fixed working area: long texts are hashed slice by slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed at a time.
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_PLACE = _rng.integers(1, 2**63, 1 << 12, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finalizer)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about four times SLICE_BYTES of text (a longer text has one of its own)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes) // (4 * SLICE_BYTES)
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)


@dataclass
class Words:
    """Word hashes of a batch; text i owns ``hashes[bounds[i]:bounds[i + 1]]``.

    ``starts`` and ``ends`` are byte positions in ``data``, the texts' joined UTF-8 bytes.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of a text column and each text's offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if column.buffers()[2] is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def hash_words(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Hash each word of each text; ``lower`` reads A-Z as a-z."""
    data, offsets = text_bytes(column)
    blank = _SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.ones(len(data), bool)
    before[1:] = blank[:-1]
    starts = np.flatnonzero(~blank & (before | cut[:-1]))
    after = np.ones(len(data), bool)
    after[:-1] = blank[1:]
    ends = np.flatnonzero(~blank & (after | cut[1:])) + 1
    del blank, before, after, cut
    table = _BYTE_LOWER if lower else _BYTE
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + SLICE_BYTES, "right")))
        hashes[first:last] = _hash_spans(data, starts[first:last], ends[first:last], table)
        first = last
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray) -> np.ndarray:
    sizes = ends - starts
    part = data[starts[0] : ends[-1]]
    # Position of each byte within its word; bytes between words fall outside every sum.
    place = np.arange(len(part), dtype=np.int64)
    place -= np.repeat(starts - starts[0], np.diff(np.append(starts, ends[-1])))
    values = table[part] * _PLACE[place & (len(_PLACE) - 1)]
    if len(_PLACE) < sizes.max():  # a word longer than the place table: tell its stretches apart
        values += (place >> 12).astype(np.uint64) * np.uint64(_STEP) * table[part]
    edges = np.empty(2 * len(starts), np.int64)
    edges[0::2], edges[1::2] = starts - starts[0], ends - starts[0]
    sums = np.add.reduceat(np.append(values, np.uint64(0)), edges)[0::2]
    return mixed(sums + sizes.astype(np.uint64))


def ngrams(hashes: np.ndarray, n: int, step: int = _STEP) -> np.ndarray:
    """Hash of the n words from each position on; positions without n words are left out.

    Another odd ``step`` gives an independent hash.
    """
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    # Doubling: a run of 2k words is two runs of k words, the second weighted by step**k.
    total, done, run, size = None, 0, hashes, 1
    while True:
        if n & size:
            if total is None:
                total = run
            else:
                weight = np.uint64(pow(step, done, 1 << 64))
                width = min(len(total), len(run) - done)
                total = total[:width] + run[done : done + width] * weight
            done += size
        if done == n:
            return mixed(total[: len(hashes) - n + 1])
        weight = np.uint64(pow(step, size, 1 << 64))
        run = run[:-size] + run[size:] * weight
        size *= 2
