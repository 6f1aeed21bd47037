"""How often 64-bit keys occur in a whole corpus, as a table of fixed size.

Every occurrence is counted, but only its order of magnitude is kept: one bit table for each
level says which keys occur at least so often.  A table has a fixed number of bits, so it can
be sent to all tasks whatever the corpus size.  Keys that share a slot count as the more
frequent one: a level is never too low, and it is the same for a key wherever it is asked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from folioflow.llm.words import text_slices

# Least occurrences of each level, and the power of two of its slots (2**28 bits are 32 MB).
LEVELS = ((2, 28), (8, 26), (64, 24))

# Leading bits of a key that are counted, and those that name its segment.
_COUNTED_BITS = 36
_SEGMENT_BITS = 10
_INNER_BITS = _COUNTED_BITS - _SEGMENT_BITS
# Keys sorted and sent at a time.
_FLUSH_KEYS = 4_000_000


@dataclass
class Frequency:
    """Levels of keys, and how many keys are repeated and how often in all.

    ``pieces`` are compressed parts of the bit tables: number of the level, first byte, content.
    Only tasks that look up keys unpack them.
    """

    levels: tuple[tuple[int, int], ...]
    pieces: list[tuple[int, int, bytes]]
    repeated: int
    occurrences: int

    @cached_property
    def tables(self) -> list[np.ndarray]:
        """One bit table for each level."""
        tables = [np.zeros(1 << (bits - 3), np.uint8) for _, bits in self.levels]
        for at, first, content in self.pieces:
            raw = np.frombuffer(zstandard.decompress(content), np.uint8)
            tables[at][first : first + len(raw)] = raw
        return tables

    @property
    def mean_repeats(self) -> float:
        """Mean number of occurrences of a repeated key."""
        return self.occurrences / max(1, self.repeated)

    def level(self, keys: np.ndarray) -> np.ndarray:
        """0 for a key that occurs once, else the number of the highest level that it reaches."""
        out = np.zeros(len(keys), np.int8)
        for (_, bits), table in zip(self.levels, self.tables, strict=True):
            slot = keys >> np.uint64(64 - bits)
            out += (table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1
        return out


def _packed(keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sorted keys of each segment as gaps, byte plane by byte plane (small gaps compress well)."""
    short = np.sort(keys >> np.uint64(64 - _COUNTED_BITS)).astype(np.int64)
    cuts = np.searchsorted(short, np.arange((1 << _SEGMENT_BITS) + 1) << _INNER_BITS)
    segments = np.flatnonzero(np.diff(cuts))
    blobs = []
    for s in segments:
        gaps = np.diff(short[cuts[s] : cuts[s + 1]], prepend=s << _INNER_BITS).astype("<u4")
        blobs.append(np.ascontiguousarray(gaps.view(np.uint8).reshape(-1, 4).T).tobytes())
    yield pa.RecordBatch.from_arrays([pa.array(segments, pa.int32()), pa.array(blobs, pa.binary())], names=["segment", "gaps"])


def key_frequency(texts: DataFrame, keys_of: Callable[[pa.RecordBatch], np.ndarray], levels: tuple[tuple[int, int], ...] = LEVELS) -> Frequency:
    """Count the keys that ``keys_of`` finds in each batch of ``texts``, which has one column, text."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in text_slices(batches):
            held.append(keys_of(batch))
            n += len(held[-1])
            if n >= _FLUSH_KEYS:
                yield from _packed(np.concatenate(held))
                held, n = [], 0
        if n:
            yield from _packed(np.concatenate(held))

    def count(table: pa.Table) -> pa.Table:
        parts = []
        for blob in table.column("gaps"):
            planes = np.frombuffer(blob.as_buffer(), np.uint8).reshape(4, -1)
            parts.append(np.cumsum(np.ascontiguousarray(planes.T).view("<u4").reshape(-1), dtype=np.int64))
        keys, counts = np.unique(np.concatenate(parts), return_counts=True)
        rows = []
        for at, (least, bits) in enumerate(levels):
            marks = np.zeros(1 << (bits - _SEGMENT_BITS), bool)
            marks[keys[counts >= least] >> (_COUNTED_BITS - bits)] = True
            rows.append(zstandard.compress(np.packbits(marks, bitorder="little").tobytes()) if marks.any() else None)
        repeated = counts[counts > 1]
        n = len(levels)
        return pa.table({
            "segment": pa.array([table.column("segment")[0].as_py()] * n, pa.int32()), "at": pa.array(range(n), pa.int32()),
            "marks": pa.array(rows, pa.binary()), "keys": pa.array([len(repeated)] * n, pa.int64()), "seen": pa.array([int(repeated.sum())] * n, pa.int64()),
        })

    sent = texts.mapInArrow(send, "segment int, gaps binary")
    # 2**10 segments with their share of the bit tables: the same size for every corpus.
    found = sent.groupBy("segment").applyInArrow(count, "segment int, at int, marks binary, keys long, seen long").collect()
    pieces = [
        (row["at"], (row["segment"] & ((1 << _SEGMENT_BITS) - 1)) << (levels[row["at"]][1] - _SEGMENT_BITS - 3), bytes(row["marks"]))
        for row in found
        if row["marks"] is not None
    ]
    per_segment = [r for r in found if r["at"] == 0]
    return Frequency(levels, pieces, sum(r["keys"] for r in per_segment), sum(r["seen"] for r in per_segment))
