"""Passages that repeat anywhere in a corpus, from partitioned suffix trees.

Every word starts a suffix.  Only tree nodes at least ``window`` words deep matter, and such a
node is the passage that its suffixes begin with, so suffixes are cut there and a node is known
by the hash of its path: 96 bits, so that different passages don't meet in a huge corpus.  Three steps keep the trees small:

* Most suffixes repeat nothing.  The least 8-gram of each window stands for it; equal windows
  have equal ones, so a window whose 8-gram occurs once in the corpus is left out.
* The others are dealt to subtrees by a prefix of that 8-gram's hash.  Its length follows from
  the number of suffixes, so that a subtree fits into memory.  A frequent 8-gram stands for many
  different windows, so these are dealt by a prefix of the window's own hash instead.
* A passage found many times in one task goes to its subtree once, from its first place.

Each subtree keeps the first leaf of every node and reports the others; overlapping reports
make up the maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioflow.llm.frequency import Frequency, key_frequency
from folioflow.llm.words import hash_words, mixed, ngrams, text_slices

WINDOW_WORDS = 20
ANCHOR_WORDS = 8
# Suffixes in a subtree, and those that a task sorts at a time.
SUBTREE_SUFFIXES = 500_000
FLUSH_SUFFIXES = 2_000_000
# Slots (as a power of two) of the table that tells frequent 8-grams.
_FREQUENT_BITS = 24
# Step of the second hash of a path, of which 32 bits are kept.
_CHECK_STEP = 0xD6E8FEB86659FD93

_SENT = "subtree int, paths binary, checks binary, ids binary, starts binary, ends binary"
_FOUND = "part int, ids binary, starts binary, ends binary"
_SPANS = "doc_id long, spans binary"


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values, size = pick(values[:-size], values[size:]), 2 * size
    return pick(values[: len(values) - (width - size)], values[width - size :])


@dataclass
class Windows:
    """All windows of a batch: the two hashes of each path, its anchor, text number and start.

    An anchor is the least 8-gram hash of a window.  ``anchor_places`` has each place of an
    anchor once, however many windows it stands for.
    """

    paths: np.ndarray
    checks: np.ndarray
    anchors: np.ndarray
    text: np.ndarray
    start: np.ndarray
    anchor_places: np.ndarray


def windows(texts: pa.Array, width: int, with_paths: bool = True) -> Windows:
    """The windows of ``width`` words; their paths are left empty if only anchors are wanted."""
    found = hash_words(texts)
    words = np.diff(found.bounds)
    inside = np.maximum(words - width + 1, 0)
    text = np.repeat(np.arange(len(words)), inside)
    start = np.arange(inside.sum()) - np.repeat(np.cumsum(inside) - inside, inside)
    if not len(start):
        none = np.zeros(0, np.uint64)
        return Windows(none, none.astype(np.uint32), none, text, start, none)
    at = found.bounds[:-1][text] + start
    grams = ngrams(found.hashes, min(ANCHOR_WORDS, width))
    span = width - min(ANCHOR_WORDS, width) + 1
    least = _sliding(grams, span, np.minimum)
    # A place is an anchor if it is the least of some window around it, that is, if the
    # greatest of these windows' least values is its own.
    around = np.zeros(len(grams) + span - 1, np.uint64)
    around[at + span - 1] = least[at]
    anchors = grams[_sliding(around, span, np.maximum) == grams]
    paths = checks = np.zeros(0, np.uint64)
    if with_paths:
        paths, checks = ngrams(found.hashes, width)[at], ngrams(found.hashes, width, _CHECK_STEP)[at]
    return Windows(paths, checks.astype(np.uint32), least[at], text, start, anchors)


def _later(paths: np.ndarray, checks: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the first leaf of each node, and of all later ones."""
    order = np.lexsort((starts, ids, checks, paths))
    p, c, i, s = paths[order], checks[order], ids[order], starts[order]
    again = np.zeros(len(order), bool)
    again[1:] = (p[1:] == p[:-1]) & (c[1:] == c[:-1])
    # A row given twice is the same place, not a later one.
    head = np.maximum.accumulate(np.where(again, 0, np.arange(len(order))))
    later = again & ((i != i[head]) | (s != s[head])) if len(order) else again
    return order[~again], order[later]


def _runs(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word ranges, sorted, with those of one document that touch or overlap joined."""
    if not len(ids):
        return ids, starts, ends
    order = np.lexsort((starts, ids))
    ids, starts, ends = ids[order], starts[order].astype(np.int64), ends[order].astype(np.int64)
    new_doc = np.append(True, ids[1:] != ids[:-1])
    # The furthest end within the document: lift every document above the one before.
    lift = (np.cumsum(new_doc) - 1) * (int(ends.max()) + 1)
    furthest = np.maximum.accumulate(ends + lift) - lift
    new = new_doc | np.append(True, starts[1:] > furthest[:-1])
    first = np.flatnonzero(new)
    return ids[first], starts[first], furthest[np.append(first[1:], len(ids)) - 1]


def _by_document(table: pa.Table) -> pa.Table:
    """All ranges of each document of one part of the corpus, joined: pairs of start and end."""
    ids, starts, ends = _runs(*(_column(table, c, k) for c, k in (("ids", np.int64), ("starts", "<i4"), ("ends", "<i4"))))
    docs, first = np.unique(ids, return_index=True)
    pairs = np.stack([starts, ends], 1).astype("<i4")
    spans = [pairs[a:b].tobytes() for a, b in zip(first, [*first[1:], len(ids)], strict=True)]
    return pa.table({"doc_id": pa.array(docs, pa.int64()), "spans": pa.array(spans, pa.binary())})


def _column(table: pa.Table, name: str, kind: np.dtype | str) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table.column(name)])


def dealt_suffixes(texts: DataFrame, width: int) -> tuple[DataFrame, int]:
    """Suffixes that may repeat, by subtree, and the power of two of the number of subtrees."""
    # An 8-gram counts as frequent well before its windows, up to ``span`` at a place, fill a subtree.
    span = width - min(ANCHOR_WORDS, width) + 1
    levels = ((2, 28), (max(3, SUBTREE_SUFFIXES // (64 * span)), _FREQUENT_BITS))
    frequency = key_frequency(texts.select("text"), lambda batch: windows(batch.column(0), width, with_paths=False).anchor_places, levels)
    shared = texts.sparkSession.sparkContext.broadcast(frequency)
    # An anchor stands for several windows.
    bits = max(4, int(frequency.occurrences * (width - ANCHOR_WORDS) / 2 / SUBTREE_SUFFIXES).bit_length())

    def deal(held: list[tuple], n: int) -> Iterator[pa.RecordBatch]:
        paths, checks, homes, ids, starts = (np.concatenate(x) for x in zip(*held, strict=True))
        first, later = _later(paths, checks, ids, starts)
        subtree = (homes[first] >> np.uint64(64 - bits)).astype(np.int64)
        first = first[np.argsort(subtree, kind="stable")]
        cuts = np.concatenate([[0], np.cumsum(np.bincount(subtree, minlength=1 << bits))])
        rows = [(s, paths[r].tobytes(), checks[r].tobytes(), ids[r], starts[r], None) for s, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a for r in [first[a:b]]]
        # What is known to repeat needs no subtree and only passes through.
        rows.append((-1 - n % (1 << bits), None, None, *_runs(ids[later], starts[later], starts[later] + width)))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([r[0] for r in rows], pa.int32()),
                pa.array([r[1] for r in rows], pa.binary()),
                pa.array([r[2] for r in rows], pa.binary()),
                pa.array([r[3].tobytes() for r in rows], pa.binary()),
                *(pa.array([None if r[c] is None else r[c].astype("<i4").tobytes() for r in rows], pa.binary()) for c in (4, 5)),
            ],
            names=["subtree", "paths", "checks", "ids", "starts", "ends"],
        )

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Frequency = shared.value
        held, n = [], 0
        for batch in text_slices(batches):
            found = windows(batch.column(1), width)
            level = known.level(found.anchors)
            again = level > 0
            # Anchors are least hashes, so their own leading bits are mostly zero.
            homes = mixed(np.where(level > 1, found.paths, found.anchors))
            ids = np.asarray(batch.column(0))[found.text[again]]
            held.append((found.paths[again], found.checks[again], homes[again], ids, found.start[again]))
            n += len(held[-1][0])
            if n >= FLUSH_SUFFIXES:
                yield from deal(held, n)
                held, n = [], 0
        if n:
            yield from deal(held, n)

    return texts.mapInArrow(send, _SENT), bits


def repeated_spans(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id`` and ``spans`` (word ranges that an earlier place of the corpus has, too).

    Earlier means a smaller doc_id, or the same document and an earlier start.  Rows without
    a doc_id have no place in this order and are left out.  A row given twice repeats nothing.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    dealt, bits = dealt_suffixes(texts, width)

    def leaves(table: pa.Table) -> pa.Table:
        ids, starts = _column(table, "ids", np.int64), _column(table, "starts", "<i4")
        if table.column("subtree")[0].as_py() >= 0:
            _, later = _later(_column(table, "paths", np.uint64), _column(table, "checks", np.uint32), ids, starts)
            ids, starts, ends = _runs(ids[later], starts[later], starts[later] + width)
        else:
            ends = _column(table, "ends", "<i4")
        # As many parts as subtrees: a part fits into memory, too.
        part = (mixed(ids.view(np.uint64)) >> np.uint64(64 - bits)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        cuts = np.concatenate([[0], np.cumsum(np.bincount(part, minlength=1 << bits))])
        rows = [(p, order[a:b]) for p, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
        return pa.table({
            "part": pa.array([p for p, _ in rows], pa.int32()),
            "ids": pa.array([ids[r].tobytes() for _, r in rows], pa.binary()),
            "starts": pa.array([starts[r].astype("<i4").tobytes() for _, r in rows], pa.binary()),
            "ends": pa.array([ends[r].astype("<i4").tobytes() for _, r in rows], pa.binary()),
        })

    found = dealt.groupBy("subtree").applyInArrow(leaves, _FOUND)
    return found.groupBy("part").applyInArrow(_by_document, _SPANS)


def remove_repeats(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the words that stay, joined by one space).

    A null or empty text has no words; a text shorter than the window keeps them all, and so
    does a row without a doc_id.
    """
    joined = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(repeated_spans(docs, width), "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for text, found in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
                words = (text.as_py() or "").encode().split()  # splits at the six white-space bytes only
                n = len(words)
                if found:
                    gone = np.zeros(n, np.int8)
                    for a, b in np.frombuffer(found, "<i4").reshape(-1, 2):
                        gone[a:b] = 1
                    words = [words[i] for i in np.flatnonzero(gone == 0)]
                rows.append((n, n - len(words), b" ".join(words).decode()))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.string()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_words", "n_removed", "kept"])

    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def report_repeats(docs: DataFrame) -> DataFrame:
    """How many words of each document repeat earlier passages, and a checksum of the rest."""
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
