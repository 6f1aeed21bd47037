"""Exact Jaccard self-join of documents on word n-grams, heavy and light sets apart.

Two sets whose Jaccard similarity reaches the threshold have most elements in common:

* A small (light) set lists its subsets that are large enough to be such an intersection.
  Two similar sets list a common subset.
* A large (heavy) set goes into the inverted lists of only its rarest elements, as many as
  similar sets can differ in, plus one.  Two similar sets meet in at least one list.

Where listing subsets stops being the cheaper way is worked out from the corpus.  A list may
hold thousands of near copies, so pairs are never listed: each list names one of its sets as
hub, and all sets that share a hub are compared in one place by scanning their inverted lists
there.  Groups beyond GROUP_SETS are cut into blocks, and each pair of blocks is compared.
Only links that join two groups come out, enough to tell which documents are connected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioflow.llm.components import connected_components
from folioflow.llm.frequency import Frequency, key_frequency
from folioflow.llm.shared import lookup, stored
from folioflow.llm.words import hash_words, mixed, ngrams, text_slices

SHINGLE_WORDS = 5
# Similarity as a percentage, so that the test is exact in integers.
MIN_PERCENT = 75
# Sets compared in one task at a time.
GROUP_SETS = 2048
# No set above this size lists subsets.
MAX_LIGHT = 12

_SETS = "doc_id long, n_shingles long, node binary, keys array<long>, central int, shingles binary"


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct n-grams of each text; a shorter text is one shingle, an empty one has none."""
    found = hash_words(texts, lower=True)
    grams, sets = ngrams(found.hashes, words), []
    for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True):
        if b - a >= words:
            sets.append(np.unique(grams[a : b - words + 1]))
        elif b > a:  # salted with its length, so that it equals no longer n-gram
            sets.append(mixed(ngrams(found.hashes[a:b], int(b - a)) + np.uint64(b - a)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def _spare(size: int, percent: int) -> int:
    """Most elements that a set of this size can have outside the intersection with a similar one."""
    return size - -(-size * percent // 100)


def light_limit(mean_repeats: float, percent: int = MIN_PERCENT) -> int:
    """Largest set size for which listing subsets costs no more than scanning inverted lists."""
    limit = 1
    for size in range(1, MAX_LIGHT + 1):
        subsets = sum(comb(size, k) for k in range(_spare(size, percent) + 1))
        if subsets <= (_spare(size, percent) + 1) * mean_repeats:
            limit = size
    return limit


def meeting_keys(shingles: np.ndarray, levels: np.ndarray, light: int, percent: int = MIN_PERCENT) -> np.ndarray:
    """Keys such that two similar sets have one in common.

    Levels are those of the shingles' frequency; a shingle of level 0 is in no other set.
    """
    size, keys = len(shingles), []
    spare = _spare(size, percent)
    if size and size * percent <= light * 100:  # also sets that are similar to a light one
        total = shingles.sum(dtype=np.uint64)
        for k in range(spare + 1):
            left_out = np.array([shingles[list(c)].sum(dtype=np.uint64) for c in combinations(range(size), k)], np.uint64)
            keys.append(mixed(total - left_out + np.uint64(size - k)))
    if size > light:
        own = np.count_nonzero(levels == 0)
        if own <= spare:
            order = np.lexsort((shingles, levels))
            keys.append(shingles[order[own : spare + 1]])
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _joined_sets(table: pa.Table, percent: int) -> pa.Table:
    """Compare the sets of one group and return links that connect all that are connected."""
    hub = table.column("hub")[0].as_py()
    nodes = table.column("node").to_pylist()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")]
    size = np.array([len(x) for x in sets])
    elements = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), size)
    _, element, count = np.unique(elements, return_inverse=True, return_counts=True)
    listed = owner[np.argsort(element, kind="stable")]  # the inverted lists, one after the other
    first, begin = np.cumsum(count) - count, np.cumsum(size) - size

    def similar(q: int) -> np.ndarray:
        own = element[begin[q] : begin[q] + size[q]]
        lengths = count[own]
        at = np.repeat(first[own] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
        common = np.bincount(listed[at], minlength=len(sets))
        return np.flatnonzero(100 * common >= percent * (size[q] + size - common))

    start = nodes.index(hub) if hub in nodes else int(np.argmax(size))
    group = np.arange(len(sets))
    links = []

    def link(q: int, others: np.ndarray) -> None:
        for other in np.unique(group[others]):
            if other != group[q]:
                links.append((nodes[q], nodes[other]))
                group[group == other] = group[q]

    near = similar(start)
    link(start, near)
    # The sets near the hub are connected; a link between any others is found from its other end.
    for q in np.setdiff1d(np.arange(len(sets)), near):
        link(int(q), similar(int(q)))
    a, b = zip(*links, strict=True) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})


def similar_documents(docs: DataFrame, percent: int = MIN_PERCENT, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (least doc_id reachable by links) of every document.

    Texts without words (null, empty, blank) have no shingles and link with nothing.  Equal
    sets link; repeated rows are returned as often as they come.  A null doc_id is never the
    least unless its component has no other, and such a row's component_id may be null.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def all_shingles(batch: pa.RecordBatch) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint64), *shingle_sets(batch.column(0), words)])

    frequency = key_frequency(texts.select("text"), all_shingles)
    shared = texts.sparkSession.sparkContext.broadcast(frequency)
    light = light_limit(frequency.mean_repeats, percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Frequency = shared.value
        for batch in text_slices(batches):
            rows = []
            for shingles in shingle_sets(batch.column(1), words):
                levels = known.level(shingles)
                keys = meeting_keys(shingles, levels, light, percent)
                central = int(1000 * np.count_nonzero(levels) / max(1, len(shingles)))
                raw = shingles.tobytes()
                node = hashlib.blake2b(raw, digest_size=16).digest() if raw else None
                rows.append((len(shingles), node, keys.view(np.int64) if len(keys) else None, central, raw if len(keys) else None))
            kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.int32(), pa.binary())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_shingles", "node", "keys", "central", "shingles"])

    sets = stored(texts.mapInArrow(describe, _SETS), "shingles")
    meeting = sets.where("keys is not null").select(F.explode("keys").alias("key"), "node", "central").distinct()
    hubs = meeting.groupBy("key").agg(F.max_by("node", F.struct("central", "node")).alias("hub"), F.count(F.lit(1)).alias("n"))
    grouped = lookup(meeting, hubs.where("n > 1").select("key", "hub"), ["key"], F.col("node"), "inner").select("hub", "node").distinct()
    blocks = grouped.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / GROUP_SETS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # A set meets every block of its group: once for each pair of its own block and another.
    placed = lookup(grouped, blocks, ["hub"], F.col("node"), "inner").select(
        "hub", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    ).select("hub", "node", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    contents = sets.where("shingles is not null").groupBy("node").agg(F.first("shingles").alias("shingles"))
    links = placed.join(contents, "node").groupBy("hub", "i", "j").applyInArrow(lambda t: _joined_sets(t, percent), "a binary, b binary")

    roots = stored(connected_components(links), "components")
    least = sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least"))
    rooted = least.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    by_root = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = lookup(rooted, by_root, ["root"], F.col("node"), "inner").select("node", "component_id")
    return lookup(sets.select("doc_id", "n_shingles", "node"), named, ["node"], F.col("doc_id")).select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """The documents that come first (by doc_id) in their group of similar ones; columns as given."""
    found = similar_documents(docs, percent)
    gone = found.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti")
