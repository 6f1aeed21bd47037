"""Importance resampling of documents towards a target distribution.

Words are hashed to buckets.  A bucket's gain is how much likelier the target texts use it than
the corpus does, and a document's weight is the sum of gains over its words.  Adding Gumbel noise
to the weights and taking the highest draws documents in proportion to their importance,
without replacement.

Weights are exact integers from bit-sliced arithmetic: a document's bucket counts are cut into
bit planes (plane i holds bit i of every bucket's count), and so are the gains, in two's
complement.  The sum of count times gain is then the number of common bits of each pair of
planes, times the power of two that the pair stands for.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioflow.llm.shared import in_order, offsets

BUCKETS = 10_000
# A word is a run of ASCII letters and digits and of all characters beyond ASCII.
_WORD = re.compile(rb"[a-z0-9\x80-\xff]+")
# Documents whose planes are built at a time.
_DOCS_AT_ONCE = 64


def features(text: str | None, longest: int = 1) -> list[bytes]:
    """All runs of 1 to ``longest`` consecutive words, joined by a blank; A-Z read as a-z."""
    words = _WORD.findall((text or "").encode().lower())
    runs = list(words)
    for n in range(2, longest + 1):
        runs += [b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)]
    return runs


def _buckets(text: str | None, longest: int, buckets: int) -> np.ndarray:
    found = features(text, longest)
    return np.fromiter(map(zlib.crc32, found), np.int64, len(found)) % buckets


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts (the only column) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(_buckets(text.as_py(), longest, buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    # One row a bucket: the same size for every corpus.
    rows = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(buckets, np.int64)
    for row in rows:
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log-ratio of the smoothed bucket shares in the target and in the corpus, in thousandths, rounded down."""
    n, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array(
        [
            math.floor(1000 * math.log((t + 1.0) * (all_corpus + n) / ((s + 1.0) * (all_target + n))))
            for s, t in zip(corpus.tolist(), target.tolist(), strict=True)
        ],
        np.int64,
    )


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Bits 0 to ``planes`` - 1 of the last axis, each as a row of packed 64-bit words."""
    width = -(-values.shape[-1] // 64) * 8
    packed = np.zeros((planes, *values.shape[:-1], width), np.uint8)
    for i in range(planes):
        bits = np.packbits((values >> i & 1).astype(bool), axis=-1)
        packed[i, ..., : bits.shape[-1]] = bits
    return packed.view(np.uint64)


def plane_sums(counts: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """The sum of count times gain for each row of ``counts``.

    ``gains`` are planes in two's complement: the last one counts negatively.
    """
    total = np.zeros(len(counts), np.int64)
    for i, plane in enumerate(bit_planes(counts, int(counts.max(initial=0)).bit_length())):
        for j, gain in enumerate(gains):
            common = np.bitwise_count(plane & gain).sum(axis=-1, dtype=np.int64) << (i + j)
            total += -common if j == len(gains) - 1 else common
    return total


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """``doc_id``, ``n_features`` and ``weight`` (the sum of gains over all features) of each document.

    A text without words, empty or null, has weight 0.  Repeated rows are each weighed.
    """
    buckets = len(gains)
    # One bit more than the largest size needs, for the sign.
    planes = bit_planes(gains, int(np.abs(gains).max(initial=0)).bit_length() + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, weights = [], []
            for first in range(0, batch.num_rows, _DOCS_AT_ONCE):
                found = [_buckets(t.as_py(), longest, buckets) for t in batch.column(1).slice(first, _DOCS_AT_ONCE)]
                size = np.array([len(b) for b in found])
                at = np.concatenate(found) + np.repeat(np.arange(len(found)) * buckets, size)
                counts = np.bincount(at, minlength=len(found) * buckets).reshape(-1, buckets)
                sizes.append(size)
                weights.append(plane_sums(counts, planes))
            if sizes:
                columns = [batch.column(0), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(weights))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_features", "weight"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(score, "doc_id long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, fixed by the seed and the document."""
    drawn = F.conv(F.left(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), F.lit(8)), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / float(1 << 32))))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1, buckets: int = BUCKETS, seed: int = 2024
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, by importance for ``target``.

    Returns every row of ``docs`` with ``doc_id``, ``n_features``, ``weight``, ``score`` (weight plus
    noise) and ``rank`` (1 for the highest score, ties to the smaller doc_id; null if not drawn).
    Null texts have no words.  A row without a doc_id has no score and isn't drawn.  An empty
    target makes no word special; an empty corpus gives an empty result.
    """
    gains = bucket_gains(bucket_counts(docs.select("text"), longest, buckets), bucket_counts(target.select("text"), longest, buckets))
    scored = weigh(docs, gains, longest).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    # Runs of up to k words: a text of n words has n + (n - 1) + ... of them.
    least = sum(max(0, min_words - k) for k in range(longest))
    entered = scored.withColumn("_in", (F.col("n_features") >= least) & F.col("score").isNotNull())
    ordered = in_order(entered, [F.col("_in").desc(), F.col("score").desc(), F.col("doc_id")])
    parts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("rows"), F.count_if("_in").alias("entered"))  # one row a partition
    placed = ordered.join(F.broadcast(offsets(parts, ["rows", "entered"])), "_part")
    place = F.col("rows_before") + F.col("_row") + 1
    drawn = F.floor(F.col("entered_total") * percent / 100)
    return placed.select("doc_id", "n_features", "weight", "score", F.when(place <= drawn, place).alias("rank"))
