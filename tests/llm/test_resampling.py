"""Importance resampling against a plain sum of gains."""

import hashlib
import math
import re
import zlib

import numpy as np
import pytest

from folioflow.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_features_are_runs_of_words():
    assert resampling.features("Über-CAT 9's\tend") == ["Über".encode(), b"cat", b"9", b"s", b"end"]
    assert resampling.features("a b c", 2) == [b"a", b"b", b"c", b"a b", b"b c"]
    assert resampling.features(None) == []


@pytest.mark.parametrize("buckets", [1, 63, 64, 65, 1000])
def test_plane_sums_are_exact(buckets):
    rng = np.random.default_rng(buckets)
    counts = rng.integers(0, 70_000, (5, buckets)) * rng.integers(0, 2, (5, buckets))
    for gains in (rng.integers(-9000, 9000, buckets), np.zeros(buckets, np.int64), np.full(buckets, -4096)):
        planes = resampling.bit_planes(gains, int(np.abs(gains).max()).bit_length() + 1)
        assert resampling.plane_sums(counts, planes).tolist() == (counts @ gains).tolist()


def draw(corpus, target, percent, min_words):
    known, wanted, n = [0] * 10_000, [0] * 10_000, 10_000
    for counts, texts in ((known, [t for _, t in corpus]), (wanted, target)):
        for text in texts:
            for word in plain_features(text):
                counts[zlib.crc32(word.encode()) % n] += 1
    gains = [math.floor(1000 * math.log((t + 1) * (sum(known) + n) / ((s + 1) * (sum(wanted) + n)))) for s, t in zip(known, wanted, strict=True)]
    rows = {}
    for doc_id, text in corpus:
        words = plain_features(text)
        weight = sum(gains[zlib.crc32(w.encode()) % n] for w in words)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows[doc_id] = [len(words), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))]
    entered = sorted((d for d, r in rows.items() if r[0] >= min_words), key=lambda d: (-rows[d][2], d))
    ranks = {d: i + 1 for i, d in enumerate(entered[: percent * len(entered) // 100])}
    return {d: (*r, ranks.get(d)) for d, r in rows.items()}


def test_resampling_equals_plain_sums(spark, documents, texts):
    target = ["ax by ax", None, "", "rs RS cz " * 40]
    found = resampling.resample(documents, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, min_words=6)
    got = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found.collect()}
    assert got == draw(list(texts.items()), target, 30, 6)


def test_rows_without_id_are_not_drawn_and_repeated_ones_stay(spark):
    rows = [(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as _in", "2 as weight", "3 as _part")
    found = resampling.resample(docs, docs.select("text"), percent=100, min_words=1).collect()
    assert sorted((r.doc_id or 0, r["rank"] or 0) for r in found) == [(0, 0), (1, 1), (1, 2), (2, 0)]
    assert resampling.resample(docs.where("false"), docs.select("text")).count() == 0
