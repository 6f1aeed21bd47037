"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on the words that set toxic texts apart and one on
ordinary text.  A window of text (a word with the blanks around it) is compressed with both; if
the toxic dictionary leaves fewer bytes, the window has something of toxic text, be it only the
stem of an inflected word.  How many windows of a document favour the toxic dictionary, and by
how much, is turned into a probability calibrated on labelled documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioflow.llm.compression import LEAD, compressor
from folioflow.llm.language import is_held_out

# Labelled documents that training uses at most.
SAMPLE_DOCS = 10_000
DICTIONARY_BYTES = 128 * 1024
LEVEL = 19
# Two bytes a letter: a matched letter then saves more than it costs to tell the match.
ENCODING = "utf-16-le"
# A toxic word is in so many toxic texts at least, and so much commoner there (as a logarithm).
MIN_TOXIC_DOCS = 3
MIN_TOXIC_RATIO = 2.5
MAX_ORDINARY_RATIO = 0.5
# Differences in bytes are counted up to this one.
MAX_GAIN = 12
THRESHOLD = 0.3
_REMEMBERED_WORDS = 500_000
_PUNCTUATION = ".,;:!?%#$&*|\"'()[]"


@dataclass
class ToxicityModel:
    """Contents of the two dictionaries, and the calibration's centres, scales and weights."""

    toxic: bytes
    ordinary: bytes
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        x = np.c_[(features - self.centre) / self.scale, np.ones(len(features))]
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def text_words(text: str | None) -> list[str]:
    """Lower-case words without the punctuation around them."""
    return [w for w in (raw.strip(_PUNCTUATION) for raw in (text or "").lower().split()) if w]


class WindowGains(dict):
    """Bytes that the toxic dictionary saves on each window, compared with the ordinary one."""

    def __init__(self, toxic: bytes, ordinary: bytes) -> None:
        self.toxic, self.ordinary = compressor(toxic, LEVEL).compress, compressor(ordinary, LEVEL).compress

    def __missing__(self, word: str) -> int:
        window = LEAD + f" {word} ".encode(ENCODING, "surrogatepass")
        gain = self[word] = min(MAX_GAIN, max(0, len(self.ordinary(window)) - len(self.toxic(window))))
        return gain

    def features(self, text: str | None) -> list[float]:
        """Share and number of windows with each gain, and the text's length, as logarithms."""
        words = text_words(text)
        if len(self) > _REMEMBERED_WORDS:
            self.clear()
        counts = np.bincount(np.fromiter(map(self.__getitem__, words), np.int64, len(words)), minlength=MAX_GAIN + 1)[1:]
        return [*np.log((counts + 0.1) / (len(words) + 5)), *np.log1p(counts), math.log(len(words) + 1)]


def _words_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1), strict=True):
            words = pa.array(sorted(set(text_words(text.as_py()))), pa.string())
            yield pa.RecordBatch.from_arrays([words, pa.array([toxic.as_py()] * len(words), pa.int32())], names=["word", "toxic"])


def _content(words: DataFrame, order: list) -> bytes:
    """The first words in this order that fit a dictionary, the most telling ones last (nearest)."""
    out, size = [], 0
    for row in words.orderBy(*order, "word").select("word").limit(DICTIONARY_BYTES // 4).collect():
        word = f" {row['word']}".encode(ENCODING, "surrogatepass")
        size += len(word)
        if size > DICTIONARY_BYTES:
            break
        out.append(word)
    return b"".join(reversed(out)) + " ".encode(ENCODING)


def _calibrate(features: np.ndarray, toxic: np.ndarray, ridge: float = 1e-3, steps: int = 60) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logistic regression by Newton's method."""
    centre, scale = features.mean(0), features.std(0) + 1e-9
    x = np.c_[(features - centre) / scale, np.ones(len(features))]
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - toxic) / len(x) + ridge * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(x) + ridge * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return centre, scale, weights


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Learn from ``labels`` (doc_id, toxic 0 or 1); None if there are none that match ``docs``.

    At most SAMPLE_DOCS labelled documents are used, those with the least hash of their doc_id.
    """
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(SAMPLE_DOCS)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("text").cast("string"), "toxic").cache()
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not sizes:
        sample.unpersist()
        return None
    words = sample.mapInArrow(_words_of_texts, "word string, toxic int").groupBy("word").agg(
        F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("all")
    )
    bad, good = F.col("bad"), F.col("all") - F.col("bad")
    n_bad, n_good = sizes.get(1, 0), sizes.get(0, 0)
    ratio = F.log((bad + 0.5) / (n_bad + 1)) - F.log((good + 0.5) / (n_good + 1))
    words = words.withColumn("ratio", ratio).cache()
    surprise = bad * F.log(bad * (n_bad + n_good) / (F.col("all") * max(1, n_bad)))
    toxic = _content(words.where((bad >= MIN_TOXIC_DOCS) & (F.col("ratio") > MIN_TOXIC_RATIO)), [surprise.desc()])
    ordinary = _content(words.where((good > 0) & (F.col("ratio") < MAX_ORDINARY_RATIO)), [good.desc()])
    words.unpersist()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = WindowGains(toxic, ordinary)
        for batch in batches:
            found = pa.array([gains.features(t.as_py()) for t in batch.column(0)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([found, batch.column(1)], names=["features", "toxic"])

    rows = sample.mapInArrow(measure, "features array<double>, toxic int").collect()  # SAMPLE_DOCS rows at most
    sample.unpersist()
    return ToxicityModel(toxic, ordinary, *_calibrate(np.array([r["features"] for r in rows]), np.array([r["toxic"] for r in rows], float)))


def score(docs: DataFrame, model: ToxicityModel | None, name: str = "toxicity") -> DataFrame:
    """Add each text's probability of being toxic; null and empty texts are scored as texts
    without words, and every text scores 0 if there is no model."""
    if model is None:
        return docs.withColumn(name, F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept: list[WindowGains] = []

    def probability(texts: pa.Array) -> pa.Array:
        if not kept:
            kept.append(WindowGains(shared.value.toxic, shared.value.ordinary))
        if not len(texts):
            return pa.array([], pa.float64())
        return pa.array(shared.value.score(np.array([kept[0].features(t.as_py()) for t in texts])))

    probability.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return docs.withColumn(name, F.arrow_udf(probability, "double")(F.col("text").cast("string")))


def report_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labels."""
    held_out = is_held_out(F.col("doc_id"))
    scored = score(docs.select("doc_id", "text"), train(docs, labels.where(~held_out)), "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, learn_from: DataFrame | None = None) -> DataFrame:
    """The documents that score below the threshold; columns as given.

    ``learn_from`` holds the labelled texts if they aren't in ``docs``.  Null and blank texts
    stay whatever the calibration makes of their length, and repeated rows are judged alike.
    """
    model = train(docs if learn_from is None else learn_from, labels)
    blank = ~F.coalesce(F.col("text"), F.lit("")).rlike(r"\S")
    return score(docs, model, "_toxicity").where(blank | (F.col("_toxicity") < threshold)).select(*docs.columns)
