"""Language identification by compression.

For each language a zstandard dictionary of raw text is made from labelled documents.  A text
is compressed piece by piece with every dictionary; the language whose dictionary leaves the
fewest bytes wins.  Where the runner-up is about as short, the answer is marked as rejected.
Only letters count, in lower case, so that markup, digits and capitals don't tip the scales.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioflow.llm.compression import LEAD, compressor

UNKNOWN = "und"
# Labelled documents for each language, and characters of each that go into its dictionary.
# Many short excerpts: a document with the wrong label, or a copy of one, then weighs little.
# Up to 1000 documents, every task passes on only the first ones of each language.
SAMPLE_DOCS = 1000
EXCERPT_CHARS = 96
LEVEL = 6
# Bytes of text compressed at a time, so that a text is held against the dictionary and not against itself.
PIECE_BYTES = 1024
# Least lead over the runner-up, as a share of its length.
MIN_MARGIN = 0.01


_NO_LETTERS = regex.compile(r"\P{L}+")


def letters(text: str) -> str:
    """The text in lower case, with each run of other characters than letters as one space."""
    return _NO_LETTERS.sub(" ", text.lower()).strip()


def train(labelled: DataFrame) -> dict[str, bytes]:
    """Dictionary content by language, from columns doc_id, text and lang.

    A bounded sample is used: the SAMPLE_DOCS documents of each language with the least hash
    of their doc_id.  Each gives an excerpt from a place anywhere in its text, which follows
    from that hash, too.  Rows without a text or a language are left out.
    """
    usable = labelled.where("lang is not null and length(trim(text)) > 0")
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = usable.select("lang", "doc_id").withColumn("nth", F.row_number().over(by_hash)).where(F.col("nth") <= SAMPLE_DOCS)
    # Longer than the excerpt, since only letters are kept of it.
    length = 4 * EXCERPT_CHARS
    place = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - length, F.lit(0)) + 1).cast("int") + 1
    texts = usable.select("doc_id", F.substring("text", place, F.lit(length)).alias("text")).join(F.broadcast(chosen), "doc_id")
    excerpts: dict[str, list[str]] = {}
    for row in texts.orderBy("lang", "nth", "text").select("lang", "text").collect():
        excerpts.setdefault(row["lang"], []).append(letters(row["text"])[:EXCERPT_CHARS])
    return {lang: " ".join(found).encode() for lang, found in excerpts.items()}


def identify(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``rejected`` for every text.

    A text without letters, null and empty ones included, is ``und`` with score 0, and so is
    every text if nothing was learned.  On a tie the language that sorts first wins.
    """
    contents = sorted(dictionaries.items())

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = [(lang, compressor(content, LEVEL).compress) for lang, content in contents]
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = letters(value.as_py() or "")
                if not coders or not text:
                    rows.append((UNKNOWN, 0.0, True))
                    continue
                raw = text.encode()
                pieces = [LEAD + raw[i : i + PIECE_BYTES] for i in range(0, len(raw), PIECE_BYTES)]
                sizes = sorted((sum(len(compress(p)) for p in pieces), lang) for lang, compress in coders)
                best, lang = sizes[0]
                second = sizes[1][0] if len(sizes) > 1 else 2 * best
                # A byte less doubles the odds, as long as the text is no longer than a piece.
                odds = sum(2.0 ** (-(size - best) / len(pieces)) for size, _ in sizes)
                rows.append((lang, 1 / odds, second - best < MIN_MARGIN * second))
            kinds = (pa.string(), pa.float64(), pa.bool_())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "lang_pred", "score", "rejected"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double, rejected boolean")


def report_languages(docs: DataFrame) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    held_out = is_held_out(F.col("doc_id"))
    found = identify(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def is_held_out(doc_id):
    """Whether a document belongs to the quarter that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
