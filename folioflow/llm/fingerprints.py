"""Document fingerprints that add up: a homomorphic hash of the multiset of paragraphs.

Each paragraph is hashed to a wide vector of bits, and a document's fingerprint is the sum of
its paragraphs' vectors, modulo a power of two.  So the order of paragraphs doesn't matter, and
a paragraph is put in or taken out by adding or subtracting its vector, without the text.
Documents with common paragraphs have correlated sums, which gives a likeness, too.

Lines are cut at sentence ends, so that a small edit changes a small part of the vector.  What is
still long is cut further where its own words say so: pieces after an edit are then the same as before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioflow.llm.shared import in_order, offsets

PARAGRAPH_END = r"[\r\n]+|(?<=[.!?])\s+"
# Paragraphs longer than this are cut into pieces, each up to a blank after a vowel or to a
# full-width comma or stop; text that has neither is cut at this length.
LONG_PARAGRAPH = 96
PIECE = rf"(?s).{{24,{LONG_PARAGRAPH - 2}}}?(?:[aeiou]\s|[、，。！？])|.{{1,{LONG_PARAGRAPH}}}"

# A long holds three sums of 21 bits (the last of 20), and sums are taken modulo 2**62.
_WIDTH = 21
_EACH = 1 | 1 << _WIDTH | 1 << 2 * _WIDTH
_MODULUS = (1 << 62) - 1
_SEEDS = (0, 1)


def paragraphs(text: Column) -> Column:
    """The non-empty paragraphs of a text, long ones in pieces; none for null."""
    whole = F.filter(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END), lambda p: p != "")
    pieces = F.transform(whole, lambda p: F.when(F.length(p) > LONG_PARAGRAPH, F.regexp_extract_all(p, F.lit(PIECE), F.lit(0))).otherwise(F.array(p)))
    return F.flatten(pieces)


def paragraph_hashes(text: Column) -> Column:
    """Two 64-bit hashes of each paragraph."""
    return F.transform(paragraphs(text), lambda p: F.struct(*(F.xxhash64(p, F.lit(s)).alias(f"h{s}") for s in _SEEDS)))


def vector_sum(hashes: Column) -> Column:
    """The fingerprint of hashed paragraphs: their number, then the packed sums of 126 bits."""

    def total(seed: int, shift: int) -> Column:
        return F.aggregate(
            hashes,
            F.lit(0).cast("long"),
            lambda acc, h: (acc + F.shiftrightunsigned(h[f"h{seed}"], shift).bitwiseAND(F.lit(_EACH))).bitwiseAND(F.lit(_MODULUS)),
        )

    return F.array(F.size(hashes).cast("long"), *(total(s, k) for s in _SEEDS for k in range(_WIDTH)))


def insert(vector: Column, added: Column) -> Column:
    """The fingerprint after the paragraphs of ``added`` are put in."""
    return F.zip_with(vector, added, lambda a, b: (a + b).bitwiseAND(F.lit(_MODULUS)))


def delete(vector: Column, removed: Column) -> Column:
    """The fingerprint after the paragraphs of ``removed`` are taken out."""
    return F.zip_with(vector, removed, lambda a, b: (a - b).bitwiseAND(F.lit(_MODULUS)))


def as_text(vector: Column) -> Column:
    """A fingerprint as hexadecimal digits."""
    return F.array_join(F.transform(vector, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def signed_sums(vector: Column) -> Column:
    """The 126 sums with a set bit as 1 and a clear one as -1; unrelated texts then average to 0."""
    one = F.lit((1 << _WIDTH) - 1)
    each = F.transform(
        F.slice(vector, 2, 2 * _WIDTH),
        lambda x: F.array(*(2 * F.shiftright(x, k * _WIDTH).bitwiseAND(one) - vector[0] for k in range(3))),
    )
    return F.flatten(each)


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda acc, x: acc + x)


def likeness(a: Column, b: Column) -> Column:
    """Cosine of two arrays of signed sums, 0 if negative; two texts without paragraphs are alike."""
    size = F.sqrt(_dot(a, a) * _dot(b, b))
    return F.when(a == b, 1.0).when(size == 0, 0.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), _dot(a, b) / size)))


def fingerprint(docs: DataFrame, text: str = "text", name: str = "vector") -> DataFrame:
    """Add the fingerprint of each row's text.  Null and empty texts have the zero vector."""
    return docs.withColumn("_hashes", paragraph_hashes(F.col(text))).withColumn(name, vector_sum(F.col("_hashes"))).drop("_hashes")


def _next_ids(docs: DataFrame) -> DataFrame:
    """Each doc_id with the next one in ascending order; the last is followed by the first."""
    rows = in_order(docs.select("doc_id").where("doc_id is not null").distinct(), [F.col("doc_id")])
    counts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("rows"))  # one row a partition
    placed = rows.join(F.broadcast(offsets(counts, ["rows"])), "_part").select(
        "doc_id", (F.col("rows_before") + F.col("_row")).alias("_at"), "rows_total"
    )
    after = placed.select(F.col("doc_id").alias("next_id"), F.pmod(F.col("_at") - 1, F.col("rows_total")).alias("_at"))
    return placed.join(after, "_at").select("doc_id", "next_id")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version of it, and how alike they are.

    The edited text has the last quarter replaced by the beginning of the next document.  A
    row without a doc_id has no next document; its last quarter is only cut off.  Rows that
    share a doc_id are each compared with the same next document.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Dealt out once by doc_id.  Both joins need the same columns of it, so they read the same shuffle files.
    dealt = texts.where("doc_id is not null").repartition("doc_id")
    n_chars = F.char_length("text").cast("long")
    needs = texts.groupBy("doc_id").agg(F.max(F.floor(n_chars / 4)).cast("int").alias("need"))
    wanted = _next_ids(docs).join(needs, "doc_id").select(F.col("doc_id").alias("_for"), F.col("next_id").alias("doc_id"), "need")
    openings = dealt.join(wanted, "doc_id").select(F.col("_for").alias("doc_id"), F.left("text", F.col("need")).alias("opening"), paragraph_hashes(F.col("text")).alias("_hashes"))
    openings = openings.select("doc_id", "opening", vector_sum(F.col("_hashes")).alias("next_vector")).dropDuplicates(["doc_id"])
    alone = texts.where("doc_id is null").select("*", F.lit(None).cast("string").alias("opening"), F.lit(None).cast("array<long>").alias("next_vector"))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    edited = fingerprint(dealt.join(openings, "doc_id", "left").union(alone).withColumn("n_chars", n_chars)).select(
        "doc_id", "n_chars", "vector", "next_vector",
        F.concat(F.left("text", (F.col("n_chars") - quarter).cast("int")), F.left(F.coalesce("opening", F.lit("")), quarter)).alias("edited"),
    )
    compared = fingerprint(edited, "edited", "edited_vector")
    for name in ("vector", "edited_vector", "next_vector"):
        compared = compared.withColumn(f"{name}_sums", signed_sums(F.col(name)))
    return compared.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("vector")).alias("fingerprint"),
        as_text(F.col("edited_vector")).alias("edited_fingerprint"),
        likeness(F.col("vector_sums"), F.col("edited_vector_sums")).alias("near_edited"),
        likeness(F.col("vector_sums"), F.col("next_vector_sums")).alias("near_next"),
    )
