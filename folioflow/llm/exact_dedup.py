"""Exact duplicates by two-pass Bloom filtering.

The first pass counts, for each slot of a hashed bit table, how many rows fall there, and
keeps the slots with more than one.  The second pass tests every row against that table:
a row with a slot of its own has no copy and passes straight through; only the others are
shuffled and compared by their SHA-256.  The table has at most ``2**slot_bits`` bits, so
its size is bounded however large the corpus is; when it fills up, more rows take the
exact comparison and the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioflow.llm.shared import lookup

# Bits of the table of repeated slots: 2**26 bits are 8 MB.
SLOT_BITS = 26
_BLOCK_BITS = 12
_PROBES = 2


def normalised(text: str) -> Column:
    """The text with each run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _slot(probe: int, slot_bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64("_text_sha256", F.lit(probe)), 64 - slot_bits)


def _repeated_slots(hashed: DataFrame, slot_bits: int) -> DataFrame:
    """Blocks of 2**12 bits (64 longs) with a bit set for each slot that several rows share."""
    slots = hashed.select(F.explode(F.array(*(_slot(k, slot_bits) for k in range(_PROBES)))).alias("slot"))
    words = (
        slots.groupBy("slot").count().where("count > 1")
        .groupBy(F.shiftright("slot", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))
    )
    return words.groupBy(F.shiftright("word", _BLOCK_BITS - 6).alias("_block")).agg(
        F.map_from_entries(F.collect_list(F.struct((F.col("word") % 64).cast("int"), "bits"))).alias("_words")
    )


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", slot_bits: int = SLOT_BITS) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to every document.

    Texts are equal when their normalised forms are.  Of equal texts the row with the
    smallest id stays; a null id comes last, and of rows that share the id the first one
    in the table stays.  A null text counts as empty.  The input must be a stored table or
    another source that returns its rows in the same order when read again.
    """
    hashed = docs.withColumn("_text_sha256", F.sha2(normalised(text).cast("binary"), 256)).withColumn(
        "_place", F.monotonically_increasing_id()
    )
    filter_blocks = _repeated_slots(hashed, slot_bits)
    tested = hashed
    for k in range(_PROBES):
        blocks = filter_blocks.select(F.col("_block").alias(f"_block{k}"), F.col("_words").alias(f"_words{k}"))
        tested = tested.withColumn(f"_slot{k}", _slot(k, slot_bits)).withColumn(f"_block{k}", F.shiftright(f"_slot{k}", _BLOCK_BITS))
        # At most 2**slot_bits bits in all, whatever the corpus size.
        tested = tested.join(F.broadcast(blocks), f"_block{k}", "left")
    hits = [
        F.coalesce(
            F.expr(f"getbit(element_at(_words{k}, cast(shiftright(_slot{k}, 6) & 63 as int)), cast(_slot{k} & 63 as int)) = 1"),
            F.lit(False),
        )
        for k in range(_PROBES)
    ]
    flagged = tested.select(*docs.columns, "_text_sha256", "_place", (hits[0] & hits[1]).alias("_maybe"))

    alone = flagged.where(~F.col("_maybe")).select(
        *docs.columns,
        F.col(id_col).alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        F.col("_text_sha256").alias("text_sha256"),
    )
    maybe = flagged.where("_maybe")
    first = F.min(F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col("_place").alias("place")))
    groups = maybe.groupBy("_text_sha256").agg(first.alias("_first"), F.count(F.lit(1)).alias("_size"))
    compared = lookup(maybe, groups, ["_text_sha256"], F.col("_place"), "inner").select(
        *docs.columns,
        F.col("_first.id").alias("keep_id"),
        F.col("_size").alias("group_size"),
        (F.col("_place") == F.col("_first.place")).alias("kept"),
        F.col("_text_sha256").alias("text_sha256"),
    )
    return alone.unionByName(compared)


def report_duplicates(docs: DataFrame) -> DataFrame:
    """Which document stays for each document of the corpus."""
    marked = mark_duplicates(docs.select("doc_id", "text"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without later copies of a text; columns as given."""
    names = {"keep_id", "group_size", "kept", "text_sha256"} & set(docs.columns)
    if names:  # keep the documents' own columns of these names apart
        inner = docs.withColumnsRenamed({c: f"_own_{c}" for c in names})
        kept = mark_duplicates(inner).where("kept").select(*inner.columns)
        return kept.withColumnsRenamed({f"_own_{c}": c for c in names})
    return mark_duplicates(docs).where("kept").select(*docs.columns)
