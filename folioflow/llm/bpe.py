"""Byte-level BPE encoding in which each distinct word is merged once for the whole corpus.

Texts are split into words (pre-tokens).  Every block of documents sends its distinct words
to the tasks that own them, which encode a word once, however many blocks have it, and send the
ids to the block.  Where the words stand in the block goes there directly, in the same shuffle
as the words, which is written once and read twice.  Decoding looks ids up in the table of
token bytes.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioflow.llm.tokenizing import SPLIT_PATTERN, encoding, read_ranks, tokenizer_file

VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Words in a block of documents.
BLOCK_WORDS = 2_000_000

# A row holds either some of a block's distinct words, for their owner, or where all of them stand.
_SENT = "to string, block string, owner int, words binary, word_ends binary, gaps binary, counts binary, doc_ids binary, doc_ends binary"
_ENCODED = "block string, owner int, ids binary, sizes binary"


def _record(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [[]] * len(fields)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)], names=[name for name, _ in fields]
    )


def _squeezed(raw: bytes) -> bytes:
    return zstandard.compress(raw, 9)


# Numbers below this take one byte; of larger ones it holds what the other bytes don't.
_SHORT = 224


def _planes(values: np.ndarray) -> bytes:
    """Unsigned 32-bit integers, compressed: a byte for each number, then two more for each large one."""
    large = values[values >= _SHORT] - _SHORT
    first = np.where(values < _SHORT, values, _SHORT + (np.maximum(values, _SHORT) - _SHORT >> 16 & 31)).astype(np.uint8)
    if len(large) and large.max() >> 21:  # too large for the first byte: as they are
        return b"\1" + _squeezed(values.astype("<u4").tobytes())
    planes = [(large >> shift & 255).astype(np.uint8).tobytes() for shift in (8, 0)]
    return b"\0" + _squeezed(np.uint64(len(first)).tobytes() + first.tobytes() + b"".join(planes))


def _from_planes(packed: bytes) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8)
    if packed[0]:
        return raw.view("<u4").astype(np.int64)
    n = int(raw[:8].view(np.uint64)[0])
    values, planes = raw[8 : 8 + n].astype(np.int64), raw[8 + n :].reshape(2, -1).astype(np.int64)
    large = values >= _SHORT
    values[large] = (values[large] - _SHORT << 16) + (planes[0] << 8) + planes[1] + _SHORT
    return values


def _split_block(block: str, owned_by: int, doc_ids: list, number: dict[str, int], found: array, ends: list[int]) -> list[tuple]:
    """One row for each owner with its distinct words, and one that tells where they stand in the block.

    ``number`` numbers the distinct words, ``found`` has the number of every word of the text.
    """
    # Neighbours in the alphabet compress well.
    distinct = sorted(number)
    rank = np.empty(len(distinct), np.int64)
    rank[np.fromiter(map(number.__getitem__, distinct), np.int64, len(distinct))] = np.arange(len(distinct))
    index = rank[np.frombuffer(found, np.int32)] if len(found) else np.zeros(0, np.int64)
    owners = np.fromiter((zlib.crc32(w.encode()) % owned_by for w in distinct), np.int64, len(distinct))
    by_owner = np.argsort(owners, kind="stable")
    # Positions by owner, then by word, then ascending.
    places = np.lexsort((index, owners[index]))
    counts = np.bincount(index, minlength=len(distinct))[by_owner]
    gaps = np.diff(places, prepend=0)
    firsts = np.cumsum(counts)[:-1]
    gaps[firsts] = places[firsts]  # a word's first place is absolute
    ids = pa.array(doc_ids, pa.int64())
    about = (ids.fill_null(0).to_numpy().tobytes() + ids.is_null().cast(pa.int8()).to_numpy().tobytes(), np.array(ends, "<i8").tobytes())
    rows = [(block, block, None, None, None, _planes(gaps), _planes(counts), *about)]
    for mine in np.split(by_owner, np.flatnonzero(np.diff(owners[by_owner])) + 1):
        if len(mine):
            raw = [distinct[i].encode() for i in mine]
            owner = int(owners[mine[0]])
            sizes = np.fromiter(map(len, raw), np.int64, len(raw))
            rows.append((f"owner {owner}", block, owner, _squeezed(b"".join(raw)), _planes(sizes), None, None, None, None))
    return rows


def _send_words(batches: Iterator[pa.RecordBatch], owners: int) -> Iterator[pa.RecordBatch]:
    split = regex.compile(SPLIT_PATTERN).findall
    doc_ids, number, found, ends = [], {}, array("i"), []
    # Named by its place, so that a repeated task makes the same blocks.
    part, n = TaskContext.get().partitionId(), 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            found.extend(number.setdefault(word, len(number)) for word in split(text.as_py() or ""))
            doc_ids.append(doc_id)
            ends.append(len(found))
            if len(found) >= BLOCK_WORDS:
                yield _record(_SENT, _split_block(f"{part}-{n}", owners, doc_ids, number, found, ends))
                doc_ids, number, found, ends, n = [], {}, array("i"), [], n + 1
    if doc_ids:
        yield _record(_SENT, _split_block(f"{part}-{n}", owners, doc_ids, number, found, ends))


class _Encoder(dict):
    """The ids of each word as bytes, merged at its first use."""

    def __init__(self, vocabulary: str) -> None:
        self.encode = encoding(vocabulary).encode_ordinary

    def __missing__(self, word: bytes) -> bytes:
        ids = self[word] = np.array(self.encode(word.decode()), "<u4").tobytes()
        return ids


def encode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) of every text.

    The ids are those that encoding each text by itself gives.  A null or empty text has no
    ids; repeated rows are each encoded; a null doc_id stays null.
    """
    vocabulary = vocabulary or tokenizer_file(VOCABULARY)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Encoder(vocabulary)
        for batch in batches:
            rows = []
            for r in batch.filter(batch.column("words").is_valid()).to_pylist():
                ends = np.cumsum(_from_planes(r["word_ends"])).tolist()
                words = zstandard.decompress(r["words"])
                ids = [known[words[a:b]] for a, b in zip([0, *ends], ends, strict=False)]
                sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
                rows.append((r["block"], r["owner"], _planes(np.frombuffer(b"".join(ids), "<u4")), _planes(sizes)))
            yield _record(_ENCODED, rows)

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(lambda batches: _send_words(batches, n), _SENT)
    shared = sent.repartition(n, "to")
    encoded = shared.mapInArrow(encode_words, _ENCODED)
    return encoded.groupBy("block").cogroup(shared.groupBy("to")).applyInArrow(_reassemble, "doc_id long, ids binary")


def _reassemble(encoded: pa.Table, sent: pa.Table) -> pa.Table:
    """Put the ids of a block's words in the order of the text; rows sent to an owner give nothing."""
    about = sent.slice(0, 1).to_pylist()[0] if sent.num_rows else {"gaps": None}
    if about["gaps"] is None:
        return pa.table({"doc_id": pa.array([], pa.int64()), "ids": pa.array([], pa.binary())})
    ends = np.frombuffer(about["doc_ends"], "<i8")
    doc_ids = pa.array(np.frombuffer(about["doc_ids"][: 8 * len(ends)], "<i8"), mask=np.frombuffer(about["doc_ids"][8 * len(ends) :], bool))
    rows = encoded.sort_by("owner").to_pylist()
    none = np.zeros(0, np.int64)
    sizes, stock = (np.concatenate([none, *(_from_planes(r[c]) for r in rows)]) for c in ("sizes", "ids"))
    counts, gaps = _from_planes(about["counts"]), _from_planes(about["gaps"])
    # Gaps restart at each word: take off what the running sum had before it.
    firsts, sums = np.cumsum(counts) - counts, np.cumsum(gaps)
    places = sums - np.repeat(sums[firsts] - gaps[firsts], counts)
    size_at, from_at = np.zeros(len(gaps), np.int64), np.zeros(len(gaps), np.int64)
    size_at[places] = np.repeat(sizes, counts)
    from_at[places] = np.repeat(np.cumsum(sizes) - sizes, counts)
    after = np.cumsum(size_at)
    take = np.repeat(from_at - (after - size_at), size_at) + np.arange(size_at.sum())
    ids = stock.astype("<u4")[take]
    cuts = np.concatenate([[0], after])[np.concatenate([[0], ends])]
    return pa.table({"doc_id": doc_ids, "ids": pa.array([ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())})


def decode(encoded: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id") -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``ids`` stand for."""
    vocabulary = vocabulary or tokenizer_file(VOCABULARY)

    def join_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {i: raw for raw, i in read_ranks(vocabulary).items()}.__getitem__
        for batch in batches:
            texts = [b"".join(map(token, np.frombuffer(ids.as_buffer(), "<u4").tolist())) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[id_col, "ids", "decoded"])

    kind = dict(encoded.dtypes)[id_col]
    return encoded.select(id_col, "ids").mapInArrow(join_bytes, f"`{id_col}` {kind}, ids binary, decoded binary")


def report_encoding(docs: DataFrame) -> DataFrame:
    """Checksums of every document's ids and of the bytes that they decode to."""
    return decode(encode(docs)).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
