"""Work that is done once for each distinct word of a corpus, however many texts have the word.

Texts are read in blocks.  A block keeps its texts as numbers of words in its own list of
distinct words.  Only that list travels to the tasks that own the words, which work on each
word once, for all blocks; what they find goes back to the block.

The commonest words of a block have the lowest numbers, so most numbers fit into a byte.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from folioflow.llm.shared import stored

_SENT = "block string, owner int, words binary, word_sizes binary, at binary, docs binary, ends binary, numbers binary, times binary"
_FOUND = "of string, at binary, sizes binary, results binary"
_TYPES = {"string": pa.string(), "int": pa.int32(), "binary": pa.binary()}


def packed(values: np.ndarray) -> bytes:
    """Unsigned 32-bit integers, compressed with all lowest bytes first, then all next ones:
    most numbers are small, and their upper bytes are runs of zeros."""
    return zstandard.compress(np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), 3)


def unpacked(raw: bytes) -> np.ndarray:
    """The integers of ``packed``."""
    planes = np.frombuffer(zstandard.decompress(raw), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").reshape(-1).astype(np.int64)


def _record(schema: str, rows: list[dict]) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_pydict({name: pa.array([r.get(name) for r in rows], _TYPES[kind]) for name, kind in fields})


class _Block:
    def __init__(self) -> None:
        self.number: dict[str, int] = {}
        self.numbers, self.times = array("i"), array("i")
        self.docs: list[tuple] = []
        self.ends: list[int] = []

    def add(self, doc: tuple, words: Iterable[str], times: Iterable[int]) -> None:
        self.numbers.extend(self.number.setdefault(word, len(self.number)) for word in words)
        self.times.extend(times)
        self.docs.append(doc)
        self.ends.append(len(self.numbers))

    def rows(self, name: str, owners: int, columns: list[str]) -> Iterator[dict]:
        """The block's documents, then its words for each owner."""
        words, numbers = list(self.number), np.frombuffer(self.numbers, np.int32) if self.numbers else np.zeros(0, np.int32)
        order = np.argsort(-np.bincount(numbers, minlength=len(words)), kind="stable")
        rank = np.empty(len(words), np.int64)
        rank[order] = np.arange(len(words))
        docs = pa.RecordBatch.from_pydict({c: pa.array(v, pa.int64()) for c, v in zip(columns, zip(*self.docs, strict=True), strict=True)})
        with pa.BufferOutputStream() as sink:
            with pa.ipc.new_stream(sink, docs.schema) as stream:
                stream.write_batch(docs)
            raw = zstandard.compress(sink.getvalue().to_pybytes())
        yield {
            "block": name,
            "docs": raw,
            "ends": packed(np.diff(self.ends, prepend=0)),
            "numbers": packed(rank[numbers]),
            "times": packed(np.frombuffer(self.times, np.int32)) if self.times else None,
        }
        encoded = [words[i].encode() for i in order]
        owner = np.fromiter((zlib.crc32(word) % owners for word in encoded), np.int64, len(encoded))
        by_owner = np.argsort(owner, kind="stable")
        for mine in np.split(by_owner, np.flatnonzero(np.diff(owner[by_owner])) + 1):
            if len(mine):
                own = [encoded[i] for i in mine]
                yield {
                    "block": name,
                    "owner": int(owner[mine[0]]),
                    "words": zstandard.compress(b"".join(own)),
                    "word_sizes": packed(np.fromiter(map(len, own), np.int64, len(own))),
                    "at": packed(np.diff(mine, prepend=0)),
                }


class Words(dict):
    """Results of words as bytes, each worked out at its first use."""

    def __init__(self, work: Callable[[str], list[int]]) -> None:
        self.work = work

    def __missing__(self, word: bytes) -> bytes:
        found = self[word] = np.array(self.work(word.decode()), "<u4").tobytes()
        return found


def per_distinct_word(
    texts: DataFrame,
    split: Callable[[], Callable[[str], tuple[tuple, Iterable[str], Iterable[int]]]],
    columns: list[str],
    work: Callable[[], Callable[[str], list[int]]],
    assemble: Callable[..., pa.Table],
    schema: str,
    block_words: int,
) -> DataFrame:
    """Apply ``work`` to each distinct word of ``texts`` (doc_id, text), and ``assemble`` to each block.

    ``split`` and ``work`` are called in a task and return the functions to use there.  The
    first turns a text into further ``columns`` of its document (integers), its words, and how
    often each counts (or nothing).  The second gives a word's result, a list of integers.

    ``assemble`` gets a block: its documents (doc_id and ``columns``), the end of each one's words,
    the number of each word, how often it counts, where the results of each word number begin
    and how many they are, and all results in one array.
    """
    owners = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, part, n, block = split(), TaskContext.get().partitionId(), 0, _Block()

        def records() -> Iterator[pa.RecordBatch]:
            for row in block.rows(f"{part}-{n}", owners, ["doc_id", *columns]):
                yield _record(_SENT, [row])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                about, words, times = read(text.as_py() or "")
                block.add((doc_id, *about), words, times)
                if len(block.numbers) >= block_words:
                    yield from records()
                    n, block = n + 1, _Block()
        if block.docs:
            yield from records()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Words(work())
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                ends = np.cumsum(unpacked(row["word_sizes"])).tolist()
                words = zstandard.decompress(row["words"])
                found = [known[words[a:b]] for a, b in zip([0, *ends], ends, strict=False)]
                sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
                rows.append({"of": row["block"], "at": row["at"], "sizes": packed(sizes), "results": packed(np.frombuffer(b"".join(found), "<u4"))})
            yield _record(_FOUND, rows)

    def put_together(block: pa.Table, found: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        docs = pa.ipc.open_stream(zstandard.decompress(row["docs"])).read_next_batch()
        numbers = unpacked(row["numbers"])
        begin, size, results, total = *np.zeros((2, int(numbers.max(initial=-1)) + 1), np.int64), [np.zeros(0, np.int64)], 0
        for one in found.to_pylist():
            at, sizes = np.cumsum(unpacked(one["at"])), unpacked(one["sizes"])
            begin[at], size[at] = total + np.cumsum(sizes) - sizes, sizes
            results.append(unpacked(one["results"]))
            total += len(results[-1])
        times = unpacked(row["times"]) if row["times"] else np.ones(len(numbers), np.int64)
        return assemble(docs, np.cumsum(unpacked(row["ends"])), numbers, times, np.stack([begin, size]), np.concatenate(results))

    sent = stored(texts.mapInArrow(send, _SENT), "word-blocks")
    dealt = sent.where("owner is not null").select("block", "owner", "words", "word_sizes", "at").repartition("owner")
    found = dealt.mapInArrow(find, _FOUND)
    blocks = sent.where("owner is null").select("block", "docs", "ends", "numbers", "times")
    return blocks.groupBy("block").cogroup(found.groupBy("of")).applyInArrow(put_together, schema)
