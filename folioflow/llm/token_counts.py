"""Token counts of documents without encoding them.

A vocabulary file's normalizer and split pattern turn a text into words (pre-tokens), and a
word's number of tokens doesn't depend on what stands around it.  So each distinct word of the
corpus is merged once, and a document's count is the sum over its words of how often it has the
word times the word's tokens.  No token ids are kept.

Documents are read in blocks, which hold word frequencies; only distinct words are shuffled.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from folioflow.llm.tokenizing import tokenizer_file
from folioflow.llm.word_blocks import per_distinct_word

VOCABULARY = "word_bpe_49k.json"
MAX_TOKENS = 2048
# Pairs of document and distinct word in a block.
BLOCK_PAIRS = 2_000_000


class WordSplitter:
    """Cuts texts into words as a vocabulary file says, and counts the tokens of a word."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        added = spec["added_tokens"]
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in added):
            raise ValueError(f"{path}: has added tokens that are not matched as they are")
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        if (split["type"], split["behavior"], split["invert"]) != ("Split", "Removed", True):
            raise ValueError(f"{path}: does not define words by a pattern")
        # Longer ones first, as the library takes the longest match.
        contents = sorted((t["content"] for t in added), key=len, reverse=True)
        self._special = regex.compile("|".join(map(regex.escape, contents)) or r"(?!)")
        self._words = regex.compile(split["pattern"]["Regex"]).findall
        self._known: dict[str, bool] = {}

    def _agrees(self, character: str) -> bool:
        # The two libraries may know different versions of Unicode.
        probe = f"a{character}1{character}a"
        return len(self._words(probe)) == len(self.tokenizer.pre_tokenizer.pre_tokenize_str(probe))

    def words(self, text: str) -> tuple[list[str], int]:
        """The words of a text, and how many special tokens stand between them."""
        parts = self._special.split(text)
        found: list[str] = []
        for part in parts:
            plain = self.tokenizer.normalizer.normalize_str(part)
            for character in set(plain).difference(self._known):
                self._known[character] = self._agrees(character)
            if all(map(self._known.__getitem__, set(plain))):
                found += self._words(plain)
            else:
                found += [plain[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain)]
        return found, len(parts) - 1

    def n_tokens(self, word: str) -> int:
        """Tokens of one word."""
        return sum(len(self.tokenizer.model.tokenize(piece)) for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(word))


@lru_cache(maxsize=2)
def splitter(path: str) -> WordSplitter:
    """The splitter of a vocabulary file; kept for the life of a Python worker."""
    return WordSplitter(path)


def _sum_up(docs: pa.RecordBatch, ends: np.ndarray, numbers: np.ndarray, times: np.ndarray, places: np.ndarray, tokens: np.ndarray) -> pa.Table:
    """Token counts of a block's documents from those of its words."""
    running = np.concatenate([[0], np.cumsum(tokens[places[0][numbers]] * times)])
    counts = np.diff(running[np.concatenate([[0], ends])]) + docs.column("special").to_numpy()
    return pa.table({"doc_id": docs.column("doc_id"), "n_bytes": docs.column("n_bytes"), "n_tokens": counts})


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text.

    Counts equal those of the tokenizers library without added special tokens; the strings of
    special tokens inside a text count as one token each.  Null and empty texts have none.
    Repeated rows are each counted, and a null doc_id stays null.
    """
    path = vocabulary or tokenizer_file(VOCABULARY)

    def frequencies() -> Callable[[str], tuple[tuple, Iterable[str], Iterable[int]]]:
        split = splitter(path).words

        def read(text: str) -> tuple[tuple, Iterable[str], Iterable[int]]:
            words, special = split(text)
            counts = Counter(words)
            return (len(text.encode()), special), counts, counts.values()

        return read

    def merge() -> Callable[[str], list[int]]:
        n_tokens = splitter(path).n_tokens
        return lambda word: [n_tokens(word)]

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, n_bytes long, n_tokens long"
    return per_distinct_word(texts, frequencies, ["n_bytes", "special"], merge, _sum_up, schema, BLOCK_PAIRS)


def report_token_counts(docs: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Token counts, and which documents have more than ``max_tokens``."""
    return count_tokens(docs).withColumn("over_limit", F.col("n_tokens") > max_tokens)
