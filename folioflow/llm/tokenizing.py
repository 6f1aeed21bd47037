"""Token ids of texts from the files of public byte-level BPE vocabularies."""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

import tiktoken

# How the vocabularies split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in JSON vocabularies: printable bytes stand for
    themselves, the others for the letters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a ``.tiktoken`` rank file or a byte-level ``.json`` vocabulary.

    The ids of the JSON form must follow the order of its merges, as encoding by rank needs.
    """
    if not path.endswith(".json"):
        with open(path, "rb") as lines:
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    byte_of, special = _byte_letters(), {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    merges = [m if isinstance(m, str) else " ".join(m) for m in spec["model"]["merges"]]
    ids = [spec["model"]["vocab"][m.replace(" ", "")] for m in merges]
    if ids != sorted(ids):
        raise ValueError(f"{path}: its ids do not follow the order of its merges")
    return ranks


@lru_cache(maxsize=4)
def encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a vocabulary file; kept for the life of a Python worker."""
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
