"""Secrets in texts: known forms, and strings too random to be words.

Known forms are assignments to password-like names, access keys and long hexadecimal runs.
Beside them, every long run of code-like characters is scanned with a sliding window.  The
window's Shannon entropy is kept up to date from character counts as it moves, and is held
against the threshold of the run's character class.  Runs on the allow list are left alone.
Known forms and placeholder words in a run are cut out of what is found there, and the rest
is also scanned by itself, so that a secret joined to them is found as if it stood alone.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
MIN_VALUE = 6

_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20

# Character classes from narrow to wide, with the entropy in bits above which a window of
# WINDOW characters counts as random.  Letters alone are words of some language.
CLASSES = (
    (re.compile(r"[A-Za-z]+"), math.inf),
    (re.compile(r"[0-9]+"), math.inf),
    (re.compile(r"[0-9a-fA-F]+"), 3.0),
    (re.compile(r"[A-Z0-9]+"), 3.6),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.9),
)

# What looks random but is no secret: UUIDs, and paths and joined words.
ALLOWED = (
    re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),
    re.compile(r"[A-Za-z/_=-]*"),
)
# A placeholder word excuses only the part between separators that holds it.
SEPARATORS = "+/_=-"
_PART = re.compile(r"[A-Za-z0-9]+[+/_=-]?")
_PLACEHOLDER = re.compile(r"example|sample|placeholder|changeme|your[_-]", re.IGNORECASE)


def random_windows(text: str, threshold: float, width: int = WINDOW) -> Iterator[tuple[int, int]]:
    """Stretches covered by windows whose entropy is above the threshold."""
    if len(text) < width or threshold == math.inf:
        return
    weight = [0.0, *(c * math.log2(c) for c in range(1, width + 1))]
    counts = Counter(text[:width])
    total = sum(weight[c] for c in counts.values())
    start = end = -1
    for at in range(len(text) - width + 1):
        if at:
            for char, step in ((text[at - 1], -1), (text[at + width - 1], 1)):
                total += weight[counts[char] + step] - weight[counts[char]]
                counts[char] += step
        if math.log2(width) - total / width > threshold:
            if at > end:
                if end > 0:
                    yield start, end
                start = at
            end = at + width
    if end > 0:
        yield start, end


def _joined(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ranges in order, with those that touch or overlap joined."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _is_allowed(run: str) -> bool:
    return any(p.fullmatch(run) for p in ALLOWED)


def _random_stretches(run: str) -> Iterator[tuple[int, int]]:
    return random_windows(run, next(t for p, t in CLASSES if p.fullmatch(run)))


def random_parts(run: str, known: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Random stretches of a run without its placeholders and the known ranges.

    What is left beside those counts if it is long enough for a value and not allowed itself.
    """
    if _is_allowed(run):
        return
    found = list(_random_stretches(run))
    taken = _joined([*known, *(m.span() for m in _PART.finditer(run) if _PLACEHOLDER.search(m[0]))])
    if not taken:
        yield from found
        return
    edges = [0, *(x for span in taken for x in span), len(run)]
    rests = []
    for a, b in zip(edges[::2], edges[1::2], strict=True):
        rest = run[a:b].strip(SEPARATORS)
        if len(rest) >= MIN_VALUE and not _is_allowed(rest):
            rests.append((a, b))
            at = run.index(rest, a)
            found += ((at + s, at + e) for s, e in _random_stretches(rest))
    found = _joined(found)
    for a, b in rests:
        yield from ((max(a, s), min(b, e)) for s, e in found if s < b and a < e)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """All spans as (kind, start, end), by start and then kind."""
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    known = _joined((a, b) for _, a, b in spans)
    for m in _CANDIDATE.finditer(text):
        first, last = m.span()
        inside = known[bisect_right(known, first, key=itemgetter(1)) : bisect_left(known, last, key=itemgetter(0))]
        parts = random_parts(m[0], [(max(a, first) - first, min(b, last) - first) for a, b in inside])
        spans += (("entropy", first + a, first + b) for a, b in parts)
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redacted(text: str, spans: list[tuple[str, int, int]], mark: str = "[SECRET]") -> str:
    """The text with every span replaced by a mark; overlapping spans share one."""
    out, at = [], 0
    for _, a, b in spans:
        if a >= at:
            out += [text[at:a], mark]
        at = max(at, b)
    return "".join([*out, text[at:]])


_SPANS = T.ArrayType(T.StructType().add("kind", T.StringType()).add("start", T.IntegerType()).add("end", T.IntegerType()))


@F.udf(_SPANS, useArrow=True)
def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """The spans of a text in code points, end exclusive; none for null."""
    return find_secrets(text or "")


@F.udf(T.StringType(), useArrow=True)
def without_secrets(text: str | None) -> str | None:
    """The text with its secrets replaced by a mark; null stays null."""
    return text if text is None else redacted(text, find_secrets(text))


def _of_kind(kind: str) -> Column:
    return F.filter("secrets", lambda s: s["kind"] == kind)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def report_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of each document by kind, with the places of all."""
    found = docs.select("doc_id", secret_spans("text").alias("secrets"))
    return found.select(
        "doc_id",
        *(F.size(_of_kind(k)).cast("long").alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(_listed(F.filter("secrets", lambda s: s["kind"] != "entropy")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )


def redact_documents(docs: DataFrame) -> DataFrame:
    """The documents with their secrets replaced by a mark, and ``n_chars`` to match."""
    found = docs.withColumn("text", without_secrets("text"))
    return found.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else found
