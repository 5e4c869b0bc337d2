"""Finding secrets in text: credential patterns, and windows of unusually high entropy.

Three patterns give the spans of kinds ``assign`` (``password = ...``),
``access`` (access key ids) and ``hex`` (long hexadecimal strings). Besides
them, every long unbroken run of one character class is scanned with a
sliding window whose Shannon entropy is kept up to date from symbol counts,
and windows above the class's threshold become spans of kind ``entropy``.
Runs that the allow-list matches as a whole (plain numbers, UUIDs, paths and
words) are left alone.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")
SHORTEST_VALUE = 6

KINDS = ("assign", "access", "hex", "entropy")
SPAN = "struct<start:bigint,end:bigint,kind:string>"


@dataclass(frozen=True)
class EntropyClass:
    """A character class, the window slid over its runs and the entropy (bits a character) that marks a secret."""

    run: str
    window: int
    bits: float


ENTROPY_CLASSES = (
    EntropyClass(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{20,}", 20, 3.0),
    EntropyClass(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}", 20, 3.8),
)
ALLOW_LIST = (
    r"[0-9]+",
    r"[A-Za-z/_=+-]+",
    r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r"(?:[A-Z]?[a-z]*+[0-9]{0,4}+[/_=+-])*+[A-Z]?[a-z]*+[0-9]{0,4}+",
)


def high_entropy(run: str, window: int, bits: float) -> list[tuple[int, int]]:
    """The merged stretches of ``run`` covered by windows of at least ``bits`` of entropy a character.

    With counts c over a window of w characters the entropy is log2(w) - sum(c log2 c) / w,
    so sliding by one character changes two terms of the sum.
    """
    term = [0.0] + [c * math.log2(c) for c in range(1, window + 1)]
    most = (math.log2(window) - bits) * window + 1e-9
    counts: dict[str, int] = {}
    total, found = 0.0, []
    for i, char in enumerate(run):
        c = counts.get(char, 0)
        total += term[c + 1] - term[c] if c < window else 0.0
        counts[char] = c + 1
        if i >= window:
            gone = run[i - window]
            c = counts[gone]
            total += term[c - 1] - term[min(c, window)]
            counts[gone] = c - 1
        if i >= window - 1 and total <= most:
            start = i - window + 1
            if found and start <= found[-1][1]:
                found[-1][1] = i + 1
            else:
                found.append([start, i + 1])
    return [(a, b) for a, b in found]


def without(stretch: tuple[int, int], spans: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """The parts of ``stretch`` that none of ``spans`` covers."""
    parts = [stretch]
    for start, end, _ in spans:
        if start < stretch[1] and stretch[0] < end:
            parts = [(x, y) for a, b in parts for x, y in ((a, min(b, start)), (max(a, end), b)) if x < y]
    return parts


def scanner(entropy_classes=ENTROPY_CLASSES, allow_list=ALLOW_LIST):
    """A function from a text to its spans (start, end, kind), by start and then kind; offsets count code points."""
    classes = [(re.compile(c.run), c.window, c.bits) for c in entropy_classes]
    allowed = re.compile("|".join(f"(?:{p})" for p in allow_list)) if allow_list else None

    def scan(text: str) -> list[tuple[int, int, str]]:
        spans = []
        lower = text.lower()
        if any(word in lower for word in ASSIGN_WORDS):
            spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= SHORTEST_VALUE]
        if "AKIA" in text:
            spans += [(*m.span(), "access") for m in ACCESS.finditer(text)]
        spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
        for run, window, bits in classes:
            for m in run.finditer(text):
                if allowed and allowed.fullmatch(m[0]):
                    continue
                for a, b in high_entropy(m[0], window, bits):
                    a, b = a + m.start(), b + m.start()
                    for x, y in without((a, b), spans):
                        if (x, y) == (a, b) or not (allowed and allowed.fullmatch(text, x, y)):
                            spans.append((x, y, "entropy"))
        return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))

    return scan


def secret_spans(text: Column, entropy_classes=ENTROPY_CLASSES, allow_list=ALLOW_LIST) -> Column:
    """An array of the secrets in ``text`` as (start, end, kind), end exclusive, in code points.

    The whole text is searched. Null and empty texts give an empty array. Of a
    high-entropy stretch that overlaps spans found before it, the parts beside
    them are entropy spans, unless the allow-list matches them.
    """

    def spans(texts: pa.Array) -> pa.Array:
        scan = scanner(entropy_classes, allow_list)
        rows = [[{"start": a, "end": b, "kind": k} for a, b, k in scan(t)] if t else [] for t in texts.to_pylist()]
        return pa.array(rows, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])))

    return F.arrow_udf(spans, f"array<{SPAN}>")(text)


def redact(text: Column, marker: str = "[secret]", entropy_classes=ENTROPY_CLASSES, allow_list=ALLOW_LIST) -> Column:
    """``text`` with every secret replaced by ``marker``; overlapping and touching spans give one. Null stays null."""

    def cover(texts: pa.Array) -> pa.Array:
        scan = scanner(entropy_classes, allow_list)
        return pa.array([t and covered(t, scan(t), marker) for t in texts.to_pylist()], pa.string())

    return F.arrow_udf(cover, "string")(text)


def covered(text: str, spans: list[tuple[int, int, str]], marker: str) -> str:
    """``text`` with ``marker`` in place of the ``spans``, which are sorted by start."""
    out, at = [], -1
    for start, end, _ in spans:
        if start > at:
            out += [text[max(at, 0) : start], marker]
        at = max(at, end)
    return "".join([*out, text[max(at, 0) :]])
