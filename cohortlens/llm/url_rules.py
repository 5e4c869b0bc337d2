"""URL rules by host and path, decided by cascades of Bloom filters instead of a join.

A rule names a host and the start of a path; it fits the host and all its
subdomains. Every URL has a bounded number of keys that a rule could equal:
each of its host's endings with each path start of a length that occurs among
the rules. A cascade tells exactly which of all keys in the corpus are listed:
its first filter holds the listed keys, the second the corpus keys that the
first lets through wrongly, the third the listed keys that the second lets
through, and so on until no filter errs. A key is listed if the first filter
without it stands at an even level. Only DataFrame functions are used.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.plans.storage import materialize

#: Filters travel inside the query plan, cut into pieces of so many bits.
PIECE_BITS = 1 << 26


def url_host(url: Column) -> Column:
    """The host: what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"^[\s\S]*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """The path: what follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^[\s\S]*?://[^/?#]*([^?#]*)", 1), F.lit(""))


@dataclass(frozen=True)
class Filter:
    """One Bloom filter: a bit array as pieces of 64-bit words, and how many bits a key sets."""

    pieces: Column
    bits: int
    hashes: int

    @staticmethod
    def positions(key: Column, bits: int, hashes: int, level: int) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(hashes)]

    @classmethod
    def of(cls, keys: DataFrame, count: int, rate: float, level: int) -> Filter:
        """A filter over the distinct ``count`` rows of ``keys`` (key) that errs for about ``rate`` of other keys."""
        hashes = max(1, round(-math.log2(rate)))
        bits = max(64, math.ceil(count * hashes / math.log(2) / 64) * 64)
        places = keys.select(F.explode(F.array(*cls.positions(F.col("key"), bits, hashes, level))).alias("p"))
        words = places.groupBy(F.floor(F.col("p") / 64).alias("w")).agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("p") % 64).cast("int"))).alias("b")
        )
        pieces = []
        for start in range(0, bits // 64, PIECE_BITS // 64):
            end = min(start + PIECE_BITS // 64, bits // 64)
            found = dict(map(tuple, words.where(F.col("w").between(start, end - 1)).select("w", "b").collect()))
            listed = ",".join(str(found.get(w, 0)) for w in range(start, end))
            pieces.append(F.from_json(F.lit(f"[{listed}]"), "array<bigint>"))
        return cls(F.array(*pieces), bits, hashes)

    def holds(self, key: Column, level: int) -> Column:
        """Whether all of the key's bits are set."""
        tests = []
        for p in self.positions(key, self.bits, self.hashes, level):
            piece = F.get(self.pieces, F.floor(p / PIECE_BITS).cast("int"))
            word = F.get(piece, F.floor(p % PIECE_BITS / 64).cast("int"))
            tests.append(F.call_function("shiftrightunsigned", word, (p % 64).cast("int")).bitwiseAND(F.lit(1)) == 1)
        out = tests[0]
        for t in tests[1:]:
            out = out & t
        return out


def cascade(listed: DataFrame, universe: DataFrame) -> list[Filter]:
    """Filters that tell the ``listed`` keys from all others in ``universe``; both have one column, ``key``.

    The first filter errs for about as many corpus keys as are listed, so the
    later ones, which halve their errors, stay as small as the list.
    """
    inside = materialize(listed.select("key").distinct())
    n = inside.count()
    if not n:
        return []
    distinct = universe.agg(F.approx_count_distinct("key")).first()[0]
    filters = [Filter.of(inside, n, min(0.5, n / max(distinct, 1)), 0)]
    outside = universe.where(filters[0].holds(F.col("key"), 0)).distinct().join(inside, "key", "left_anti")
    outside = materialize(outside)
    while count := outside.count():
        level = len(filters)
        filters.append(Filter.of(outside, count, 0.5, level))
        inside, outside = outside, materialize(inside.where(filters[-1].holds(F.col("key"), level)))
    return filters


def is_listed(filters: list[Filter], key: Column) -> Column:
    """Whether ``key``, one of the cascade's universe, is listed."""
    out = F.lit(len(filters) % 2 == 1)
    for level in reversed(range(len(filters))):
        out = F.when(~filters[level].holds(key, level), F.lit(level % 2 == 1)).otherwise(out)
    return out


def keys_of(host: Column, path: Column, labels: int, lengths: list[int]) -> Column:
    """The keys that a rule of up to ``labels`` host labels and one of the path ``lengths`` could equal, longest first."""
    parts = F.split(host, r"\.")
    endings = F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(max(labels, 1)))), lambda n: F.array_join(F.slice(parts, -n, n), ".")
    )
    starts = F.filter(
        F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths]), lambda p: p.isNotNull()
    )
    keys = F.flatten(F.transform(endings, lambda e: F.transform(starts, lambda p: F.concat(e, p))))
    ordered = F.array_sort(F.transform(keys, lambda k: F.struct((-F.length(k)).alias("n"), k.alias("key"))))
    return F.when(host != "", F.transform(ordered, lambda k: k["key"])).otherwise(F.array().cast("array<string>"))


def judge(pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow") -> tuple[Column, Column, Column, Column]:
    """Columns ``host``, ``path``, ``rule`` and ``verdict`` for the URLs of ``pages``.

    ``rules`` has columns host, path and verdict (``allow`` or ``block``), no
    rule twice. The longest fitting rule decides, written as host and path; its
    verdict holds, or ``default`` where none fits. URLs that are null or have no
    ``://`` have an empty host and path, which no rule fits. The columns are to
    be selected from ``pages``, whose own columns may have any names.
    """
    rules = rules.select(F.concat("host", "path").alias("key"), F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("n"), "verdict")
    labels, lengths = rules.agg(F.max("labels"), F.collect_set("n")).first()
    host, path = url_host(F.col(url_column)), url_path(F.col(url_column))
    keys = keys_of(host, path, labels or 1, sorted(lengths, reverse=True))
    universe = pages.select(F.explode(keys).alias("key"))
    verdicts = {}
    for verdict in ("allow", "block"):
        verdicts[verdict] = cascade(rules.where(F.col("verdict") == verdict), universe)
    fitting = F.filter(keys, lambda k: is_listed(verdicts["allow"], k) | is_listed(verdicts["block"], k))
    rule = F.get(fitting, F.lit(0))
    blocked = F.coalesce(is_listed(verdicts["block"], rule), F.lit(False))
    verdict = F.when(rule.isNull(), F.lit(default)).when(blocked, F.lit("block")).otherwise(F.lit("allow"))
    return host.alias("host"), path.alias("path"), rule.alias("rule"), verdict.alias("verdict")
