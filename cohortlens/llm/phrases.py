"""Collocations: phrases whose words occur together more than apart.

Phrases are counted in weighted acyclic automata. A path from the start spells
a phrase by its words, and what ends below an arc tells how often the phrase up
to it occurs. Every task grows such automata from the sorted phrases of its
texts and cuts them into ranges of prefixes; for each range the automata of all
tasks are united and their weights summed. Composing candidates with the
counted phrases, a join, then looks up the counts of their parts.

Words and pairs are counted first. No longer phrase is frequent unless all its
pairs are, so the second count skips the others; a bitmap of fixed size tells
them apart, and a pair that it lets pass by chance only costs time.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.corpus import remembered
from cohortlens.plans.storage import materialize

#: Marks that end a piece, each made a line feed; tabs become blanks.
MARKS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")
#: Slots of the bitmap of frequent pairs, as a power of two.
SLOT_BITS = 26
#: Paths and words that a task holds before it sends its automata on, and bytes of text that it reads at a time.
HELD_PATHS, HELD_WORDS, CHUNK_BYTES = 2_000_000, 500_000, 4 << 20
LABEL = 31

COUNTED = "lang string, phrase string, size int, f bigint, slot bigint"


class Numbers(dict):
    """Numbers words from 1 as they come; 0 is the mark between pieces."""

    def __init__(self):
        super().__init__({b".": 0})
        self.hashes = [0]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.hashes.append(zlib.crc32(word))
        return number


def _mixed(hashes: list[np.ndarray], bits: int) -> np.ndarray:
    """One number of ``bits`` bits for each row of word hashes."""
    mixed = np.zeros(len(hashes[0]), np.uint64)
    for h in hashes:
        mixed = (mixed + h.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return (mixed * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - bits)


class Automaton:
    """Sorted paths of up to four word numbers (0: none) with their weights.

    Two numbers are held in one integer: ``front`` has the first two of a path
    and ``back`` the others.
    """

    def __init__(self, front=(), back=(), weights=()):
        self.front, self.back, self.weights = (np.asarray(x, np.int64) for x in (front, back, weights))

    def __len__(self) -> int:
        return len(self.front)

    @classmethod
    def union(cls, parts: list[Automaton]) -> Automaton:
        """All paths of ``parts``, equal ones with the sum of their weights."""
        front, back, weights = (np.concatenate([getattr(p, x) for p in parts]) for x in ("front", "back", "weights"))
        if not len(front):
            return cls()
        order = np.lexsort((back, front)) if back.any() else np.argsort(front, kind="stable")
        front, back, weights = front[order], back[order], weights[order]
        new = np.flatnonzero(np.r_[True, (np.diff(front) != 0) | (np.diff(back) != 0)])
        return cls(front[new], back[new], np.add.reduceat(weights, new))

    def labels(self) -> list[np.ndarray]:
        """The word numbers on each step of all paths."""
        low = (1 << LABEL) - 1
        return [self.front >> LABEL, self.front & low, self.back >> LABEL, self.back & low]

    @classmethod
    def of_labels(cls, labels: list[np.ndarray], weights: np.ndarray) -> Automaton:
        a, b, c, d = (x.astype(np.int64) for x in labels)
        return cls(a << LABEL | b, c << LABEL | d, weights)

    def arcs(self, words: list[bytes], chosen: slice) -> tuple[bytes, list[bytes]]:
        """The words of some paths, and these as layers of arcs: each arc's word and the number of paths behind it."""
        labels = [x[chosen] for x in self.labels()]
        used, numbers = np.unique(np.stack(labels), return_inverse=True)
        numbers = numbers.reshape(4, -1)
        layers, new = [], np.zeros(numbers.shape[1], bool)
        for column in numbers:
            new = new | np.r_[True, np.diff(column) != 0]
            starts = np.flatnonzero(new)
            layers += [column[starts], np.diff(np.r_[starts, len(column)])]
        return b" ".join([words[i] if i else b"" for i in used]), [_packed(x) for x in (*layers, self.weights[chosen])]

    @classmethod
    def of_arcs(cls, words: bytes, layers: list[bytes], numbers: dict[bytes, int]) -> Automaton:
        """An automaton from its arcs, its words numbered by ``numbers``, which learns new ones."""
        own = np.array([numbers.setdefault(w, len(numbers)) for w in words.split(b" ")], np.int64)
        *arcs, weights = map(_unpacked, layers)
        return cls.of_labels([own[np.repeat(arcs[i], arcs[i + 1])] for i in range(0, 8, 2)], weights)

    def frequent(self, size: int, min_count: int) -> tuple[np.ndarray, np.ndarray]:
        """Phrases of ``size`` words that occur ``min_count`` times or more: their word numbers, and how often they occur."""
        labels = np.stack(self.labels()[:size])
        starts = np.flatnonzero(np.r_[True, (np.diff(labels, axis=1) != 0).any(0)])
        sums = np.add.reduceat(self.weights, starts)
        kept = (labels[-1, starts] > 0) & (sums >= min_count)
        return labels[:, starts[kept]], sums[kept]


def _packed(values: np.ndarray) -> bytes:
    """Integers in the narrowest type that holds them, named by the first byte."""
    narrow = values.astype(np.min_scalar_type(int(values.max(initial=0))))
    return narrow.dtype.char.encode() + narrow.tobytes()


def _unpacked(values: bytes) -> np.ndarray:
    return np.frombuffer(values, chr(values[0]), offset=1)


def _count(texts: DataFrame, sizes: tuple[int, int], min_count: int, pairs=None) -> DataFrame:
    """Phrases of ``sizes`` (least and most words) in ``texts`` (lang, text) that occur ``min_count`` times or more.

    A row with an empty phrase gives the number of paths of a range. With
    ``pairs``, a broadcast bitmap, phrases with other pairs are not counted.
    """
    ranges = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    least, most = sizes

    def paths(numbers: Numbers, lang: str, text: bytes) -> Automaton:
        """The phrases that start at each word of ``text``."""
        found = text.lower().translate(MARKS).replace(b"\n", b" . ").split()
        tokens = np.fromiter(map(numbers.__getitem__, found), np.int64, len(found))
        tokens = np.r_[tokens, np.zeros(4, np.int64)]
        a, b, c, d = (tokens[i : len(tokens) - 3 + i] for i in range(4))
        ones = np.ones(len(a), np.int64)
        if pairs is None:
            chosen = a > 0
            return Automaton.union([Automaton(a[chosen] << LABEL | b[chosen], 0 * a[chosen], ones[chosen])])
        known = np.frombuffer(pairs.value, np.uint8)
        hashes = np.array(numbers.hashes, np.uint64)[tokens]
        slots = _mixed([np.full(len(tokens) - 1, zlib.crc32(lang.encode())), hashes[:-1], hashes[1:]], SLOT_BITS).astype(np.int64)
        good = (known[slots >> 3] >> (slots & 7)) & (tokens[:-1] > 0) & (tokens[1:] > 0)
        good = np.r_[good.astype(bool), False]
        ab, bc, cd = (good[i : len(tokens) - 3 + i] for i in range(3))
        chosen = ab & bc
        back = c[chosen] << LABEL | np.where(cd, d, 0)[chosen]
        return Automaton.union([Automaton(a[chosen] << LABEL | b[chosen], back, ones[chosen])])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered("phrases")
        numbers, grown = Numbers(), defaultdict(list)
        waiting, size = defaultdict(list), 0

        def read() -> None:
            nonlocal size
            for lang, texts in waiting.items():
                grown[lang] = [Automaton.union([*grown[lang], paths(numbers, lang, b"\n".join(texts))])]
            waiting.clear()
            size = 0

        def sent() -> Iterator[pa.RecordBatch]:
            nonlocal numbers
            words, hashes = list(numbers), np.array(numbers.hashes, np.uint64)
            for lang, (automaton,) in grown.items():
                # All phrases that share the shortest counted prefix fall into one range.
                place = _mixed([hashes[x] for x in automaton.labels()[:least]], 40) % np.uint64(ranges)
                order = np.argsort(place, kind="stable")
                automaton = Automaton(automaton.front[order], automaton.back[order], automaton.weights[order])
                present, starts = np.unique(place[order], return_index=True)
                cut = [automaton.arcs(words, slice(*x)) for x in zip(starts, [*starts[1:], len(order)])]
                if cut:
                    names, layers = zip(*cut)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(cut)), pa.array(present.astype(np.int32)), pa.array(names, pa.binary()), pa.array(layers, pa.list_(pa.binary()))],
                        ["lang", "range", "words", "layers"],
                    )
            grown.clear()
            numbers = Numbers()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                waiting[lang].append(text.as_py())
                size += len(waiting[lang][-1])
                if size > CHUNK_BYTES:
                    read()
                    if len(numbers) > HELD_WORDS or sum(len(a) for (a,) in grown.values()) > HELD_PATHS:
                        yield from sent()
        read()
        yield from sent()

    def unite(key: tuple, parts: pa.Table) -> pa.Table:
        numbers: dict[bytes, int] = {b"": 0}
        cut = zip(parts.column("words").to_pylist(), parts.column("layers").to_pylist())
        whole = Automaton.union([Automaton.of_arcs(words, layers, numbers) for words, layers in cut])
        words, lang = list(numbers), key[0].as_py()
        hashes = np.array([zlib.crc32(w) for w in words], np.uint64)
        phrases, lengths, counts, slots = [""], [0], [int(whole.weights.sum())], [None]
        for size in range(least, most + 1):
            labels, sums = whole.frequent(size, min_count)
            phrases += [b" ".join([words[i] for i in path]).decode("utf-8", "replace") for path in labels.T.tolist()]
            lengths += [size] * len(sums)
            counts += sums.tolist()
            if size == 2:
                slots += _mixed([np.full(len(sums), zlib.crc32(lang.encode())), *hashes[labels]], SLOT_BITS).tolist()
            else:
                slots += [None] * len(sums)
        columns = [[lang] * len(phrases), phrases, lengths, counts, slots]
        types = [pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["lang", "phrase", "size", "f", "slot"])

    cut = texts.mapInArrow(build, "lang string, range int, words binary, layers array<binary>")
    return cut.groupBy("lang", "range").applyInArrow(unite, COUNTED)


def _bitmap(spark: SparkSession, counted: DataFrame):
    """The slots of frequent pairs as a broadcast bitmap of 2^SLOT_BITS bits, however many there are."""
    place = F.col("slot") + 1  # the bitmap functions count from 1
    parts = counted.where("slot IS NOT NULL").groupBy(F.bitmap_bucket_number(place).alias("part"))
    bits = np.zeros(1 << SLOT_BITS - 3, np.uint8)
    for part, found in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position(place))).toLocalIterator():
        bits[(part - 1) * 4096 : part * 4096] = np.frombuffer(found, np.uint8)
    return spark.sparkContext.broadcast(bits.tobytes())


def collocations(
    docs: DataFrame,
    min_count: int = 30,
    covered_percent: int = 80,
    top: int = 2000,
    lang_column: str = "lang",
    text_column: str = "text",
) -> DataFrame:
    """The ``top`` collocations of each language: lang, rank, phrase, a, l, r, n, score.

    Texts have A-Z in lower case, are split into pieces at ``.,;:!?`` and line
    ends, and these into words at blanks and tabs. A phrase of two to four words
    that occurs ``a`` times, ``min_count`` or more, in pieces of its language is cut
    in two where the score ``2000000 a / (l + r)``, rounded down, is lowest (at the
    first of equal cuts); ``l`` and ``r`` are how often its parts occur. Phrases are
    left out if a longer one that holds them occurs at least ``covered_percent``
    per cent as often. ``n`` is the number of words of the language. Ranks go by
    score and ``a``, both descending, and phrase. Null languages count as ``und``
    and null texts as empty; rows need no ids, and other columns are not read.
    """
    spark = docs.sparkSession
    lang = F.coalesce(F.col(lang_column).cast("string"), F.lit("und"))
    texts = docs.where(F.col(text_column).isNotNull()).select(lang.alias("lang"), F.col(text_column).cast("string").cast("binary").alias("text"))
    short = materialize(_count(texts, (1, 2), min_count))
    pairs = _bitmap(spark, short)
    long = materialize(_count(texts, (3, 4), min_count, pairs))
    counted = short.unionByName(long).where("size > 0").select("lang", "phrase", "size", "f")
    total = short.where("size = 0").groupBy("lang").agg(F.sum("f").alias("n"))
    candidates = counted.where("size > 1").withColumnRenamed("f", "a").withColumn("words", F.split("phrase", " "))

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    cuts = candidates.select("lang", "phrase", "a", "size", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    cuts = cuts.join(counted.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
    cuts = cuts.join(counted.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
    score = F.expr("2000000 * cast(a AS decimal(20, 0)) div (cast(l AS decimal(20, 0)) + r)").alias("score")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    spans = F.explode(F.expr("filter(flatten(transform(sequence(1, size - 1), i -> transform(sequence(2, size - 1), m -> struct(i, m)))), s -> s.i + s.m <= size + 1)"))
    inside = candidates.where("size > 2").select("lang", "a", "words", spans.alias("span"))
    inside = inside.select("lang", part(F.col("span.i"), F.col("span.m")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    exact = "decimal(20, 0)"
    covered = F.col("longer").cast(exact) * 100 >= F.col("a").cast(exact) * covered_percent
    kept = lowest.join(inside, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
