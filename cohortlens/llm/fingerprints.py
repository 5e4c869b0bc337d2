"""SimHash near-duplicates: documents whose fingerprints differ in few bits.

A fingerprint has one bit set for every bit position that is set in over half
of the hashes of a document's shingles. Equal fingerprints are folded first, so
copies meet the search once. Near fingerprints are then found through an
embedding: a fingerprint is cut into segments, and its vector of bits set per
segment lies no farther from another's, by Manhattan distance, than the two
fingerprints differ in bits. The vector is split into halves, one of which
must be within half the allowed distance, so a join over unit grid cells meets
every near pair; the bits themselves then decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import components, with_least
from cohortlens.llm.corpus import remembered
from cohortlens.plans.storage import materialize

SEED = 42


def simhash(text: str, shingle_words: int) -> int:
    """The 64-bit fingerprint of a text, unsigned; 0 if it has no words.

    A-Z are lower-cased and words end at ASCII white space. Repeated shingles
    count each time; a text of fewer words is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    digest = xxhash.xxh64_intdigest
    last = (ends - 1)[min(shingle_words, len(words)) - 1 :].tolist()
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, last)], "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65536):
        block = hashes[part : part + 65536]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash fingerprint of each whole text as a bigint holding its 64 bits; null texts count as empty."""

    def run(texts: pa.Array) -> pa.Array:
        remembered("fingerprints")  # only to drop what other operators left in the worker
        prints = [simhash(t or "", shingle_words) for t in texts.to_pylist()]
        return pa.array(np.array(prints, np.uint64).astype(np.int64))

    return F.arrow_udf(run, "bigint")(text)


def as_hex(bits: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(bits), 16, "0"))


def near_pairs(prints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs ``a``, ``b`` of different fingerprints that differ in at most ``max_distance`` bits (7 at most).

    ``prints`` has one column of distinct 64-bit fingerprints. Each pair comes
    at least once, in one order or both. The 32 two-bit segments are dealt to
    ``max_distance // 2 + 1`` parts, so that the segment counts of one part are
    equal or differ by one in a single segment.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError("max_distance must be between 0 and 7")
    parts = max_distance // 2 + 1
    bits = F.col(prints.columns[0])
    # Bits set in each two-bit segment, in place: 00, 01 or 10.
    low, high = (F.shiftrightunsigned(bits, n).bitwiseAND(F.lit(0x5555555555555555)) for n in (0, 1))
    counts = low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    cells, around = [], []
    for part in range(parts):
        segments = range(part, 32, parts)
        cell = counts.bitwiseAND(_bits(sum(3 << 2 * s for s in segments)))
        one_more = []
        for s in segments:
            count = F.shiftrightunsigned(counts, 2 * s).bitwiseAND(F.lit(3))
            one_more.append(
                F.when(count == 0, cell.bitwiseXOR(_bits(1 << 2 * s))).when(count == 1, cell.bitwiseXOR(_bits(3 << 2 * s)))
            )
        cells.append(F.struct(F.lit(part).alias("part"), cell.alias("cell")))
        near = F.array_compact(F.array(cell, *one_more) if max_distance else F.array(cell))
        around.append(F.arrays_zip(F.array_repeat(F.lit(part), F.size(near)).alias("part"), near.alias("cell")))
    # One fingerprint becomes up to 34 rows, so the few megabytes of fingerprints are spread over all tasks first.
    prints = prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    index = prints.select(bits.alias("a"), F.inline(F.array(*cells)))
    probes = prints.select(bits.alias("b"), F.inline(F.concat(*around)))
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return index.join(probes, ["part", "cell"]).where((F.col("a") != F.col("b")) & (differing <= max_distance)).select("a", "b")


def _bits(value: int) -> Column:
    """An unsigned 64-bit value as a bigint."""
    return F.lit(value - (1 << 64) if value >> 63 else value).cast("bigint")


def _components(prints: DataFrame, max_distance: int) -> DataFrame:
    """For each fingerprint of ``prints`` (id, fingerprint) its ``component`` and the least id there, ``component_id``."""
    firsts = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    linked = components(near_pairs(firsts.select("fingerprint"), max_distance))
    named = firsts.join(linked, F.col("fingerprint") == F.col("node"), "left")
    named = named.select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    return with_least(named, "component", "first", "component_id").select("fingerprint", "component", "component_id")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each document's ``fingerprint`` (a bigint of 64 bits) and ``component_id``, the least id reachable by links.

    Two fingerprints are linked if at most ``max_distance`` bits differ. There is
    one row for each row of ``docs``, with the id column under its own name;
    repeated ids are separate documents, and null ids name a component only if
    all its ids are null. Null texts count as empty, and empty texts have
    fingerprint 0 and are linked like any other. Other columns are not read.
    """
    prints = materialize(docs.select(F.col(id_column).alias("id"), fingerprint(F.col(text_column), shingle_words).alias("fingerprint")))
    found = prints.join(_components(prints, max_distance), "fingerprint")
    return found.select(F.col("id").alias(id_column), "fingerprint", "component_id")


def keep_one(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each component only the one with the least id stays.

    All columns are kept. Where the least id is repeated or null, one of its rows
    stays. Texts are not shuffled but for rows with such ids.
    """
    prints = materialize(docs.select(F.col(id_column).alias("id"), fingerprint(F.col(text_column), shingle_words).alias("fingerprint")))
    named = materialize(_components(prints, max_distance))
    times = prints.groupBy("id").agg(F.count("*").alias("times"))
    kept = named.select(F.col("component_id").alias("id")).distinct().join(times, "id").where("times = 1")
    # Columns are named with their tables, as those of ``docs`` may have any names.
    once = docs.join(kept, docs[id_column] == kept["id"], "left_semi")
    repeated = times.where("times > 1 OR id IS NULL")
    if repeated.isEmpty():
        return once
    rest = docs.join(repeated, docs[id_column].eqNullSafe(repeated["id"]), "left_semi")
    whole = rest.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(id_column).alias("id"), fingerprint(F.col(text_column), shingle_words).alias("fingerprint"))
    whole = whole.join(named, "fingerprint").where(F.col("id").eqNullSafe(F.col("component_id"))).dropDuplicates(["component"])
    return once.unionByName(whole.select("row.*"))
