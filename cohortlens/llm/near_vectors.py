"""Near-duplicate vectors by cosine, found with one-bit codes of randomly rotated vectors.

Copies are folded first. Every distinct vector is then rotated at random: the
signs of its coordinates are its code, and the inner product of vector and
code, the correction factor, is stored beside it. Divided by that factor, the
product of a code with another rotated vector estimates the cosine without
bias, within a bound that shrinks with the number of coordinates. Only pairs
whose upper confidence bound reaches the threshold are computed exactly.

Pairs are met in buckets: vectors share one if their largest coordinates agree
under some further rotations, in any of several tables. The more vectors, the
more rotations have to agree, so that buckets stay small; the number of tables
follows from the share of pairs at the threshold that are to meet. Buckets of any size are
cut into blocks, and pairs of blocks are spread over tasks that give counts and
a few connecting links for each vector, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import components
from cohortlens.llm.vectors import finite, matrices, rotations
from cohortlens.plans.storage import materialize

SEED = 7
#: Vectors of a bucket that are compared in one block.
BLOCK = 512
#: Standard errors that the confidence bound allows; a linked pair is missed once in some 10,000 million.
ERRORS = 6.0
CODED = "first bigint, copies bigint, vector array<{kind}>, code binary, factor float, tables array<int>"
LINKED = "first bigint, links bigint, root bigint"
#: Vectors that an average bucket may hold before a further rotation has to agree.
FULL = 8 * BLOCK
#: Bucket keys are taken modulo this prime to fit 32 bits.
KEYS = (1 << 31) - 1


@cache
def agreement(size: int, cosine: float) -> float:
    """The chance that a random rotation gives two vectors of ``size`` components at ``cosine`` the same largest coordinate."""
    random = np.random.default_rng([SEED, size])
    first, other = random.normal(size=(2, 4096, size))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    other -= (first * other).sum(axis=1, keepdims=True) * first
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    second = cosine * first + np.sqrt(max(0, 1 - cosine**2)) * other
    at, rows = np.abs(first).argmax(axis=1), np.arange(len(first))
    same = (at == np.abs(second).argmax(axis=1)) & (first[rows, at] * second[rows, at] > 0)
    return max(same.mean(), 1 / len(first))


def shape(size: int, count: int, threshold: float, recall: float) -> tuple[int, int]:
    """How many rotations a key has and how many tables there are, for ``count`` vectors of ``size`` components."""
    turns = 2
    while count > FULL * (2 * size) ** turns:
        turns += 1
    met = agreement(size, threshold) ** turns
    return turns, max(1, math.ceil(math.log(1 - recall) / math.log1p(-met))) if met < 1 else 1


def coded(vectors: DataFrame, count: int, threshold: float, recall: float) -> DataFrame:
    """Add to the ``count`` rows (first, copies, vector) the unit vector's code and factor, and its bucket in every table."""
    schema = CODED.format(kind="float" if dict(vectors.dtypes)["vector"] == "array<float>" else "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in matrices(batch.column("vector")):
                size = matrix.shape[1]
                unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
                per_key, tables = shape(size, count, threshold, recall)
                turns = rotations(size, 1 + per_key * tables, SEED)
                turned = unit @ turns[0]
                factor = np.abs(turned).sum(axis=1) / np.sqrt(size)
                code = np.packbits(turned > 0, axis=1)
                largest = []
                for turn in turns[1:]:
                    other = unit @ turn
                    at = np.abs(other).argmax(axis=1)
                    largest.append(2 * at + (other[np.arange(len(at)), at] > 0))
                keys = np.zeros((len(rows), tables), np.int64)
                for turn in range(per_key):
                    keys = (keys * 2 * size + np.stack(largest[turn::per_key], axis=1)) % KEYS
                offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * tables)
                taken = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [
                        taken.column("first"),
                        taken.column("copies"),
                        taken.column("vector"),
                        pa.array([c.tobytes() for c in code], pa.binary()),
                        pa.array(factor.astype(np.float32)),
                        pa.ListArray.from_arrays(offsets, pa.array(keys.astype(np.int32).ravel())),
                    ],
                    names=[c.split()[0] for c in schema.split(", ")],
                )

    return vectors.select("first", "copies", "vector").mapInArrow(run, schema)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least row that each of ``n`` rows reaches through the links a-b."""
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, root[a])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(cells: pa.Table, threshold: float) -> pa.RecordBatch:
    """Links within each cell of ``cells``, whose rows lie together: their number and a connected row for each row."""
    n = cells.num_rows
    cell = np.cumsum(np.r_[0, np.any([np.diff(cells[c].to_numpy()) != 0 for c in ("bucket", "low", "high")], axis=0)])
    table, low, high, block = (cells[c].to_numpy() for c in ("table", "low", "high", "block"))
    ((_, unit),) = matrices(cells["vector"].combine_chunks())
    unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
    ((_, keys),) = matrices(cells["tables"].combine_chunks())
    size = unit.shape[1]
    turned = (unit @ rotations(size, 1, SEED)[0]).astype(np.float32)
    signs = np.unpackbits(np.frombuffer(b"".join(cells["code"].to_pylist()), np.uint8).reshape(n, -1), axis=1)[:, :size]
    factor = cells["factor"].to_numpy()
    code = (2 * signs.astype(np.float32) - 1) / np.sqrt(np.float32(size)) / factor[:, None]
    error = ERRORS * np.sqrt(np.maximum(0, 1 - factor**2)) / factor / np.sqrt(max(1, size - 1)) + 1e-5
    first, last = [], []
    bounds = np.flatnonzero(np.r_[True, np.diff(cell) != 0, True])
    counts = np.diff(bounds)
    for start, count in zip(bounds[:-1][counts > 24], counts[counts > 24]):  # large cells as products of matrices
        rows = slice(start, start + count)
        a, b = np.nonzero(code[rows] @ turned[rows].T + error[rows, None] >= threshold)
        first.append(a[a < b] + start)
        last.append(b[a < b] + start)
    small = np.flatnonzero(np.repeat(counts <= 24, counts))
    for step in range(1, 24):  # small ones together, row by row against the next ones
        small = small[small + step < n]
        small = small[cell[small] == cell[small + step]]
        if not len(small):
            break
        near = np.einsum("ij,ij->i", code[small], turned[small + step]) + error[small] >= threshold
        first.append(small[near])
        last.append(small[near] + step)
    a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (first, last))
    a, b = (x[(low[a] == high[a]) | (block[a] != block[b])] for x in (a, b))
    exact = np.concatenate(
        [np.einsum("ij,ij->i", unit[a[i : i + 65536]], unit[b[i : i + 65536]]) for i in range(0, len(a), 65536)] or [np.zeros(0)]
    )
    a, b = a[exact >= threshold], b[exact >= threshold]
    # A pair counts in the first table where it shares a bucket.
    counted = np.concatenate(
        [(keys[a[i : i + 65536]] == keys[b[i : i + 65536]]).argmax(axis=1) for i in range(0, len(a), 65536)] or [np.zeros(0, np.int64)]
    )
    a, b = a[counted == table[a]], b[counted == table[a]]
    ids, copies = cells["first"].to_numpy(), cells["copies"].to_numpy()
    links = np.bincount(a, copies[b], n) + np.bincount(b, copies[a], n)
    root = _roots(n, a, b)
    some = np.flatnonzero(links > 0)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[some]), pa.array(links[some].astype(np.int64)), pa.array(ids[root[some]])],
        names=[c.split()[0] for c in LINKED.split(", ")],
    )


def linked(codes: DataFrame, threshold: float) -> DataFrame:
    """Partial link counts of the coded vectors and links that connect their components."""
    keys = codes.select("*", F.posexplode("tables").alias("table", "key"))
    keys = keys.withColumn("bucket", F.xxhash64("table", "key", F.size("vector")))
    large = keys.groupBy("bucket").count().where(F.col("count") > BLOCK)
    keys = keys.join(large, "bucket", "left").withColumn("blocks", F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)))
    keys = keys.withColumn("block", F.pmod(F.xxhash64("first"), F.col("blocks")))
    others = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    cells = keys.select("*", others.alias("other")).select(
        *codes.columns, "table", "bucket", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    order = ["bucket", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: pa.Table | None = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            kept = rows if kept is None else pa.concat_tables([kept, rows])
            if kept.num_rows < 8 * BLOCK:
                continue
            change = np.any([np.diff(kept[c].to_numpy()) != 0 for c in order], axis=0)
            if change.any():
                done = int(np.flatnonzero(change)[-1]) + 1
                yield from _by_length(kept.slice(0, done), threshold)
                kept = kept.slice(done)
        if kept is not None and kept.num_rows:
            yield from _by_length(kept, threshold)

    return cells.repartition(*order).sortWithinPartitions(*order).mapInArrow(run, LINKED)


def _by_length(cells: pa.Table, threshold: float) -> Iterator[pa.RecordBatch]:
    """Compare the cells in steps of a few thousand rows that share a vector length."""
    sizes = np.diff(cells["vector"].combine_chunks().offsets.to_numpy())
    for size in np.unique(sizes):
        some = cells if (sizes == size).all() else cells.take(pa.array(np.flatnonzero(sizes == size)))
        yield _compare(some, threshold)


def near_vectors(
    table: DataFrame, threshold: float = 0.9, recall: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Each vector's number of links, the least id it reaches through links, and whether that is its own.

    Vectors are linked if their cosine, in double precision, is at least
    ``threshold``. Links found are exact; ``recall`` is the share found of pairs
    exactly at the threshold, in vectors of any length and tables of any size,
    and closer pairs are found more surely. There is one row for each row
    of ``table``. Vectors that are null, empty, zero or hold a null or
    non-finite component have no links, and vectors of different lengths are
    never linked. Rows that share an id count as one vector of a group of
    copies and as one node. Other columns are not read.
    """
    kind = "array<float>" if dict(table.dtypes)[vector_column] == "array<float>" else "array<double>"
    rows = table.select(F.col(id_column).alias("id"), F.col(vector_column).cast(kind).alias("vector"))
    usable = finite(F.col("vector")) & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull()
    rows = materialize(rows.select("id", F.when(usable, F.col("vector")).alias("vector")))
    classes = rows.where("vector IS NOT NULL").groupBy("vector").agg(
        F.min("id").alias("first"), F.count_distinct("id").alias("copies")
    )
    found = materialize(linked(coded(classes, rows.count(), threshold, recall), threshold))
    counts = found.groupBy("first").agg(F.sum("links").alias("links"))
    reached = components(found.select("first", "root"))
    classes = classes.join(counts, "first", "left").join(reached, F.col("first") == F.col("node"), "left")
    classes = classes.select(
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"),
    )
    result = rows.join(classes, "vector", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", F.col("id")).alias("component_id"),
    )
    return result.withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(False)))
