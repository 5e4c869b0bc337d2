"""Exact top-k search by integer inner product over an index of pivot distances.

The index keys every vector by its nearest pivot and the distance to it, and
keeps it sorted by both. A task reads its stretch of the index as annuli
around pivots. By the triangle inequality, a query at distance d from a pivot
is at least d - r away from vectors at most r from it, and r - d from those at
least r away; with the largest norm in an annulus this bounds every inner
product there. Annuli near the query come first, and those whose bound stays
below the query's k-th best score so far are skipped, so nothing is lost.

The index is cut into stretches and the queries into blocks, both of a bounded
size. One job meets every block with every stretch. A query starts with the k-th
best score among a few known rows as its bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.vectors import finite, matrices
from cohortlens.plans.storage import materialize

INDEXED = "id bigint, vector array<bigint>, pivot int, distance double"
FOUND = "query bigint, query_id bigint, id bigint, score bigint"
#: Queries of a block, components of all vectors in a stretch of the index, and rows of an annulus.
QUERY_BLOCK = 8192
STRETCH = 1 << 20
ANNULUS = 256
#: Rows of the table that every query is scored against first.
KNOWN = 1024


class Known:
    """A few rows of the table, by vector length: all give queries a first bound, and the first ``pivots`` are the pivots."""

    def __init__(self, vectors: DataFrame, pivots: int):
        picked = vectors.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(max(KNOWN, pivots)).toArrow()
        ids = picked["id"].to_numpy()
        groups = matrices(picked["vector"].combine_chunks()) if len(picked) else []
        self.rows = {m.shape[1]: (ids[rows], m) for rows, m in groups}
        self.pivots = pivots

    def centres(self, size: int) -> np.ndarray:
        """The pivots for vectors of ``size`` components: the origin if no such row is known."""
        return self.rows[size][1][: self.pivots] if size in self.rows else np.zeros((1, size))

    def bound(self, queries: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
        """A score that at least ``k`` rows other than the query's own reach, for each query."""
        known, matrix = self.rows.get(queries.shape[1], (np.zeros(0, np.int64), np.zeros((0, queries.shape[1]))))
        if len(known) < k:
            return np.full(len(queries), -np.inf)
        scores = queries @ matrix.T
        scores[ids[:, None] == known] = -np.inf
        return -np.partition(-scores, k - 1, axis=1)[:, k - 1]

    def stretch_rows(self) -> int:
        """Rows in a stretch of the index, so that their matrix stays small."""
        return max(ANNULUS, STRETCH // max(self.rows, default=1))


def index(vectors: DataFrame, known: Known) -> DataFrame:
    """Key the (id, vector) rows by nearest pivot and distance, and cut them in that order into numbered stretches of equal size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in matrices(batch.column("vector")):
                near = known.centres(matrix.shape[1])
                pivot = ((near**2).sum(axis=1) - 2 * matrix @ near.T).argmin(axis=1)
                distance = np.linalg.norm(matrix - near[pivot], axis=1)
                taken = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [taken.column("id"), taken.column("vector"), pa.array(pivot.astype(np.int32)), pa.array(distance)],
                    names=[c.split()[0] for c in INDEXED.split(", ")],
                )

    order = ["pivot", "distance", "id"]
    stretches = -(-vectors.count() // known.stretch_rows()) or 1
    keyed = vectors.select("id", "vector").mapInArrow(run, INDEXED).repartitionByRange(stretches, *order)
    return materialize(keyed.withColumn("stretch", F.spark_partition_id()))


def in_blocks(queries: DataFrame) -> tuple[DataFrame, int]:
    """The (id, vector) rows with a number each, ``row``, dealt to blocks; and the number of blocks."""
    numbered = materialize(queries.withColumn("row", F.monotonically_increasing_id()))
    blocks = -(-numbered.count() // QUERY_BLOCK) or 1
    return numbered.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")), blocks


class Best:
    """The k best (score, id) of each query so far; equal scores prefer the smaller id, and none below ``least`` matters."""

    def __init__(self, queries: np.ndarray, ids: np.ndarray, least: np.ndarray, k: int):
        self.queries, self.ids, self.least, self.k = queries, ids, least, k
        self.norms = np.linalg.norm(queries, axis=1)
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def bounds(self, vectors: np.ndarray, near: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each query the distance from an annulus around pivots ``near``, and the most a score there can be."""
        low, high = radii.min(), radii.max()
        away = np.linalg.norm(self.queries - near, axis=1)
        gap = np.maximum(0, np.maximum(away - high, low - away))
        most = (self.norms**2 + (vectors**2).sum(axis=1).max() - gap**2) / 2
        return gap, np.minimum(most, self.queries @ near + self.norms * high) + 1e-3

    def visit(self, vectors: np.ndarray, ids: np.ndarray, near: np.ndarray, pivot: np.ndarray, distance: np.ndarray) -> None:
        """Search a sorted stretch of the index, annulus by annulus, nearest first."""
        parts = np.split(np.arange(len(ids)), np.flatnonzero(np.diff(pivot)) + 1)
        annuli = [part[i : i + ANNULUS] for part in parts for i in range(0, len(part), ANNULUS)]
        bounds = [self.bounds(vectors[a], near[a[0]], distance[a]) for a in annuli]
        for i in np.argsort([gap.mean() for gap, _ in bounds]):
            some = np.flatnonzero(bounds[i][1] >= np.maximum(self.scores[:, -1], self.least))
            if len(some):
                self.take(ids[annuli[i]], vectors[annuli[i]], some)

    def take(self, ids: np.ndarray, vectors: np.ndarray, some: np.ndarray) -> None:
        """Score the queries ``some`` against ``vectors``."""
        scores = self.queries[some] @ vectors.T
        scores[self.ids[some, None] == ids] = -np.inf
        scores = np.hstack([self.scores[some], scores])
        ids = np.hstack([self.found[some], np.broadcast_to(ids, (len(some), len(ids)))])
        kth = -np.partition(-scores, self.k - 1, axis=1)[:, self.k - 1]
        for row, query in enumerate(some):
            at = np.flatnonzero(scores[row] >= kth[row])
            at = at[np.lexsort((ids[row, at], -scores[row, at]))][: self.k]
            self.scores[query], self.found[query] = scores[row, at], ids[row, at]


def search(queries: DataFrame, indexed: DataFrame, known: Known, k: int) -> DataFrame:
    """Each query's k best rows in every stretch of the index; ``query`` is its number."""

    def run(asked: pa.Table, rows: pa.Table) -> pa.Table:
        found = [pa.table({c.split()[0]: pa.array([], pa.int64()) for c in FOUND.split(", ")})]
        if not asked.num_rows or not rows.num_rows:
            return found[0]
        rows = rows.sort_by([("pivot", "ascending"), ("distance", "ascending")])
        pivot, distance, ids = (rows[c].to_numpy() for c in ("pivot", "distance", "id"))
        stretches = {m.shape[1]: (at, m) for at, m in matrices(rows["vector"].combine_chunks())}
        query, query_id = asked["row"].to_numpy(), asked["id"].to_numpy()
        for some, matrix in matrices(asked["vector"].combine_chunks()):
            size = matrix.shape[1]
            if size not in stretches:
                continue
            at, vectors = stretches[size]
            best = Best(matrix, query_id[some], known.bound(matrix, query_id[some], k), k)
            best.visit(vectors, ids[at], known.centres(size)[pivot[at]], pivot[at], distance[at])
            n, place = np.nonzero(np.isfinite(best.scores) & (best.scores >= best.least[:, None]))
            columns = query[some[n]], query_id[some[n]], best.found[n, place], best.scores[n, place].astype(np.int64)
            found.append(pa.table(dict(zip(found[0].column_names, map(pa.array, columns)))))
        return pa.concat_tables(found)

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    asked, blocks = in_blocks(queries)
    stretches = (indexed.agg(F.max("stretch")).first()[0] or 0) + 1
    asked = asked.withColumn("against", each(stretches)).groupBy("block", "against")
    return asked.cogroup(indexed.withColumn("block", each(blocks)).groupBy("block", "stretch")).applyInArrow(run, FOUND)


def top_scores(
    table: DataFrame, queries: DataFrame, k: int = 10, pivots: int = 64, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """For each query the ``k`` rows of ``table`` with the highest inner product, as (query_id, rank, vec_id, score).

    Vectors hold integers; scores are exact up to 2^53. Equal scores rank by the
    smaller id, and a query never meets rows with its own id. Fewer rows come
    back where the table has fewer. Rows with a null id, or a vector that is
    null or empty or has a null component, take no part, and vectors meet only
    those of their own length. A repeated query with the same vector is asked
    once, with another vector on its own; repeated rows of the table rank one
    by one. A task holds one block of queries and one stretch of the index at a time.
    """

    def plain(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<bigint>").alias("vector"))
        return rows.where(F.col("id").isNotNull() & finite(F.col("vector")))

    rows = plain(table)
    known = Known(rows, pivots)
    found = search(plain(queries).distinct(), index(rows, known), known, k)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
