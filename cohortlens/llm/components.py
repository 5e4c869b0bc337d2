"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.plans.storage import materialize

#: Parts that the rows of one key are dealt to.
PARTS = 256


def with_least(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """``rows`` with the least ``value`` of all rows that share their ``key``, as ``name``; keys are not null.

    A key's rows are parted by a hash of their values, and its least value is sent to those parts only, so that no task
    holds all rows of a frequent key.
    """
    parted = rows.withColumn("part", F.pmod(F.xxhash64(value), F.lit(PARTS)))
    parts = parted.groupBy(key, "part").agg(F.min(value).alias(name))
    least = parts.groupBy(key).agg(F.min(name).alias(name), F.collect_list("part").alias("parts"))
    return parted.join(least.select(key, name, F.explode("parts").alias("part")), [key, "part"]).drop("part")


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the least node around it."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    met = with_least(both, "u", "v", "least").where("v > u")
    return met.select(F.col("v").alias("u"), F.least("least", "u").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie every smaller neighbour of a node, and the node, to the least of them."""
    met = with_least(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")), "u", "v", "least")
    ends = F.explode(F.array(F.col("u"), F.col("v"))).alias("u")
    return met.select(ends, F.col("least").alias("v")).where("u != v").distinct()


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: its ``node`` and the least node reachable from it, ``component``.

    ``links`` has two integer columns, one row a link in either direction;
    repeated links and links of a node with itself are allowed, and rows with a
    null are left out. Nodes without a link to another node are not in the
    result. Star contractions alternate until nothing changes, in a number of
    rounds that grows with the logarithm of the longest path; each round is
    written to the session's checkpoint folder.
    """
    a, b = links.columns
    stars = links.select(F.col(a).cast("bigint").alias("u"), F.col(b).cast("bigint").alias("v"))
    stars = materialize(stars.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    state = None
    while True:
        row = stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))"), F.sum(F.col("v").cast("decimal(38,0)"))).first()
        if not row[0] or tuple(row) == state:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        state = tuple(row)
        stars = materialize(_small_star(_large_star(stars)))
