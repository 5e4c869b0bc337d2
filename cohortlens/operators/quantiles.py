"""Approximate quantiles of session gaps and lengths, for logs too large for exact percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import whole_minutes
from cohortlens.operators.sessions import gaps_between_ends, session_bounds

ACCURACY = 10_000


def session_gap_quantiles(kept: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """``n, p25, p50, p75, p90`` of gaps between consecutive session ends of every user.

    Sessions of any version, without a known end, are skipped. With
    ``accuracy`` a, each quantile's rank is within n / a of the exact rank.
    """
    ends = session_bounds(kept).where(F.col("last_ts").isNotNull()).select("user_id", "last_ts")
    gaps = gaps_between_ends(ends).where(F.col("gap_minutes").isNotNull())
    q = gaps.agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("gap_minutes", [0.25, 0.5, 0.75, 0.9], accuracy).alias("_q"),
    )
    return q.select("n", *[F.col("_q")[i].cast("long").alias(f"p{p}") for i, p in enumerate([25, 50, 75, 90])])


def session_minutes_quantiles(kept: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """``app_version, n_sessions, p50, p90`` of session minutes; a session counts for every version on its rows."""
    sessions = kept.groupBy("user_id", "session_id").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.collect_set(F.struct("app_version")).alias("_versions"),
    )
    rows = sessions.select(
        whole_minutes("first_ts", "last_ts").alias("minutes"),
        F.explode("_versions").alias("_v"),
    ).where(F.col("minutes").isNotNull())
    q = rows.groupBy(F.col("_v.app_version").alias("app_version")).agg(
        F.count(F.lit(1)).cast("long").alias("n_sessions"),
        F.percentile_approx("minutes", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("app_version", "n_sessions", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
