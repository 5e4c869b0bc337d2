"""Per-user reports about the segment: last interactions, power-user flags, trimmed means and the summary row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import exact_ratio, has_text, month_text
from cohortlens.operators.ordering import rows_at_extreme
from cohortlens.spec import SegmentSpec


def last_interactions(actions: DataFrame) -> DataFrame:
    """``user_id, interaction, ts``: each user's latest rows with a non-empty interaction, ties kept."""
    rows = actions.where(has_text("interaction"))
    return rows_at_extreme(rows, ["user_id"], "ts", largest=True).select("user_id", "interaction", "ts")


def last_active_months(last: DataFrame) -> DataFrame:
    """``month, n_users, share``: users by the ``yyyy-MM`` of their last interaction (NULL if unknown)."""
    users = last.select("user_id", month_text("ts").alias("month")).distinct()
    per_month = users.groupBy("month").agg(F.count(F.lit(1)).cast("long").alias("n_users"))
    total = users.agg(F.count_distinct("user_id").alias("_total"))
    return per_month.crossJoin(total).select(
        "month", "n_users", exact_ratio("n_users", "_total", 2).alias("share")
    )


def trimmed_mean(values: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """``by..., n, n_kept, mean_all, mean_kept``: means with and without Tukey outliers.

    Values within 1.5 interquartile ranges of the quartiles (linear
    interpolation, inclusive) are kept. NULLs are ignored. The quartiles come
    from Spark's exact ``percentile``, whose state is a map of distinct values to
    counts, which suits whole-minute values.
    """
    by = list(by)
    v = values.where(F.col(value).isNotNull()).select(*by, F.col(value).alias("_v"))
    quartiles = v.groupBy(*by).agg(F.percentile("_v", [0.25, 0.75]).alias("_q"))
    bounds = quartiles.select(
        *by,
        (F.col("_q")[0] - (F.col("_q")[1] - F.col("_q")[0]) * 1.5).alias("_lo"),
        (F.col("_q")[1] + (F.col("_q")[1] - F.col("_q")[0]) * 1.5).alias("_hi"),
    )
    joined = v.join(bounds, by, "inner") if by else v.crossJoin(bounds)
    keep = (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    sums = joined.groupBy(*by).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.count_if(keep).cast("long").alias("n_kept"),
        F.sum("_v").alias("_s"),
        F.sum(F.when(keep, F.col("_v"))).alias("_sk"),
    )
    out = sums.select(
        *by,
        "n",
        "n_kept",
        exact_ratio("_s", "n", 2).alias("mean_all"),
        exact_ratio("_sk", "n_kept", 2).alias("mean_kept"),
    )
    return out


def potential_power_users(
    segment: DataFrame,
    session_counts: DataFrame,
    top_screens: DataFrame,
    exits: DataFrame,
    spec: SegmentSpec,
) -> DataFrame:
    """``user_id, is_candidate``: 2+ in-version sessions, and the attempt screen is a top and the exit screen."""
    favourite = top_screens.where(F.col("screen_name") == spec.screen).select("user_id").distinct()
    favourite = favourite.withColumn("_fav", F.lit(True))
    exit_flag = exits.select("user_id", (F.col("screen_name") == spec.screen).alias("_exit"))
    return (
        segment.join(session_counts, "user_id", "left")
        .join(favourite, "user_id", "left")
        .join(exit_flag, "user_id", "left")
        .select(
            "user_id",
            (
                (F.coalesce(F.col("n_sessions"), F.lit(0)) >= spec.min_sessions)
                & F.coalesce(F.col("_fav"), F.lit(False))
                & F.coalesce(F.col("_exit"), F.lit(False))
            ).alias("is_candidate"),
        )
    )


def top_named(counts: DataFrame, alias: str) -> DataFrame:
    """One row: the screen with the most users, ties to the least name; NULL screens and zero counts never win."""
    named = counts.where(F.col("screen_name").isNotNull() & (F.col("n_users") > 0))
    return named.agg(
        F.min_by("screen_name", F.struct(-F.col("n_users"), F.col("screen_name"))).alias(alias)
    )


def segment_summary(
    split: DataFrame,
    session_counts: DataFrame,
    gap_trim: DataFrame,
    duration_trim: DataFrame,
    exit_counts: DataFrame,
    screen_counts: DataFrame,
    spec: SegmentSpec,
) -> DataFrame:
    """The one-row summary; every input is a one-row aggregate, so the cross joins stay one row."""
    repeat = session_counts.agg(
        F.count(F.lit(1)).alias("_users"),
        F.count_if(F.col("n_sessions") >= spec.min_sessions).alias("_repeat"),
    ).select(exact_ratio("_repeat", "_users", 2).alias("share_repeat"))
    return (
        split.select("n_cohort", "share_first")
        .crossJoin(repeat)
        .crossJoin(gap_trim.select(F.col("mean_kept").alias("trimmed_gap_minutes")))
        .crossJoin(duration_trim.select(F.col("mean_kept").alias("trimmed_session_minutes")))
        .crossJoin(top_named(exit_counts, "top_exit_screen"))
        .crossJoin(top_named(screen_counts, "top_screen"))
    )
