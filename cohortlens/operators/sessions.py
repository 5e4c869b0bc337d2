"""Session tables and the session questions asked about a segment.

A session is a user's rows sharing a ``session_id``; a NULL id is one session,
as ``groupBy`` treats it. Every operator here starts with an aggregate by
(user, session), which combines map-side, so a user with a huge share of rows
is reduced to one row per session before any shuffle. ``segment`` arguments
are one-column ``user_id`` DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import exact_ratio, rounded_ratio_units, whole_hours, whole_minutes
from cohortlens.operators.ordering import rows_at_extreme, time_bucket, with_next
from cohortlens.spec import SegmentSpec

GAP_BUCKET_SECONDS = 3600
USER_PARTS = 32


def session_bounds(kept: DataFrame) -> DataFrame:
    """``user_id, session_id, first_ts, last_ts, minutes`` for every session of the given rows."""
    return (
        kept.groupBy("user_id", "session_id")
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .withColumn("minutes", whole_minutes("first_ts", "last_ts"))
    )


def session_outlines(kept: DataFrame, spec: SegmentSpec) -> DataFrame:
    """``user_id, session_id, minutes, attempted, pressed``: all that the questions on attempt sessions need to know.

    ``attempted`` tells of a row that is an attempt, ``pressed`` of one that is an in-version press on any screen.
    """
    flags = {"attempted": spec.is_attempt(), "pressed": spec.in_version() & spec.is_press()}
    found = [F.bool_or(F.coalesce(flag, F.lit(False))).alias(name) for name, flag in flags.items()]
    sessions = kept.groupBy("user_id", "session_id").agg(F.min("ts").alias("low"), F.max("ts").alias("high"), *found)
    return sessions.select("user_id", "session_id", whole_minutes("low", "high").alias("minutes"), *flags)


def segment_rows(kept: DataFrame, segment: DataFrame) -> DataFrame:
    """Rows of segment users.

    Each user's sessions (and single rows without a session id) are dealt to
    ``USER_PARTS`` parts, so that no task holds all rows of a very active user.
    """
    dealt_by = F.when(F.col("session_id").isNull(), F.xxhash64(*kept.columns)).otherwise(F.xxhash64("session_id"))
    part = F.pmod(dealt_by, F.lit(USER_PARTS))
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(USER_PARTS - 1).cast("long")))
    users = segment.select("user_id", parts.alias("_part"))
    return kept.withColumn("_part", part).join(users, ["user_id", "_part"], "left_semi").select(*kept.columns)


def first_sessions(kept: DataFrame, segment: DataFrame) -> DataFrame:
    """Each segment user's earliest-starting sessions (ties kept, a NULL start counting as earliest)."""
    starts = segment_rows(kept, segment).groupBy("user_id", "session_id").agg(F.min("ts").alias("first_ts"))
    return rows_at_extreme(starts, ["user_id"], "first_ts", largest=False, nulls_win=True)


def first_session_attempt_count(raw_typed: DataFrame, firsts: DataFrame, spec: SegmentSpec) -> DataFrame:
    """Distinct users, over all rows, who pressed under a session id that is some user's first session."""
    ids = firsts.where(F.col("session_id").isNotNull()).select("session_id").distinct()
    presses = raw_typed.where(spec.is_press() & F.col("session_id").isNotNull()).select("user_id", "session_id")
    return presses.join(ids, "session_id", "left_semi").agg(
        F.count_distinct("user_id").cast("long").alias("n_users")
    )


def first_session_split(kept: DataFrame, segment: DataFrame, firsts: DataFrame, spec: SegmentSpec) -> DataFrame:
    """``n_cohort, n_first, share_first, share_later``: pressed in one of their own first sessions, or not."""
    own = firsts.where(F.col("session_id").isNotNull()).select("user_id", "session_id")
    pressed_first = (
        segment_rows(kept, segment)
        .where(spec.is_press() & F.col("session_id").isNotNull())
        .select("user_id", "session_id")
        .join(own, ["user_id", "session_id"], "left_semi")
        .select("user_id")
        .distinct()
        .withColumn("_first", F.lit(True))
    )
    per_user = segment.join(pressed_first, "user_id", "left")
    counts = per_user.agg(
        F.count(F.lit(1)).cast("long").alias("n_cohort"),
        F.count("_first").cast("long").alias("n_first"),
    )
    return counts.select(
        "n_cohort",
        "n_first",
        exact_ratio("n_first", "n_cohort", 2).alias("share_first"),
        exact_ratio(F.col("n_cohort") - F.col("n_first"), "n_cohort", 2).alias("share_later"),
    )


def in_version_session_counts(kept: DataFrame, segment: DataFrame, spec: SegmentSpec) -> DataFrame:
    """``user_id, n_sessions``: distinct non-null in-version session ids of each segment user (0 if none)."""
    counts = (
        segment_rows(kept, segment)
        .where(spec.in_version())
        .groupBy("user_id")
        .agg(F.count_distinct("session_id").alias("n_sessions"))
    )
    return segment.join(counts, "user_id", "left").select(
        "user_id", F.coalesce("n_sessions", F.lit(0)).cast("long").alias("n_sessions")
    )


def session_count_shares(kept: DataFrame, segment: DataFrame, spec: SegmentSpec) -> DataFrame:
    """Shares of segment users with fewer than, exactly and more than two in-version sessions."""
    n = F.col("n_sessions")
    counts = in_version_session_counts(kept, segment, spec).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(n < 2).alias("once"),
        F.count_if(n == 2).alias("twice"),
        F.count_if(n > 2).alias("more"),
    )
    return counts.select(
        exact_ratio("once", "users", 2).alias("share_once"),
        exact_ratio("twice", "users", 2).alias("share_twice"),
        exact_ratio("more", "users", 2).alias("share_more"),
    )


def session_gaps(kept: DataFrame, segment: DataFrame, spec: SegmentSpec) -> DataFrame:
    """End-to-end gaps between a segment user's consecutive in-version sessions.

    Sessions are ordered by their end (``last_ts``, NULLs first). A user's final
    session is dropped unless it is their only one, which stays with a NULL gap.
    Returns ``user_id, last_ts, next_ts, gap_minutes, gap_hours``.
    """
    ends = (
        segment_rows(kept, segment)
        .where(spec.in_version())
        .groupBy("user_id", "session_id")
        .agg(F.max("ts").alias("last_ts"))
        .select("user_id", "last_ts")
    )
    return gaps_between_ends(ends)


def gaps_between_ends(ends: DataFrame) -> DataFrame:
    """For ``user_id, last_ts`` session ends: each end, the next one, and the gap between them."""
    paired = with_next(
        ends,
        ["user_id"],
        [("last_ts", True)],
        ["last_ts"],
        time_bucket("last_ts", GAP_BUCKET_SECONDS),
    )
    kept_rows = paired.where(~F.col("_is_last") | (F.col("_group_rows") == 1))
    return kept_rows.select(
        "user_id",
        "last_ts",
        F.col("next_last_ts").alias("next_ts"),
        whole_minutes("last_ts", "next_last_ts").alias("gap_minutes"),
        whole_hours("last_ts", "next_last_ts").alias("gap_hours"),
    )


def mean_gap_days(gaps: DataFrame) -> DataFrame:
    """``avg_gap_days``: mean of ``gap_minutes`` over all gaps, divided by 1440, two places."""
    return gaps.agg(F.sum("gap_minutes").alias("s"), F.count("gap_minutes").alias("n")).select(
        exact_ratio("s", F.col("n") * 1440, 2).alias("avg_gap_days")
    )


def attempt_sessions(kept: DataFrame, segment: DataFrame, spec: SegmentSpec) -> DataFrame:
    """Distinct non-null session ids where a segment user pressed in version, on any screen."""
    return (
        segment_rows(kept, segment)
        .where(spec.in_version() & spec.is_press() & F.col("session_id").isNotNull())
        .select("session_id")
        .distinct()
    )


def attempt_session_durations(kept: DataFrame, attempt_ids: DataFrame) -> DataFrame:
    """``user_id, session_id, minutes`` for every (user, session) of the kept rows whose id is an attempt id.

    Any user who shares the id counts, and rows of every version count.
    """
    rows = kept.join(attempt_ids, "session_id", "left_semi")
    return session_bounds(rows).select("user_id", "session_id", "minutes")


def user_total_minutes(kept: DataFrame, segment: DataFrame) -> DataFrame:
    """``user_id, total_minutes``: each segment user's summed, per-session truncated minutes."""
    sessions = session_bounds(segment_rows(kept, segment))
    return sessions.groupBy("user_id").agg(F.sum("minutes").cast("long").alias("total_minutes"))


def attempt_time_share(durations: DataFrame, totals: DataFrame) -> DataFrame:
    """``avg_ratio``: mean over duration rows of minutes / the user's total, each rounded to 4 places.

    Users outside ``totals``, NULL minutes and zero totals give no ratio.
    """
    ratios = durations.join(totals, "user_id", "left").select(
        rounded_ratio_units("minutes", "total_minutes", 4).alias("q")
    )
    return ratios.agg(F.sum("q").alias("s"), F.count("q").alias("n")).select(
        exact_ratio("s", F.col("n") * 10_000, 2).alias("avg_ratio")
    )


def mean_minutes(durations: DataFrame) -> DataFrame:
    """``avg_minutes``: mean of non-null ``minutes``, rounded half up to a whole number."""
    return durations.agg(F.sum("minutes").alias("s"), F.count("minutes").alias("n")).select(
        exact_ratio("s", "n", 0).alias("avg_minutes")
    )


def session_facts(actions: DataFrame, spec: SegmentSpec) -> DataFrame:
    """One row per (user, session): span, actions, distinct versions, and whether the user pressed.

    ``actions`` holds one row per action.
    """
    versions = actions.groupBy("user_id", "session_id", "app_version").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n"),
        F.bool_or(spec.is_press()).alias("pressed"),
    )
    return (
        versions.groupBy("user_id", "session_id")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n").cast("long").alias("n_actions"),
            F.count("app_version").cast("long").alias("n_versions"),
            F.coalesce(F.bool_or("pressed"), F.lit(False)).alias("has_attempt"),
        )
        .select(
            "user_id",
            "session_id",
            "first_ts",
            "last_ts",
            whole_minutes("first_ts", "last_ts").alias("minutes"),
            "n_actions",
            "n_versions",
            "has_attempt",
        )
    )


def session_facts_by_version(actions: DataFrame, releases: DataFrame, spec: SegmentSpec) -> DataFrame:
    """One row per (user, session, version) with its span, actions, whether the user pressed, and whether it is a release.

    ``actions`` holds one row per action; a null session or version is a value of its own.
    """
    rows = actions.groupBy("user_id", "session_id", "app_version").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).cast("long").alias("n_actions"),
        F.coalesce(F.bool_or(spec.is_press()), F.lit(False)).alias("has_attempt"),
    )
    listed = releases.select("app_version", F.lit(True).alias("_listed")).distinct()
    return rows.join(listed, "app_version", "left").select(
        "user_id",
        "session_id",
        "app_version",
        "first_ts",
        "last_ts",
        whole_minutes("first_ts", "last_ts").alias("minutes"),
        "n_actions",
        "has_attempt",
        F.coalesce("_listed", F.lit(False)).alias("listed"),
    )
