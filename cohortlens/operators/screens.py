"""Where segment users leave sessions, which screens they favour, and how time and moves spread over screens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import exact_ratio, whole_seconds
from cohortlens.operators.actions import copies_together, fold_copies
from cohortlens.operators.ordering import rows_at_extreme, time_bucket, with_next
from cohortlens.operators.sessions import segment_rows
from cohortlens.spec import SegmentSpec

FLOW_BUCKET_SECONDS = 3600


def in_version_actions(kept: DataFrame, segment: DataFrame, spec: SegmentSpec) -> DataFrame:
    """Segment users' in-version rows, one per action."""
    return fold_copies(copies_together(segment_rows(kept, segment))).where(spec.in_version())


def session_exit_screens(actions: DataFrame) -> DataFrame:
    """``user_id, session_id, screen_name, ts``: each session's last rows (all of them if no time is known)."""
    last = rows_at_extreme(actions, ["user_id", "session_id"], "ts", largest=True)
    return last.select("user_id", "session_id", "screen_name", "ts")


def user_exit_screens(actions: DataFrame) -> DataFrame:
    """``user_id, screen_name``: one exit per user, the latest time, then the least screen name.

    Two aggregates replace a window: the least screen per (user, time), then
    the group with the greatest time per user. Both combine map-side.
    """
    per_time = actions.groupBy("user_id", "ts").agg(F.min("screen_name").alias("screen_name"))
    best = per_time.groupBy("user_id").agg(
        F.max(F.struct(F.col("ts").isNotNull().alias("known"), "ts", "screen_name")).alias("exit")
    )
    return best.select("user_id", F.col("exit.screen_name").alias("screen_name"))


def exit_screen_counts(actions: DataFrame) -> DataFrame:
    """``screen_name, n_users`` by each user's exit screen, largest first; a NULL screen shows 0."""
    return (
        user_exit_screens(actions)
        .groupBy("screen_name")
        .agg(F.count("screen_name").cast("long").alias("n_users"))
        .orderBy(F.desc("n_users"), F.asc_nulls_last("screen_name"))
    )


def user_top_screens(actions: DataFrame) -> DataFrame:
    """``user_id, screen_name, visits``: each user's most visited screens, ties kept (NULL screens visit 0)."""
    visits = actions.groupBy("user_id", "screen_name").agg(F.count("screen_name").alias("visits"))
    return rows_at_extreme(visits, ["user_id"], "visits", largest=True)


def top_screen_counts(actions: DataFrame) -> DataFrame:
    """``screen_name, n_users``: users for whom the screen is a top screen, largest first."""
    return (
        user_top_screens(actions)
        .groupBy("screen_name")
        .agg(F.count("screen_name").cast("long").alias("n_users"))
        .orderBy(F.desc("n_users"), F.asc_nulls_last("screen_name"))
    )


def screen_time_share(actions: DataFrame) -> DataFrame:
    """``screen_name, seconds, share``: seconds until the session's next action, credited to each screen.

    Within a session, rows are ordered by time, then screen name with NULLs
    last; a session's last row credits nothing. Rows without a time are skipped.
    """
    timed = actions.where(F.col("ts").isNotNull()).select("user_id", "session_id", "ts", "screen_name")
    paired = with_next(
        timed,
        ["user_id", "session_id"],
        [("ts", True), ("screen_name", False)],
        ["ts"],
        time_bucket("ts", FLOW_BUCKET_SECONDS),
    )
    credited = paired.where(~F.col("_is_last")).select(
        "screen_name", whole_seconds("ts", "next_ts").alias("seconds")
    )
    per_screen = credited.groupBy("screen_name").agg(F.sum("seconds").cast("long").alias("seconds"))
    total = credited.agg(F.sum("seconds").alias("_total"))
    return per_screen.crossJoin(total).select(
        "screen_name",
        "seconds",
        F.when(F.col("_total") != 0, F.col("seconds") / F.col("_total")).cast("double").alias("share"),
    )


def screen_transitions(actions: DataFrame) -> DataFrame:
    """``from_screen, to_screen, n_moves, n_users`` over consecutive actions within sessions.

    ``actions`` holds one row per action with ``action_id``. Within a session,
    actions are ordered by time, screen name (NULLs last) and action id.
    """
    timed = actions.where(F.col("ts").isNotNull()).select("user_id", "session_id", "ts", "screen_name", "action_id")
    paired = with_next(
        timed,
        ["user_id", "session_id"],
        [("ts", True), ("screen_name", False), ("action_id", True)],
        ["screen_name"],
        time_bucket("ts", FLOW_BUCKET_SECONDS),
    )
    moves = paired.where(~F.col("_is_last")).select(
        "user_id", F.col("screen_name").alias("from_screen"), F.col("next_screen_name").alias("to_screen")
    )
    per_user = moves.groupBy("from_screen", "to_screen", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("from_screen", "to_screen").agg(
        F.sum("n").cast("long").alias("n_moves"), F.count(F.lit(1)).cast("long").alias("n_users")
    )


def session_exit_rates(kept: DataFrame) -> DataFrame:
    """``screen_name, n_sessions, n_exits, exit_rate``: how often a session that shows a screen ends on it.

    Over rows with a known time, a session's exit is its latest row, then the
    least screen name (NULLs last), found with two aggregates as for users'
    exits. ``n_sessions`` counts the sessions with a row on the screen (NULL is
    a screen), ``n_exits`` those ending on it, and ``exit_rate`` their ratio,
    rounded half up to 4 places.
    """
    timed = kept.where(F.col("ts").isNotNull())
    per_time = timed.groupBy("user_id", "session_id", "ts").agg(F.min("screen_name").alias("screen_name"))
    exits = (
        per_time.groupBy("user_id", "session_id")
        .agg(F.max(F.struct("ts", "screen_name")).alias("_exit"))
        .groupBy(F.col("_exit.screen_name").alias("screen_name"))
        .agg(F.count(F.lit(1)).cast("long").alias("n_exits"))
    )
    visits = (
        timed.select("user_id", "session_id", "screen_name")
        .distinct()
        .groupBy("screen_name")
        .agg(F.count(F.lit(1)).cast("long").alias("n_sessions"))
    )
    joined = visits.join(exits, visits["screen_name"].eqNullSafe(exits["screen_name"]), "left")
    return joined.select(
        visits["screen_name"],
        "n_sessions",
        F.coalesce("n_exits", F.lit(0)).cast("long").alias("n_exits"),
        exact_ratio(F.coalesce("n_exits", F.lit(0)), "n_sessions", 4).alias("exit_rate"),
    )
