"""The failed-attempt segment and caller-defined user segments.

A user is in the failed-attempt segment when they logged in at least
``spec.min_sessions`` times (distinct non-null session ids, any version), made
the attempt (version, screen and interaction together in one row) and own no
event at all. Every step is an aggregate or a semi/anti join on ``user_id``;
the planner shuffles on the user, and adaptive execution splits a hot user
across tasks in the joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.plans.storage import materialize
from cohortlens.spec import SegmentSpec


def user_standing(kept: DataFrame, spec: SegmentSpec) -> DataFrame:
    """``user_id, n_sessions, attempted``: distinct non-null session ids, and whether one row is an attempt.

    The log is read once: rows are combined by user and session, then by user.
    """
    attempt = F.coalesce(spec.is_attempt(), F.lit(False))
    return _standing(kept.groupBy("user_id", "session_id").agg(F.bool_or(attempt).alias("attempted")))


def _standing(sessions: DataFrame) -> DataFrame:
    """``user_standing`` from one row per user and session with ``attempted``."""
    return sessions.groupBy("user_id").agg(
        F.count("session_id").alias("n_sessions"), F.bool_or("attempted").alias("attempted")
    )


def repeat_users(kept: DataFrame, spec: SegmentSpec) -> DataFrame:
    """Users with at least ``spec.min_sessions`` distinct non-null session ids, in any version."""
    return user_standing(kept, spec).where(F.col("n_sessions") >= spec.min_sessions).select("user_id")


def attempt_users(kept: DataFrame, spec: SegmentSpec) -> DataFrame:
    """Repeat users who made the attempt in one row."""
    return _repeat_attempters(user_standing(kept, spec), spec)


def attempt_users_of(sessions: DataFrame, spec: SegmentSpec) -> DataFrame:
    """``attempt_users`` from one row per user and session with ``attempted``."""
    return _repeat_attempters(_standing(sessions), spec)


def _repeat_attempters(standing: DataFrame, spec: SegmentSpec) -> DataFrame:
    return standing.where((F.col("n_sessions") >= spec.min_sessions) & F.col("attempted")).select("user_id")


def failed_attempt_segment(kept: DataFrame, owners: DataFrame, spec: SegmentSpec) -> DataFrame:
    """Attempt users who own no event. ``owners`` holds distinct owner ids as ``user_id``."""
    return attempt_users(kept, spec).join(owners, "user_id", "left_anti")


def segment_size_by_month(kept: DataFrame, owned_events: DataFrame, spec: SegmentSpec) -> DataFrame:
    """The segment's size as it stood at the end of each month of the log: ``month, n_users``."""
    return segment_size_by_period(kept, owned_events, spec, "month").withColumnRenamed("period", "month")


def session_starts(kept: DataFrame, spec: SegmentSpec, grain: str) -> DataFrame:
    """``user_id, session_id, period, start, attempt_at``: the first row and attempt of a session in each month or week.

    Rows without a readable time are left out. All that tells the segment's size over time follows from this table.
    """
    timed = kept.where(F.col("ts").isNotNull())
    return timed.groupBy("user_id", "session_id", F.trunc(F.col("ts").cast("date"), grain).alias("period")).agg(
        F.min("ts").alias("start"), F.min(F.when(spec.is_attempt(), F.col("ts"))).alias("attempt_at")
    )


def segment_spans(starts: DataFrame, owned_events: DataFrame, spec: SegmentSpec, grain: str) -> DataFrame:
    """``enter, leave``: the month or week in which each user joins the segment, and that of their first owned event.

    ``starts`` is what ``session_starts`` gives. Users who own an event by the end of the period in which they qualify
    never count; ``leave`` is null for those who stay.
    """
    sessions = starts.where(F.col("session_id").isNotNull()).groupBy("user_id", "session_id").agg(F.min("start").alias("start"))
    by_start = Window.partitionBy("user_id").orderBy("start", "session_id")
    repeat_at = (
        sessions.withColumn("_n", F.row_number().over(by_start))
        .where(F.col("_n") <= spec.min_sessions)
        .where(F.col("_n") == spec.min_sessions)
        .select("user_id", F.col("start").alias("repeat_at"))
    )
    attempt_at = starts.where("attempt_at IS NOT NULL").groupBy("user_id").agg(F.min("attempt_at").alias("attempt_at"))
    owned_at = (
        owned_events.where(F.col("owner_id").isNotNull())
        .groupBy(F.col("owner_id").alias("user_id"))
        .agg(F.min("created_at").alias("owned_at"))
    )
    return (
        repeat_at.join(attempt_at, "user_id")
        .join(owned_at, "user_id", "left")
        .select(
            F.trunc(F.greatest("repeat_at", "attempt_at").cast("date"), grain).alias("enter"),
            F.trunc(F.col("owned_at").cast("date"), grain).alias("leave"),
        )
        .where(F.col("leave").isNull() | (F.col("leave") > F.col("enter")))
    )


def weekly_segment_flow(kept: DataFrame, owned_events: DataFrame, spec: SegmentSpec) -> DataFrame:
    """``week, n_users, n_entered, n_left_as_owner``: the segment at the end of each week with actions, and who moved.

    Running totals of entries and exits over the few weeks are compared between
    the weeks that have actions, so an exit in a silent week shows in the next one.
    """
    starts = materialize(session_starts(kept, spec, "week"))
    spans = segment_spans(starts, owned_events, spec, "week")
    weeks = starts.select(F.col("period").alias("week")).distinct()
    events = (
        spans.select(F.col("enter").alias("week"), F.lit(1).alias("i"), F.lit(0).alias("o"), F.lit(False).alias("shown"))
        .unionByName(spans.where("leave IS NOT NULL").select(F.col("leave").alias("week"), F.lit(0).alias("i"), F.lit(1).alias("o"), F.lit(False).alias("shown")))
        .unionByName(weeks.select("week", F.lit(0).alias("i"), F.lit(0).alias("o"), F.lit(True).alias("shown")))
    )
    per_week = events.groupBy("week").agg(F.sum("i").alias("i"), F.sum("o").alias("o"), F.bool_or("shown").alias("shown"))
    by_week = Window.orderBy("week")
    totals = per_week.select("week", "shown", F.sum("i").over(by_week).alias("i"), F.sum("o").over(by_week).alias("o")).where("shown")
    before = [F.coalesce(F.lag(c).over(by_week), F.lit(0)) for c in ("i", "o")]
    return totals.select(
        "week",
        (F.col("i") - F.col("o")).cast("long").alias("n_users"),
        (F.col("i") - before[0]).cast("long").alias("n_entered"),
        (F.col("o") - before[1]).cast("long").alias("n_left_as_owner"),
    )


def segment_size_by_period(kept: DataFrame, owned_events: DataFrame, spec: SegmentSpec, grain: str) -> DataFrame:
    """The segment's size as it stood at the end of each month or week (from Monday): ``period, n_users``.

    Only rows with a readable time count. A user's standing at a period end
    follows from three times: when their ``min_sessions``-th distinct session
    started, their first attempt, and their first owned event. They belong to
    the segment from the period the later of the first two falls in, up to the
    period before their first owned event. Each user adds +1 and -1 at those
    periods and a running sum over the (few) periods gives the sizes, so the
    segment is never rebuilt period by period.
    """
    starts = materialize(session_starts(kept, spec, grain))
    spans = segment_spans(starts, owned_events, spec, grain)
    steps = spans.select(F.col("enter").alias("month"), F.lit(1).alias("step")).unionByName(
        spans.where(F.col("leave").isNotNull()).select(F.col("leave").alias("month"), F.lit(-1).alias("step"))
    )
    months = starts.select(F.col("period").alias("month")).distinct()
    deltas = steps.groupBy("month").agg(F.sum("step").alias("step"))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    calendar = months.join(deltas, "month", "full").fillna(0, ["step"])
    sizes = calendar.select("month", F.sum("step").over(running).cast("long").alias("n_users"))
    return sizes.join(months, "month", "left_semi").select(F.col("month").alias("period"), "n_users")


def user_segments(features: DataFrame, rules: Sequence[tuple[str, Column]], default: str = "other") -> DataFrame:
    """Label each row of ``features`` with the first rule whose predicate holds, else ``default``.

    ``rules`` is an ordered list of ``(name, predicate)``; predicates are
    ordinary column expressions over ``features``. Returns ``user_id, segment``.
    """
    label = F.lit(default)
    for name, predicate in reversed(list(rules)):
        label = F.when(F.coalesce(predicate, F.lit(False)), F.lit(name)).otherwise(label)
    return features.select("user_id", label.alias("segment"))
