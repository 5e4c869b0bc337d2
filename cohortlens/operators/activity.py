"""Active users, retention, churn, conversion, interactivity and other log-wide metrics.

Every metric reduces the log to distinct (user, period) or (user, day) pairs
first; these combine map-side, so later steps work on rows bounded by users
times periods, and per-user windows see at most one row per period.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import day_of, exact_ratio, has_text, month_of, week_of, whole_minutes
from cohortlens.spec import SegmentSpec

GRAINS: dict[str, Callable[[Column], Column]] = {"day": day_of, "week": week_of, "month": month_of}


def timed(kept: DataFrame) -> DataFrame:
    return kept.where(F.col("ts").isNotNull())


def user_periods(kept: DataFrame, grain: str) -> DataFrame:
    """Distinct ``user_id, period`` of rows with a known time."""
    return timed(kept).select("user_id", GRAINS[grain](F.col("ts")).alias("period")).distinct()


def active_users(kept: DataFrame, grain: str) -> DataFrame:
    """``period, n_users``: distinct users per day, week (from Monday) or month."""
    return (
        user_periods(kept, grain)
        .groupBy("period")
        .agg(F.count(F.lit(1)).cast("long").alias("n_users"))
    )


def approx_active_users(kept: DataFrame, grain: str, rsd: float = 0.005) -> DataFrame:
    """``period, n_users`` with HyperLogLog++ counts (relative standard deviation ``rsd``)."""
    return (
        timed(kept)
        .groupBy(GRAINS[grain](F.col("ts")).alias("period"))
        .agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("n_users"))
    )


def _period_step(grain: str, start: Column, end: Column) -> Column:
    if grain == "week":
        return (F.datediff(end, start) / 7).cast("long")
    if grain == "month":
        return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("long")
    return F.datediff(end, start).cast("long")


def _next_period(grain: str, period: Column) -> Column:
    if grain == "week":
        return F.date_add(period, 7)
    if grain == "month":
        return F.add_months(period, 1)
    return F.date_add(period, 1)


def retention(kept: DataFrame, grain: str) -> DataFrame:
    """``cohort_period, period_index, n_users, rate`` of users first seen in each period."""
    up = user_periods(kept, grain)
    first = up.groupBy("user_id").agg(F.min("period").alias("cohort_period"))
    cells = (
        up.join(first, "user_id")
        .select("cohort_period", _period_step(grain, F.col("cohort_period"), F.col("period")).alias("period_index"))
        .groupBy("cohort_period", "period_index")
        .agg(F.count(F.lit(1)).cast("long").alias("n_users"))
    )
    first_cell = F.max(F.when(F.col("period_index") == 0, F.col("n_users"))).over(Window.partitionBy("cohort_period"))
    return cells.withColumn("_size", first_cell).select(
        "cohort_period", "period_index", "n_users", exact_ratio("n_users", "_size", 4).alias("rate")
    )


def churn(kept: DataFrame, grain: str) -> DataFrame:
    """``period, n_active, n_churned, rate``: active users absent in the next calendar period.

    The log's latest active period is left out.
    """
    up = user_periods(kept, grain)
    later = F.lead("period").over(Window.partitionBy("user_id").orderBy("period"))
    back = F.coalesce(later == _next_period(grain, F.col("period")), F.lit(False))
    counts = up.select("period", back.alias("_back")).groupBy("period").agg(
        F.count(F.lit(1)).cast("long").alias("n_active"), F.count_if(~F.col("_back")).cast("long").alias("n_churned")
    )
    latest = up.agg(F.max("period").alias("_latest"))
    return (
        counts.crossJoin(latest)
        .where(F.col("period") < F.col("_latest"))
        .select("period", "n_active", "n_churned", exact_ratio("n_churned", "n_active", 4).alias("rate"))
    )


def conversion_funnel(kept: DataFrame, owners: DataFrame, spec: SegmentSpec) -> DataFrame:
    """``step, step_index, n_users, rate``: active, then attempted, then owns an event."""
    users = kept.groupBy("user_id").agg(F.bool_or(F.coalesce(spec.is_attempt(), F.lit(False))).alias("attempted"))
    flagged = users.join(owners.withColumn("_owner", F.lit(True)), "user_id", "left")
    counts = flagged.agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.col("attempted")).alias("attempted"),
        F.count_if(F.col("attempted") & F.col("_owner").isNotNull()).alias("owns_outcome"),
    )
    def step(name: str, index: int, n: str, prev: str | None) -> object:
        before = F.col(prev) if prev else F.lit(None).cast("long")
        return F.struct(
            F.lit(name).alias("step"), F.lit(index).alias("step_index"), F.col(n).alias("n"), before.alias("prev")
        )

    steps = counts.select(
        F.explode(
            F.array(
                step("active", 1, "active", None),
                step("attempted", 2, "attempted", "active"),
                step("owns_outcome", 3, "owns_outcome", "attempted"),
            )
        ).alias("s")
    )
    return steps.select(
        F.col("s.step").alias("step"),
        F.col("s.step_index").cast("long").alias("step_index"),
        F.col("s.n").cast("long").alias("n_users"),
        exact_ratio(F.col("s.n"), F.col("s.prev"), 4).alias("rate"),
    )


def daily_interactivity(actions: DataFrame) -> DataFrame:
    """``day, n_users, n_sessions, n_interactions, per_user, per_session`` by day of the action time.

    ``actions`` holds one row per action. Combining sessions, then users keeps
    each step's input smaller than the last.
    """
    sessions = (
        timed(actions)
        .groupBy(day_of(F.col("ts")).alias("day"), "user_id", "session_id")
        .agg(F.count_if(has_text("interaction")).alias("i"))
    )
    users = sessions.groupBy("day", "user_id").agg(F.count(F.lit(1)).alias("s"), F.sum("i").alias("i"))
    days = users.groupBy("day").agg(
        F.count(F.lit(1)).cast("long").alias("n_users"),
        F.sum("s").cast("long").alias("n_sessions"),
        F.sum("i").cast("long").alias("n_interactions"),
    )
    return days.select(
        "day",
        "n_users",
        "n_sessions",
        "n_interactions",
        exact_ratio("n_interactions", "n_users", 4).alias("per_user"),
        exact_ratio("n_interactions", "n_sessions", 4).alias("per_session"),
    )


def new_vs_returning(kept: DataFrame) -> DataFrame:
    """``day, n_users, n_new, n_returning``: active users split by whether it is their first day."""
    ud = user_periods(kept, "day")
    first = ud.groupBy("user_id").agg(F.min("period").alias("_first"))
    flagged = ud.join(first, "user_id")
    return (
        flagged.groupBy(F.col("period").alias("day"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_users"),
            F.count_if(F.col("period") == F.col("_first")).cast("long").alias("n_new"),
        )
        .withColumn("n_returning", F.col("n_users") - F.col("n_new"))
    )


def stickiness(kept: DataFrame, window_days: int = 30) -> DataFrame:
    """``day, dau, mau, ratio``: daily users over users active in the trailing ``window_days`` days.

    Each active (user, day) covers the days up to ``window_days - 1`` later,
    stopping before the user's next active day, so a user's spans never overlap.
    Span starts and ends become +1/-1 steps, and a running sum over days
    gives the trailing count without expanding rows per day.
    """
    ud = user_periods(kept, "day").select("user_id", F.col("period").alias("day"))
    nxt = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    spans = ud.select(
        "day",
        F.least(F.date_add("day", window_days), F.coalesce(nxt, F.date_add("day", window_days))).alias("_end"),
    )
    steps = spans.select("day", F.lit(1).alias("step")).unionByName(
        spans.select(F.col("_end").alias("day"), F.lit(-1).alias("step"))
    )
    per_day = steps.groupBy("day").agg(F.sum("step").alias("step"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    mau = per_day.select("day", F.sum("step").over(running).cast("long").alias("mau"))
    dau = ud.groupBy("day").agg(F.count(F.lit(1)).cast("long").alias("dau"))
    return dau.join(mau, "day").select("day", "dau", "mau", exact_ratio("dau", "mau", 4).alias("ratio"))


def hourly_heatmap(actions: DataFrame) -> DataFrame:
    """``weekday, hour, n_actions, n_users`` over one row per action; weekday 1 is Monday."""
    cells = timed(actions).select((F.weekday("ts") + 1).alias("weekday"), F.hour("ts").alias("hour"), "user_id")
    per_user = cells.groupBy("weekday", "hour", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("weekday", "hour").agg(
        F.sum("n").cast("long").alias("n_actions"), F.count(F.lit(1)).cast("long").alias("n_users")
    )


def late_arrivals(actions: DataFrame, late_after: str = "1 hour") -> DataFrame:
    """``day, n_actions, n_late``: actions by day, and those first received ``late_after`` or more after ``ts``.

    ``actions`` holds one row per action with its earliest receipt.
    """
    late = F.col("received_at") >= F.col("ts") + F.expr(f"INTERVAL {late_after}")
    return timed(actions).groupBy(day_of(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("n_actions"), F.count_if(late).cast("long").alias("n_late")
    )


def version_adoption(kept: DataFrame, releases: DataFrame) -> DataFrame:
    """``day, app_version, n_users, share, listed``: users per version and day, and whether it is a release."""
    uv = timed(kept).select(day_of(F.col("ts")).alias("day"), "app_version", "user_id").distinct()
    per_version = uv.groupBy("day", "app_version").agg(F.count(F.lit(1)).alias("n_users"))
    per_day = uv.select("day", "user_id").distinct().groupBy("day").agg(F.count(F.lit(1)).alias("_day_users"))
    listed = releases.select("app_version").where(F.col("app_version").isNotNull()).distinct()
    listed = listed.withColumn("listed", F.lit(True))
    return (
        per_version.join(per_day, "day")
        .join(listed, "app_version", "left")
        .select(
            "day",
            "app_version",
            F.col("n_users").cast("long").alias("n_users"),
            exact_ratio("n_users", "_day_users", 4).alias("share"),
            F.coalesce("listed", F.lit(False)).alias("listed"),
        )
    )


def failed_attempt_share_by_version(kept: DataFrame, owners: DataFrame, spec: SegmentSpec) -> DataFrame:
    """``app_version, n_users, n_failed, share``: attempt makers per version and those owning no event."""
    attempts = (
        kept.where((F.col("screen_name") == spec.screen) & spec.is_press())
        .select("app_version", "user_id")
        .distinct()
    )
    flagged = attempts.join(owners.withColumn("_owner", F.lit(True)), "user_id", "left")
    counts = flagged.groupBy("app_version").agg(
        F.count(F.lit(1)).cast("long").alias("n_users"),
        F.count_if(F.col("_owner").isNull()).cast("long").alias("n_failed"),
    )
    return counts.withColumn("share", exact_ratio("n_failed", "n_users", 4))


def attempt_to_outcome_lag(kept: DataFrame, owned_events: DataFrame, spec: SegmentSpec) -> DataFrame:
    """``user_id, first_attempt_ts, first_outcome_at, lag_minutes`` from a user's first press."""
    firsts = (
        kept.where(spec.is_press() & F.col("ts").isNotNull())
        .groupBy("user_id")
        .agg(F.min("ts").alias("first_attempt_ts"))
    )
    events = owned_events.where(F.col("owner_id").isNotNull()).select(
        F.col("owner_id").alias("user_id"), F.col("created_at")
    )
    after = firsts.join(events, "user_id").where(F.col("created_at") >= F.col("first_attempt_ts"))
    outcome = after.groupBy("user_id").agg(F.min("created_at").alias("first_outcome_at"))
    return firsts.join(outcome, "user_id", "left").select(
        "user_id",
        "first_attempt_ts",
        "first_outcome_at",
        whole_minutes("first_attempt_ts", "first_outcome_at").alias("lag_minutes"),
    )


def shared_session_ids(typed: DataFrame) -> DataFrame:
    """``session_id, n_users, n_actions`` for session ids carried by two or more users."""
    rows = typed.where(F.col("session_id").isNotNull() & F.col("user_id").isNotNull())
    per_user = rows.groupBy("session_id", "user_id").agg(F.count_distinct("action_id").alias("n"))
    return (
        per_user.groupBy("session_id")
        .agg(F.count(F.lit(1)).cast("long").alias("n_users"), F.sum("n").cast("long").alias("n_actions"))
        .where(F.col("n_users") >= 2)
    )


def user_activity_profile(actions: DataFrame, owners: DataFrame, segment: DataFrame, spec: SegmentSpec) -> DataFrame:
    """One row per user: action, session, attempt and day counts, time span, ownership and segment flags.

    ``actions`` holds one row per action; they are combined by session and day before the distinct counts.
    """
    days = actions.groupBy("user_id", "session_id", F.col("ts").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(spec.is_press()).alias("pressed"), F.min("ts").alias("low"), F.max("ts").alias("high")
    )
    per_user = days.groupBy("user_id").agg(
        F.sum("n").cast("long").alias("n_actions"),
        F.count_distinct("session_id").cast("long").alias("n_sessions"),
        F.sum("pressed").cast("long").alias("n_attempts"),
        F.min("low").alias("first_ts"),
        F.max("high").alias("last_ts"),
        F.count_distinct("day").cast("long").alias("active_days"),
    )
    return (
        per_user.join(owners.withColumn("owns_event", F.lit(True)), "user_id", "left")
        .join(segment.withColumn("in_segment", F.lit(True)), "user_id", "left")
        .select(
            "user_id",
            "n_actions",
            "n_sessions",
            "n_attempts",
            "first_ts",
            "last_ts",
            "active_days",
            F.coalesce("owns_event", F.lit(False)).alias("owns_event"),
            F.coalesce("in_segment", F.lit(False)).alias("in_segment"),
        )
    )


def conversion_by_period(kept: DataFrame, owned_events: DataFrame, spec: SegmentSpec) -> DataFrame:
    """``grain, period, n_active, n_attempted, n_converted, attempt_rate, conversion_rate`` for each week and month.

    Users are combined by day first; a user is converted in a period if they own
    an event created before its end.
    """
    day = day_of(F.col("ts")).alias("day")
    attempt = F.coalesce(spec.is_attempt(), F.lit(False))
    days = timed(kept).groupBy("user_id", day).agg(F.bool_or(attempt).alias("attempted"))
    owned = owned_events.where(F.col("owner_id").isNotNull()).groupBy(F.col("owner_id").alias("user_id"))
    owned = owned.agg(F.min("created_at").alias("_owned_at"))
    periods = F.inline(
        F.array(*[F.struct(F.lit(g).alias("grain"), F.trunc("day", g).alias("period")) for g in ("week", "month")])
    )
    users = days.select("user_id", "attempted", periods).groupBy("grain", "period", "user_id").agg(F.bool_or("attempted").alias("attempted"))
    end = F.when(F.col("grain") == "week", _next_period("week", F.col("period"))).otherwise(_next_period("month", F.col("period")))
    converted = F.col("attempted") & (F.col("_owned_at") < end.cast("timestamp_ntz"))
    counts = users.join(owned, "user_id", "left").groupBy("grain", "period").agg(
        F.count(F.lit(1)).alias("n_active"), F.count_if("attempted").alias("n_attempted"), F.count_if(converted).alias("n_converted")
    )
    return counts.select(
        "*",
        exact_ratio("n_attempted", "n_active", 4).alias("attempt_rate"),
        exact_ratio("n_converted", "n_attempted", 4).alias("conversion_rate"),
    )


def segment_engagement(kept: DataFrame, members: DataFrame, grain: str = "month", default: str = "other") -> DataFrame:
    """Active users, churn and retention of each segment: ``segment, metric, period, period_index, n_users, n_base, rate``.

    ``members`` gives each user's ``segment``, at most one; users without one are in ``default``.
    ``active`` counts a period's users, ``churn`` those of them absent in the next period (not told for the log's
    latest), and ``retention`` the users first seen in ``period`` who are active ``period_index`` periods later.
    """
    up = user_periods(kept, grain).join(members.select("user_id", "segment"), "user_id", "left")
    up = up.withColumn("segment", F.coalesce("segment", F.lit(default)))
    by_user = Window.partitionBy("user_id")
    known = up.select(
        "segment",
        "period",
        F.min("period").over(by_user).alias("cohort"),
        F.lead("period").over(by_user.orderBy("period")).alias("later"),
    )
    back = F.coalesce(F.col("later") == _next_period(grain, F.col("period")), F.lit(False))
    index = _period_step(grain, F.col("cohort"), F.col("period"))
    cells = known.groupBy("segment", "period", "cohort", index.alias("period_index")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~back).alias("gone")
    )
    per_period = cells.groupBy("segment", "period").agg(F.sum("n").alias("n"), F.sum("gone").alias("gone"))
    latest = F.max("period").over(Window.partitionBy())
    none = F.lit(None)
    active = per_period.select(
        "segment", F.lit("active").alias("metric"), "period", F.lit(0).alias("period_index"), F.col("n").alias("n_users"), none.cast("long").alias("n_base")
    )
    churned = per_period.withColumn("_latest", latest).where("period < _latest").select(
        "segment", F.lit("churn").alias("metric"), "period", F.lit(0).alias("period_index"), F.col("gone").alias("n_users"), F.col("n").alias("n_base")
    )
    size = F.max(F.when(F.col("period_index") == 0, F.col("n"))).over(Window.partitionBy("segment", "cohort"))
    retained = cells.select(
        "segment", F.lit("retention").alias("metric"), F.col("cohort").alias("period"), "period_index", F.col("n").alias("n_users"), size.alias("n_base")
    )
    rows = active.unionByName(churned).unionByName(retained)
    return rows.select(
        "segment", "metric", "period", F.col("period_index").cast("long").alias("period_index"), "n_users", "n_base",
        exact_ratio("n_users", "n_base", 4).alias("rate"),
    )
