"""One function per report or table, each taking ``(spark, folder)`` and returning a DataFrame.

``folder`` holds the app's tables as ``<name>.parquet``. Functions that write a
table write it under the session's shared checkpoint folder and return the
written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import actions as A
from cohortlens.operators import activity as M
from cohortlens.operators import comebacks as CB
from cohortlens.operators import diagnosis as D
from cohortlens.operators import failures as FA
from cohortlens.operators import journeys as JO
from cohortlens.operators import reports as R
from cohortlens.operators import screens as SC
from cohortlens.operators import segments as S
from cohortlens.operators import sessions as SS
from cohortlens.plans.inputs import Inputs
from cohortlens.plans.storage import materialize, run_folder, write_table
from cohortlens.spec import DEFAULT_SPEC

# Typing and exclusion


def normalize_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored action row with its client time parsed; nothing dropped."""
    return A.normalize_actions(Inputs.load(spark, folder).tables.user_actions)


def exclude_internal_users(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows without internal accounts (the catch-all account stays)."""
    return Inputs.load(spark, folder).kept.select(*A.NORMALIZED_COLUMNS)


# The segment


def repeat_users(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.load(spark, folder)
    return S.repeat_users(i.kept, i.spec)


def attempt_users(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.load(spark, folder)
    return S.attempt_users(i.kept, i.spec)


def failed_attempt_segment(spark: SparkSession, folder: str) -> DataFrame:
    """The failed-attempt segment, lazily (``build_failed_attempt_segment`` writes it)."""
    return Inputs.load(spark, folder).segment


def build_failed_attempt_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Write the failed-attempt segment as a table of ``user_id`` and return the written table.

    Later jobs over the segment read this table instead of rebuilding it from the log.
    """
    return write_table(Inputs.load(spark, folder).segment, run_folder(spark, "failed_attempt_segment"))


def segment_size_by_month(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.load(spark, folder)
    return S.segment_size_by_month(i.kept, i.tables.owned_events, i.spec)


def segment_size_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """The failed-attempt segment's size at the end of each week (from Monday) of the log."""
    i = Inputs.load(spark, folder)
    return S.segment_size_by_period(i.kept, i.tables.owned_events, i.spec, "week").withColumnRenamed("period", "week")


# Sessions


def session_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return SS.session_bounds(Inputs.load(spark, folder).kept)


def first_sessions(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.load(spark, folder)
    return SS.first_sessions(i.kept, i.segment)


def first_session_attempt_count(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.load(spark, folder)
    return SS.first_session_attempt_count(i.typed, SS.first_sessions(i.kept, i.segment), i.spec)


def first_session_split(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.load(spark, folder)
    seg = i.segment
    return SS.first_session_split(i.kept, seg, SS.first_sessions(i.kept, seg), i.spec)


def session_gaps(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.load(spark, folder)
    return SS.session_gaps(i.kept, i.segment, i.spec)


def mean_session_gap_days(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.load(spark, folder)
    return SS.mean_gap_days(SS.session_gaps(i.kept, i.segment, i.spec))


def session_count_shares(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.load(spark, folder)
    return SS.session_count_shares(i.kept, i.segment, i.spec)


def _no_catch_all(spark: SparkSession, folder: str) -> Inputs:
    return Inputs.load(spark, folder, DEFAULT_SPEC.without_catch_all())


def attempt_sessions(spark: SparkSession, folder: str) -> DataFrame:
    i = _no_catch_all(spark, folder)
    return SS.attempt_sessions(i.kept, i.segment, i.spec)


def _durations(i: Inputs) -> DataFrame:
    return SS.attempt_session_durations(i.kept, SS.attempt_sessions(i.kept, i.segment, i.spec))


def attempt_session_durations(spark: SparkSession, folder: str) -> DataFrame:
    return _durations(_no_catch_all(spark, folder)).select("user_id", "minutes")


def user_total_minutes(spark: SparkSession, folder: str) -> DataFrame:
    i = _no_catch_all(spark, folder)
    return SS.user_total_minutes(i.kept, i.segment)


def attempt_time_share(spark: SparkSession, folder: str) -> DataFrame:
    """Mean share of their session time that segment users spend in sessions with an attempt; the log is read once."""
    i = _no_catch_all(spark, folder)
    sessions = materialize(SS.session_outlines(i.kept, i.spec))
    segment = materialize(S.attempt_users_of(sessions, i.spec).join(i.owners, "user_id", "left_anti"))
    own = SS.segment_rows(sessions, segment)
    ids = own.where(F.col("pressed") & F.col("session_id").isNotNull()).select("session_id").distinct()
    totals = own.groupBy("user_id").agg(F.sum("minutes").cast("long").alias("total_minutes"))
    return SS.attempt_time_share(sessions.join(ids, "session_id", "left_semi"), totals)


def mean_attempt_session_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return SS.mean_minutes(_durations(_no_catch_all(spark, folder)))


def trimmed_gap_mean(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.load(spark, folder)
    return R.trimmed_mean(SS.session_gaps(i.kept, i.segment, i.spec), "gap_minutes")


def trimmed_duration_mean(spark: SparkSession, folder: str) -> DataFrame:
    return R.trimmed_mean(_durations(_no_catch_all(spark, folder)), "minutes")


# Screens and last activity


def session_exit_screens(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.load(spark, folder).by_action()
    return SC.session_exit_screens(SS.segment_rows(i.kept, i.segment).where(i.spec.in_version()))


def exit_screen_counts(spark: SparkSession, folder: str) -> DataFrame:
    return SC.exit_screen_counts(Inputs.load(spark, folder).segment_actions())


def top_screen_counts(spark: SparkSession, folder: str) -> DataFrame:
    return SC.top_screen_counts(Inputs.load(spark, folder).segment_actions())


def screen_time_share(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.load(spark, folder).by_action()
    return SC.screen_time_share(SS.segment_rows(i.kept, i.segment).where(i.spec.in_version()))


def last_interactions(spark: SparkSession, folder: str) -> DataFrame:
    return R.last_interactions(Inputs.load(spark, folder).segment_actions())


def last_active_months(spark: SparkSession, folder: str) -> DataFrame:
    return R.last_active_months(R.last_interactions(Inputs.load(spark, folder).segment_actions()))


def potential_power_users(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.load(spark, folder)
    seg = materialize(i.segment)
    actions = materialize(i.segment_actions(seg))
    return R.potential_power_users(
        seg,
        SS.in_version_session_counts(i.kept, seg, i.spec),
        SC.user_top_screens(actions),
        SC.user_exit_screens(actions),
        i.spec,
    )


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row summarising the segment.

    The segment and its users' rows are saved once and answer every question
    but session durations, which count all users who share a session id.
    """
    i = Inputs.load(spark, folder)
    j = _no_catch_all(spark, folder)
    seg = materialize(i.segment)
    rows = materialize(SS.segment_rows(i.kept, seg))
    actions = materialize(SC.in_version_actions(rows, seg, i.spec))
    attempt_ids = SS.attempt_sessions(j.without_internal(rows), seg, j.spec)
    return R.segment_summary(
        SS.first_session_split(rows, seg, SS.first_sessions(rows, seg), i.spec),
        SS.in_version_session_counts(rows, seg, i.spec),
        R.trimmed_mean(SS.session_gaps(rows, seg, i.spec), "gap_minutes"),
        R.trimmed_mean(SS.attempt_session_durations(j.kept, attempt_ids), "minutes"),
        SC.exit_screen_counts(actions),
        SC.top_screen_counts(actions),
        i.spec,
    )


# Log-wide metrics


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return M.active_users(Inputs.load(spark, folder).kept, "day")


def weekly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return M.active_users(Inputs.load(spark, folder).kept, "week")


def monthly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return M.active_users(Inputs.load(spark, folder).kept, "month")


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return M.approx_active_users(Inputs.load(spark, folder).kept, "day")


def weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    return M.retention(Inputs.load(spark, folder).kept, "week")


def monthly_retention(spark: SparkSession, folder: str) -> DataFrame:
    return M.retention(Inputs.load(spark, folder).kept, "month")


def weekly_churn(spark: SparkSession, folder: str) -> DataFrame:
    return M.churn(Inputs.load(spark, folder).kept, "week")


def monthly_churn(spark: SparkSession, folder: str) -> DataFrame:
    return M.churn(Inputs.load(spark, folder).kept, "month")


def conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.load(spark, folder)
    return M.conversion_funnel(i.kept, i.owners, i.spec)


def daily_interactivity(spark: SparkSession, folder: str) -> DataFrame:
    return M.daily_interactivity(Inputs.load(spark, folder).actions)


def new_vs_returning_daily(spark: SparkSession, folder: str) -> DataFrame:
    return M.new_vs_returning(Inputs.load(spark, folder).kept)


def daily_stickiness(spark: SparkSession, folder: str) -> DataFrame:
    return M.stickiness(Inputs.load(spark, folder).kept)


def hourly_activity_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return M.hourly_heatmap(Inputs.load(spark, folder).actions)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return M.late_arrivals(Inputs.load(spark, folder).folded)


def version_adoption(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.load(spark, folder)
    return M.version_adoption(i.kept, i.tables.app_releases)


def failed_attempt_share_by_version(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.load(spark, folder)
    return M.failed_attempt_share_by_version(i.kept, i.owners, i.spec)


def attempt_to_outcome_lag(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.load(spark, folder)
    return M.attempt_to_outcome_lag(i.kept, i.tables.owned_events, i.spec)


def shared_session_ids(spark: SparkSession, folder: str) -> DataFrame:
    return M.shared_session_ids(Inputs.load(spark, folder).typed)


def user_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.load(spark, folder)
    return M.user_activity_profile(i.actions, i.owners, i.segment, i.spec)


def screen_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return SC.screen_transitions(Inputs.load(spark, folder).actions)


def session_exit_rates(spark: SparkSession, folder: str) -> DataFrame:
    """For every screen, the share of sessions showing it that end on it, over all kept users."""
    return SC.session_exit_rates(Inputs.load(spark, folder).kept)


def approx_session_gap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from cohortlens.operators.quantiles import session_gap_quantiles

    return session_gap_quantiles(Inputs.load(spark, folder).kept)


def approx_session_minutes_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from cohortlens.operators.quantiles import session_minutes_quantiles

    return session_minutes_quantiles(Inputs.load(spark, folder).kept)


# Conversion, segment movements and causes, over actions counted once


def conversion_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Active users, those who tried to invite and those who own an event, per week and month."""
    i = Inputs.load(spark, folder).by_action()
    return M.conversion_by_period(i.kept, i.tables.owned_events, i.spec)


def weekly_segment_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Users entering and leaving the failed-attempt segment each week."""
    i = Inputs.load(spark, folder).by_action()
    return S.weekly_segment_flow(i.kept, i.tables.owned_events, i.spec)


def session_facts_by_version(spark: SparkSession, folder: str) -> DataFrame:
    """Span and size of every session in each app version it ran in."""
    i = Inputs.load(spark, folder).by_action()
    return SS.session_facts_by_version(i.kept, i.tables.app_releases, i.spec)


def segment_engagement(spark: SparkSession, folder: str, members: DataFrame | None = None) -> DataFrame:
    """Monthly activity, churn and retention of the failed-attempt segment and all others, or of the segments in ``members``."""
    i = Inputs.load(spark, folder).by_action()
    if members is None:
        members = i.segment.withColumn("segment", F.lit("failed_attempt"))
    return M.segment_engagement(i.kept, members)


def failed_attempt_causes(spark: SparkSession, folder: str) -> DataFrame:
    """How often inviting failed, by client error, network, platform and country."""
    i = Inputs.load(spark, folder).by_action()
    tried = materialize(S.attempt_users(i.kept, i.spec))
    failed = tried.join(i.owners, "user_id", "left_anti")
    return D.failed_attempt_causes(tried, failed, i.tables.user_actions, i.tables.app_users, i.spec)


def name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Stored screen, interaction and version names that differ from the usual spelling only in case or blanks."""
    return D.name_variants(Inputs.load(spark, folder).folded)


def export_segment_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Write the failed-attempt segment's registered users as a campaign audience, and return the written list."""
    i = Inputs.load(spark, folder).by_action()
    segment = materialize(i.segment)
    rows = materialize(SS.segment_rows(i.kept, segment))
    actions = rows.where(i.spec.in_version())
    keen = R.potential_power_users(
        segment, SS.in_version_session_counts(rows, segment, i.spec), SC.user_top_screens(actions), SC.user_exit_screens(actions), i.spec
    )
    last = rows.groupBy("user_id").agg(F.max("ts").alias("last_ts"))
    people = i.tables.app_users.select("user_id", "display_name", "platform", "country")
    audience = people.join(keen, "user_id").join(last, "user_id", "left")
    columns = ["user_id", "display_name", "platform", "country", "last_ts", "is_candidate"]
    return write_table(audience.select(*columns), run_folder(spark, "segment_audience"))


# Coming back, paths to an invitation, and failures, over actions counted once


def comeback_curve(spark: SparkSession, folder: str) -> DataFrame:
    """How likely users come back within any number of days, in the failed-attempt segment and among all others."""
    i = Inputs.load(spark, folder).by_action()
    days = materialize(CB.active_days(i.kept))
    return CB.comeback_curve(days, i.segment.withColumn("segment", F.lit("failed_attempt")))


def date_range_overlap(spark: SparkSession, folder: str, ranges: DataFrame | None = None) -> DataFrame:
    """Users active in both of any two date ranges, by default the times between releases.

    Writes the record of who was active when; ``comebacks.range_overlap`` answers other ranges from it.
    """
    i = Inputs.load(spark, folder).by_action()
    record = write_table(CB.active_days(i.kept), run_folder(spark, "active_days"))
    return CB.range_overlap(record, CB.release_ranges(i.tables.app_releases) if ranges is None else ranges)


def attempt_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Screen patterns that lead up to failed and to successful invitations."""
    i = Inputs.load(spark, folder).by_action()
    return JO.frequent_patterns(JO.attempt_paths(i.kept, S.attempt_users(i.kept, i.spec), i.owners, i.spec))


def screen_invitation_chance(spark: SparkSession, folder: str) -> DataFrame:
    """The chance, from each screen, that a session still gets to an invitation."""
    i = Inputs.load(spark, folder).by_action()
    return JO.invitation_chances(materialize(JO.screen_moves(i.kept, i.spec)))


def failure_rate_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """The days on which the share of failed invitations changed for good, with the release before each."""
    i = Inputs.load(spark, folder).by_action()
    return FA.failure_rate_shifts(i.kept, i.owners, i.tables.app_releases, i.spec)


def match_failed_users(spark: SparkSession, folder: str) -> DataFrame:
    """Each user whose invitation failed beside a successful one who was alike before, and whether they came back."""
    i = Inputs.load(spark, folder).by_action()
    tried = S.attempt_users(i.kept, i.spec)
    return FA.match_failed_users(FA.attempt_histories(i.kept, tried, i.owners, i.tables.app_users, i.spec))
