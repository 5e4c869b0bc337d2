"""Every query with a SQL statement of its result gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from cohortlens.plans import duckdb_sql as SQL
from cohortlens.plans import jobs as J
from cohortlens.plans import queries as Q
from tests.conftest import assert_same, duck

CASES = {
    "normalize_actions": (Q.normalize_actions, SQL.NORMALIZE_ACTIONS_SQL),
    "exclude_internal_users": (Q.exclude_internal_users, SQL.EXCLUDE_INTERNAL_USERS_SQL),
    "repeat_users": (Q.repeat_users, SQL.REPEAT_USERS_SQL),
    "attempt_users": (Q.attempt_users, SQL.ATTEMPT_USERS_SQL),
    "failed_attempt_segment": (Q.build_failed_attempt_segment, SQL.SEGMENT_SQL),
    "session_bounds": (Q.session_bounds, SQL.SESSION_BOUNDS_SQL),
    "first_sessions": (Q.first_sessions, SQL.FIRST_SESSIONS_SQL),
    "first_session_attempt_count": (Q.first_session_attempt_count, SQL.FIRST_SESSION_ATTEMPT_COUNT_SQL),
    "first_session_split": (Q.first_session_split, SQL.FIRST_SESSION_SPLIT_SQL),
    "session_gaps": (Q.session_gaps, SQL.SESSION_GAPS_SQL),
    "mean_session_gap_days": (Q.mean_session_gap_days, SQL.MEAN_SESSION_GAP_DAYS_SQL),
    "trimmed_gap_mean": (Q.trimmed_gap_mean, SQL.TRIMMED_GAP_MEAN_SQL),
    "session_count_shares": (Q.session_count_shares, SQL.SESSION_COUNT_SHARES_SQL),
    "attempt_sessions": (Q.attempt_sessions, SQL.ATTEMPT_SESSIONS_SQL),
    "attempt_session_durations": (Q.attempt_session_durations, SQL.ATTEMPT_SESSION_DURATIONS_SQL),
    "user_total_minutes": (Q.user_total_minutes, SQL.USER_TOTAL_MINUTES_SQL),
    "attempt_time_share": (Q.attempt_time_share, SQL.ATTEMPT_TIME_SHARE_SQL),
    "mean_attempt_session_minutes": (Q.mean_attempt_session_minutes, SQL.MEAN_ATTEMPT_SESSION_MINUTES_SQL),
    "trimmed_duration_mean": (Q.trimmed_duration_mean, SQL.TRIMMED_DURATION_MEAN_SQL),
    "session_exit_screens": (Q.session_exit_screens, SQL.SESSION_EXIT_SCREENS_SQL),
    "exit_screen_counts": (Q.exit_screen_counts, SQL.EXIT_SCREEN_COUNTS_SQL),
    "top_screen_counts": (Q.top_screen_counts, SQL.TOP_SCREEN_COUNTS_SQL),
    "last_interactions": (Q.last_interactions, SQL.LAST_INTERACTIONS_SQL),
    "last_active_months": (Q.last_active_months, SQL.LAST_ACTIVE_MONTHS_SQL),
    "screen_time_share": (Q.screen_time_share, SQL.SCREEN_TIME_SHARE_SQL),
    "potential_power_users": (Q.potential_power_users, SQL.POTENTIAL_POWER_USERS_SQL),
    "segment_summary": (Q.segment_summary, SQL.SEGMENT_SUMMARY_SQL),
    "daily_active_users": (Q.daily_active_users, SQL.DAILY_ACTIVE_USERS_SQL),
    "weekly_active_users": (Q.weekly_active_users, SQL.WEEKLY_ACTIVE_USERS_SQL),
    "monthly_active_users": (Q.monthly_active_users, SQL.MONTHLY_ACTIVE_USERS_SQL),
    "weekly_retention": (Q.weekly_retention, SQL.WEEKLY_RETENTION_SQL),
    "monthly_retention": (Q.monthly_retention, SQL.MONTHLY_RETENTION_SQL),
    "weekly_churn": (Q.weekly_churn, SQL.WEEKLY_CHURN_SQL),
    "monthly_churn": (Q.monthly_churn, SQL.MONTHLY_CHURN_SQL),
    "conversion_funnel": (Q.conversion_funnel, SQL.CONVERSION_FUNNEL_SQL),
    "daily_interactivity": (Q.daily_interactivity, SQL.DAILY_INTERACTIVITY_SQL),
    "new_vs_returning_daily": (Q.new_vs_returning_daily, SQL.NEW_VS_RETURNING_DAILY_SQL),
    "daily_stickiness": (Q.daily_stickiness, SQL.DAILY_STICKINESS_SQL),
    "hourly_activity_heatmap": (Q.hourly_activity_heatmap, SQL.HOURLY_ACTIVITY_HEATMAP_SQL),
    "late_arrival_report": (Q.late_arrival_report, SQL.LATE_ARRIVAL_REPORT_SQL),
    "version_adoption": (Q.version_adoption, SQL.VERSION_ADOPTION_SQL),
    "failed_attempt_share_by_version": (Q.failed_attempt_share_by_version, SQL.FAILED_ATTEMPT_SHARE_BY_VERSION_SQL),
    "attempt_to_outcome_lag": (Q.attempt_to_outcome_lag, SQL.ATTEMPT_TO_OUTCOME_LAG_SQL),
    "shared_session_ids": (Q.shared_session_ids, SQL.SHARED_SESSION_IDS_SQL),
    "user_activity_profile": (Q.user_activity_profile, SQL.USER_ACTIVITY_PROFILE_SQL),
    "screen_transitions": (Q.screen_transitions, SQL.SCREEN_TRANSITIONS_SQL),
    "segment_size_by_month": (Q.segment_size_by_month, SQL.SEGMENT_SIZE_BY_MONTH_SQL),
    "segment_size_by_week": (Q.segment_size_by_week, SQL.SEGMENT_SIZE_BY_WEEK_SQL),
    "session_exit_rates": (Q.session_exit_rates, SQL.SESSION_EXIT_RATES_SQL),
    "referral_depth": (J.referral_depth, SQL.REFERRAL_DEPTH_SQL),
    "ingest_user_actions": (J.ingest_user_actions, SQL.INGEST_USER_ACTIONS_SQL),
    "merge_action_batches": (J.merge_action_batches, SQL.INGEST_USER_ACTIONS_SQL),
    "ingest_owned_events": (J.ingest_owned_events, SQL.INGEST_OWNED_EVENTS_SQL),
    "quarantine_bad_times": (J.quarantine_bad_times, SQL.QUARANTINE_BAD_TIMES_SQL),
    "session_facts": (J.session_facts, SQL.SESSION_FACTS_SQL),
    "conversion_by_period": (Q.conversion_by_period, SQL.CONVERSION_BY_PERIOD_SQL),
    "weekly_segment_flow": (Q.weekly_segment_flow, SQL.WEEKLY_SEGMENT_FLOW_SQL),
    "session_facts_by_version": (Q.session_facts_by_version, SQL.SESSION_FACTS_BY_VERSION_SQL),
    "name_variants": (Q.name_variants, SQL.NAME_VARIANTS_SQL),
}

# In the copy with odd rows some repeated action ids carry different values. These
# queries count actions, so their statements are given each action's earliest delivery.
COUNT_ACTIONS = {
    "session_facts",
    "daily_interactivity",
    "hourly_activity_heatmap",
    "late_arrival_report",
    "user_activity_profile",
    "screen_transitions",
    "session_exit_screens",
    "screen_time_share",
}


EARLIEST_DELIVERY = """
CREATE TEMP VIEW user_actions AS
SELECT * FROM memory.main.user_actions
QUALIFY row_number() OVER (PARTITION BY action_id ORDER BY received_at, user_id NULLS FIRST, session_id NULLS FIRST,
    app_version NULLS FIRST, screen_name NULLS FIRST, interaction NULLS FIRST, created_at NULLS FIRST) = 1
"""


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("copy", ["sf0.001", "odd"])
def test_query_matches_sql(spark, data_dir, name, copy):
    folder = f"{data_dir}/{copy}"
    job, sql = CASES[name]
    con = duck(folder)
    if name in COUNT_ACTIONS:
        con.execute(EARLIEST_DELIVERY)
    assert_same(job(spark, folder), con, sql)
