"""A small hand-built log with known answers to the segment questions.

Every row below is made up for the test. Users 0 and 1 are internal accounts;
users 103 and 999 own events, and one owned event has no owner.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.diagnosis import failed_attempt_causes
from cohortlens.plans import queries as Q
from cohortlens.plans.inputs import Inputs
from cohortlens.sources.tables import OWNED_EVENTS_SCHEMA, STAFF_ACCOUNTS_SCHEMA
from cohortlens.spec import DEFAULT_SPEC

ACTIONS = """\
100|a1|2.7.0|Feed|Tap|2022-10-01 10:00:59
100|a1|2.7.0|New Invitation|Send Invitation|2022-10-01 10:07:01
100|a2|2.7.0|Feed|Tap|2022-10-02 10:03:01
100|a2|2.7.0|New Invitation||2022-10-02 10:07:01
101|b1|2.6.4|Feed|Tap|2022-09-01 09:00:00
101|b1|2.6.4|Feed|Tap|2022-09-01 09:30:00
101|b2|2.7.1|New Invitation|Send Invitation|2022-11-01 12:00:00
101|b2|2.7.1|Settings|Back|2022-11-01 12:10:00
101|b2|2.7.1|Feed|Tap|2022-11-01 12:10:00
102|c1|2.7.0|NULL|NULL|2022-10-05 08:00:00
102|c2|2.70|New Invitation|Send Invitation|2022-10-05 09:00:00
102|c3|2.7.0|New Invitation|Tap|2022-10-05 11:00:00.789
102|c3|2.7.0|Feed|Tap|junk
103|d1|2.7.0|New Invitation|Send Invitation|2022-10-06 08:00:00
103|d2|2.7.0|Feed|Tap|2022-10-07 08:00:00
104|a1|2.7.0|New Invitation|Send Invitation|2022-10-01 10:20:00
104|NULL|2.7.0|Feed|Tap|2022-10-03 10:00:00
105|e1|2.6.4|New Invitation|Send Invitation|2022-09-02 08:00:00
105|e2|2.7.0|Feed|Send Invitation|2022-10-08 08:00:00
1|x1|2.7.0|New Invitation|Send Invitation|2022-10-09 08:00:00
1|x2|2.7.0|Feed|Tap|2022-10-10 08:00:00
NULL|b2|2.7.1|Feed|Tap|2022-11-01 11:00:00"""


def _value(text):
    return None if text == "NULL" else text


@pytest.fixture(scope="module")
def folder(spark):
    root = tempfile.mkdtemp(prefix="golden-", dir="/tmp")
    rows = []
    for i, line in enumerate(ACTIONS.splitlines()):
        user, session, version, screen, interaction, created = (_value(x) for x in line.split("|"))
        rows.append((i, int(user) if user else None, session, version, screen, interaction, created,
                     dt.datetime(2022, 12, 31), None))
    schema = (
        "action_id bigint, user_id bigint, session_id string, app_version string, screen_name string, "
        "interaction string, created_at string, received_at timestamp_ntz, details string"
    )
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/user_actions.parquet")
    staff = [(0, "staff", dt.datetime(2022, 1, 1)), (1, "staff", dt.datetime(2022, 1, 1))]
    spark.createDataFrame(staff, STAFF_ACCOUNTS_SCHEMA).write.parquet(f"{root}/staff_accounts.parquet")
    owned = [(1, 103, "a", "active", dt.datetime(2022, 10, 1)), (2, 103, "b", "ended", dt.datetime(2022, 10, 2)),
             (3, None, "c", "draft", dt.datetime(2022, 10, 3)), (4, 999, "d", "active", dt.datetime(2022, 10, 4))]
    spark.createDataFrame(owned, OWNED_EVENTS_SCHEMA).write.parquet(f"{root}/owned_events.parquet")
    return root


def _tuples(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple(str(x) for x in t))


def test_typing_and_exclusion(spark, folder):
    typed = Q.normalize_actions(spark, folder)
    assert typed.count() == 22 and typed.where(F.col("ts").isNull()).count() == 1
    assert Q.exclude_internal_users(spark, folder).count() == 19


def test_segment_steps(spark, folder):
    assert _tuples(Q.repeat_users(spark, folder), "user_id") == [(100,), (101,), (102,), (103,), (105,)]
    assert _tuples(Q.attempt_users(spark, folder), "user_id") == [(100,), (101,), (102,), (103,)]
    assert _tuples(Q.build_failed_attempt_segment(spark, folder), "user_id") == [(100,), (101,), (102,)]


def test_session_tables(spark, folder):
    bounds = Q.session_bounds(spark, folder).where(F.col("user_id").isin(100, 101, 102))
    assert _tuples(bounds, "session_id", "minutes") == [
        ("a1", 6), ("a2", 4), ("b1", 30), ("b2", 10), ("c1", 0), ("c2", 0), ("c3", 0)
    ]
    assert _tuples(Q.first_sessions(spark, folder), "session_id") == [("a1",), ("b1",), ("c1",)]
    assert _tuples(Q.session_gaps(spark, folder), "user_id", "gap_minutes") == [
        (100, 1440), (101, None), (102, 120), (102, 60)
    ]
    assert _tuples(Q.attempt_sessions(spark, folder), "session_id") == [("a1",), ("b2",), ("c2",)]
    assert _tuples(Q.user_total_minutes(spark, folder), "user_id", "total_minutes") == [
        (100, 10), (101, 40), (102, 0)
    ]
    exits = _tuples(Q.session_exit_screens(spark, folder), "session_id", "screen_name")
    assert exits == [("a1", "New Invitation"), ("a2", "New Invitation"), ("b2", "Feed"), ("b2", "Settings"),
                     ("c1", None), ("c2", "New Invitation"), ("c3", "New Invitation")]


def test_the_eight_answers(spark, folder):
    assert Q.first_session_attempt_count(spark, folder).first().n_users == 2
    assert tuple(Q.session_count_shares(spark, folder).first()) == (0.33, 0.33, 0.33)
    assert Q.mean_session_gap_days(spark, folder).first().avg_gap_days == 0.38
    assert _tuples(Q.attempt_session_durations(spark, folder), "user_id", "minutes") == [
        (100, 6), (101, 10), (102, 0), (104, 0)
    ]
    assert _tuples(Q.exit_screen_counts(spark, folder), "screen_name", "n_users") == [
        ("Feed", 1), ("New Invitation", 2)
    ]
    assert _tuples(Q.top_screen_counts(spark, folder), "screen_name", "n_users") == [
        ("Feed", 2), ("New Invitation", 3), ("Settings", 1)
    ]
    assert _tuples(Q.last_interactions(spark, folder), "user_id", "interaction", "ts") == [
        (100, "Tap", dt.datetime(2022, 10, 2, 10, 3, 1)),
        (101, "Back", dt.datetime(2022, 11, 1, 12, 10)),
        (101, "Tap", dt.datetime(2022, 11, 1, 12, 10)),
        (102, "Tap", dt.datetime(2022, 10, 5, 11, 0)),
    ]
    assert Q.attempt_time_share(spark, folder).first().avg_ratio == 0.43


def test_comment_results(spark, folder):
    assert tuple(Q.first_session_split(spark, folder).first()) == (3, 1, 0.33, 0.67)
    assert Q.mean_attempt_session_minutes(spark, folder).first().avg_minutes == 4
    assert _tuples(Q.last_active_months(spark, folder), "month", "n_users", "share") == [
        ("2022-10", 2, 0.67), ("2022-11", 1, 0.33)
    ]


def month(m):
    return dt.date(2022, m, 1)


def test_activity_metrics(spark, folder):
    assert _tuples(Q.monthly_active_users(spark, folder), "period", "n_users") == [(month(9), 2), (month(10), 5), (month(11), 1)]
    assert _tuples(Q.monthly_retention(spark, folder), "cohort_period", "period_index", "n_users", "rate") == [
        (month(9), 0, 2, 1.0), (month(9), 1, 1, 0.5), (month(9), 2, 1, 0.5), (month(10), 0, 4, 1.0)
    ]
    assert _tuples(Q.monthly_churn(spark, folder), "period", "n_active", "n_churned", "rate") == [
        (month(9), 2, 1, 0.5), (month(10), 5, 5, 1.0)
    ]
    assert _tuples(Q.conversion_funnel(spark, folder), "step_index", "n_users", "rate") == [(1, 6, None), (2, 5, 0.8333), (3, 1, 0.2)]
    first = Q.daily_interactivity(spark, folder).where("day = '2022-10-01'").first()
    assert tuple(first)[1:] == (2, 2, 3, 1.5, 1.5)


def test_screen_time_and_power_users(spark, folder):
    assert _tuples(Q.screen_time_share(spark, folder), "screen_name", "seconds") == [("Feed", 602), ("New Invitation", 600)]
    assert _tuples(Q.potential_power_users(spark, folder), "user_id", "is_candidate") == [(100, True), (101, False), (102, True)]


def test_conversion_by_period(spark, folder):
    got = Q.conversion_by_period(spark, folder).where("grain = 'month'")
    assert _tuples(got, "period", "n_active", "n_attempted", "n_converted", "attempt_rate", "conversion_rate") == [
        (month(9), 2, 0, 0, 0.0, None), (month(10), 5, 4, 1, 0.8, 0.25), (month(11), 1, 1, 0, 1.0, 0.0)
    ]


def test_weekly_segment_flow(spark, folder):
    assert _tuples(Q.weekly_segment_flow(spark, folder), "week", "n_users", "n_entered", "n_left_as_owner") == [
        (dt.date(2022, 8, 29), 0, 0, 0), (dt.date(2022, 9, 26), 1, 1, 0), (dt.date(2022, 10, 3), 2, 1, 0), (dt.date(2022, 10, 31), 3, 1, 0)
    ]


def test_segment_engagement(spark, folder):
    columns = ["segment", "metric", "period", "period_index", "n_users", "n_base", "rate"]
    failed, other = "failed_attempt", "other"
    assert set(_tuples(Q.segment_engagement(spark, folder), *columns)) == {
        (failed, "active", month(9), 0, 1, None, None), (failed, "active", month(10), 0, 2, None, None),
        (failed, "active", month(11), 0, 1, None, None), (other, "active", month(9), 0, 1, None, None),
        (other, "active", month(10), 0, 3, None, None),
        (failed, "churn", month(9), 0, 1, 1, 1.0), (failed, "churn", month(10), 0, 2, 2, 1.0),
        (other, "churn", month(9), 0, 0, 1, 0.0), (other, "churn", month(10), 0, 3, 3, 1.0),
        (failed, "retention", month(9), 0, 1, 1, 1.0), (failed, "retention", month(9), 2, 1, 1, 1.0),
        (failed, "retention", month(10), 0, 2, 2, 1.0), (other, "retention", month(9), 0, 1, 1, 1.0),
        (other, "retention", month(9), 1, 1, 1, 1.0), (other, "retention", month(10), 0, 2, 2, 1.0),
    }


def test_failed_attempt_causes(spark):
    press, tap = "Send Invitation", "Tap"
    raw = [(1, press, '{"net":"wifi"}'), (1, tap, '{"error":"x"}'), (2, press, '{"net":"wifi"}'), (2, press, '{"net":"4g"}'),
           (3, press, "junk"), (3, tap, '{"net":"3g","error":null}'), (9, press, '{"net":"5g"}')]
    raw = spark.createDataFrame(raw, "user_id bigint, interaction string, details string")
    tried, failed = (spark.createDataFrame([(u,) for u in users], "user_id bigint") for users in ((1, 2, 3), (1, 2)))
    people = spark.createDataFrame([(1, "ios", "US"), (2, "android", None)], "user_id bigint, platform string, country string")
    got = failed_attempt_causes(tried, failed, raw, people, DEFAULT_SPEC)
    assert set(_tuples(got, "factor", "value", "n_users", "n_failed", "share")) == {
        ("platform", "ios", 1, 1, 1.0), ("platform", "android", 1, 1, 1.0), ("platform", None, 1, 0, 0.0),
        ("country", "US", 1, 1, 1.0), ("country", None, 2, 1, 0.5),
        ("client_error", "yes", 1, 1, 1.0), ("client_error", "no", 2, 1, 0.5),
        ("net", "wifi", 2, 2, 1.0), ("net", "4g", 1, 1, 1.0), ("net", None, 1, 0, 0.0),
    }


def test_segment_audience(spark, data_dir):
    folder = f"{data_dir}/odd"
    audience = Q.export_segment_audience(spark, folder)
    people = {r.user_id for r in spark.read.parquet(f"{folder}/app_users.parquet").collect()}
    segment = {r.user_id for r in Inputs.load(spark, folder).by_action().segment.collect()}
    assert sorted(r.user_id for r in audience.collect()) == sorted(segment & people)
