"""The segment and its statistics on small rows built here, odd text variants included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortlens.functions import wall_clock
from cohortlens.operators import actions as A
from cohortlens.operators import segments as S
from cohortlens.operators.reports import trimmed_mean
from cohortlens.spec import DEFAULT_SPEC

RAW = (
    "action_id bigint, user_id bigint, session_id string, app_version string, screen_name string, "
    "interaction string, created_at string"
)


def _kept(spark, rows, staff_rows=((9, "staff"),)):
    raw = spark.createDataFrame(rows, RAW).withColumn("received_at", wall_clock(dt.date(2022, 12, 31)))
    raw = raw.withColumn("details", F.lit(None).cast("string"))
    staff = spark.createDataFrame(list(staff_rows), "user_id bigint, kind string")
    return A.exclude_internal(A.type_actions(raw), staff, DEFAULT_SPEC)


def test_segment_needs_all_three_in_one_row(spark):
    t = "2022-10-01 10:00:00"
    rows = [
        # 1: two sessions, attempt in one row, owns nothing: in.
        (1, 1, "a", "2.7.0", "New Invitation", "Send Invitation", t),
        (2, 1, "b", "2.6.4", "Feed", "Tap", t),
        # 2: press and screen in different rows: out.
        (3, 2, "c", "2.7.0", "New Invitation", "Tap", t),
        (4, 2, "d", "2.7.0", "Feed", "Send Invitation", t),
        # 3: text variants do not match: out.
        (5, 3, "e", "2.7.0", "New Invitation ", "Send Invitation", t),
        (6, 3, "f", "2.7.0", "new invitation", "SEND INVITATION", t),
        # 4: version 2.70 starts with 2.7 and counts; one session id twice, one null: only one session: out.
        (7, 4, "g", "2.70", "New Invitation", "Send Invitation", t),
        (8, 4, "g", "2.70", "Feed", "Tap", t),
        (9, 4, None, "2.70", "Feed", "Tap", t),
        # 5: qualifies but owns an event: out.
        (10, 5, "h", "2.7.1", "New Invitation", "Send Invitation", t),
        (11, 5, "i", "2.7.1", "Feed", "Tap", t),
        # 6: version 2.70, two sessions: in. 9 is staff: out. A row without a user: ignored.
        (12, 6, "j", "2.70", "New Invitation", "Send Invitation", "junk"),
        (13, 6, "k", None, None, None, None),
        (14, 9, "l", "2.7.0", "New Invitation", "Send Invitation", t),
        (15, 9, "m", "2.7.0", "Feed", "Tap", t),
        (16, None, "n", "2.7.0", "New Invitation", "Send Invitation", t),
    ]
    kept = _kept(spark, rows)
    owners = spark.createDataFrame([(5,), (None,)], "user_id bigint")
    got = sorted(r.user_id for r in S.failed_attempt_segment(kept, owners, DEFAULT_SPEC).collect())
    assert got == [1, 6]


def test_trimmed_mean_drops_outliers(spark):
    values = spark.createDataFrame([(1,), (2,), (4,), (100,), (None,)], "v bigint")
    row = trimmed_mean(values, "v").first()
    assert (row.n, row.n_kept, row.mean_all, row.mean_kept) == (4, 3, 26.75, 2.33)


def test_rule_segments_take_the_first_match(spark):
    features = spark.createDataFrame(
        [(1, 5, True), (2, 1, True), (3, 1, False), (4, None, None)], "user_id bigint, n bigint, owner boolean"
    )
    rules = [("many", F.col("n") >= 2), ("owner", F.col("owner"))]
    got = {r.user_id: r.segment for r in S.user_segments(features, rules).collect()}
    assert got == {1: "many", 2: "owner", 3: "other", 4: "other"}
