"""Sessions reported as they end, over action files that arrive one after another."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from cohortlens.plans import duckdb_sql as SQL
from cohortlens.sources import Tables
from cohortlens.streaming.ended_sessions import PARTS_SCHEMA, current_ended_sessions, live_ended_sessions
from tests.conftest import assert_same, duck

SCHEMA = "action_id bigint, user_id bigint, session_id string, app_version string, screen_name string, " \
    "interaction string, created_at string, received_at string, details string"


def test_sessions_end_are_revised_and_open_again(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    staff = spark.createDataFrame([(99, "staff", None)], "user_id bigint, kind string, added_at timestamp_ntz")

    def step(n, rows, checkpoint="first"):
        """Land made-up actions (id, user, session, interaction, time of day) as file ``n``; return the ended sessions."""
        rows = [(a, u, s, "2.7.0", "Feed", i, f"2022-10-01 {t}", f"2022-10-02 00:{n:02d}:00", None) for a, u, s, i, t in rows]
        if rows:
            df = spark.createDataFrame(rows, SCHEMA).withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
            df.coalesce(1).write.parquet(f"{root}/in/{n}")
        found = live_ended_sessions(spark, f"{root}/in/*", staff, f"{root}/out", f"{root}/{checkpoint}", files_per_batch=1)
        return {(r.user_id, r.session_id): (f"{r.first_ts:%H:%M}", f"{r.last_ts:%H:%M}", r.minutes, r.n_actions, r.has_attempt) for r in found.collect()}

    # The staff account's late action does not count, so nothing has ended yet.
    assert step(1, [(1, 10, "a", "Tap", "09:00:00"), (2, 10, "a", "Tap", "09:05:30"), (3, 99, "x", "Tap", "23:00:00")]) == {}
    # Exactly half an hour later the session is still open.
    assert step(2, [(4, 11, None, "Tap", "09:35:30")]) == {}
    # Another user's action one second later ends it; a copy of an old action changes nothing.
    assert step(3, [(5, 12, "b", "Tap", "09:35:31"), (1, 10, "a", "Tap", "09:00:00")]) == {(10, "a"): ("09:00", "09:05", 5, 2, False)}
    # A late action revises the reported session.
    revised = {(10, "a"): ("08:50", "09:05", 15, 3, True)}
    assert step(4, [(6, 10, "a", "Send Invitation", "08:50:00")]) == revised
    # A later one opens it again, until it has ended once more.
    assert step(5, [(7, 10, "a", "Tap", "09:30:00")]) == {}
    last = {(10, "a"): ("08:50", "09:30", 40, 4, True), (11, None): ("09:35", "09:35", 0, 1, False), (12, "b"): ("09:35", "09:35", 0, 1, False)}
    assert step(6, [(8, 13, "c", "Tap", "11:00:00")]) == last
    # A run without new files, micro-batches written twice and a new checkpoint change nothing.
    assert step(7, []) == last
    spark.read.schema(PARTS_SCHEMA).parquet(f"{root}/out").write.parquet(f"{root}/again")
    spark.read.parquet(f"{root}/again").write.mode("append").parquet(f"{root}/out")
    assert step(7, []) == last
    assert step(7, [], checkpoint="second") == last


def test_files_in_order_of_receipt_match_sql(spark, data_dir):
    folder = f"{data_dir}/odd"
    tables, root = Tables(spark, folder), tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    ends = ["2022-01-01", "2022-09-20", "2022-11-05", "2100-01-01"]
    for start, end in zip(ends, ends[1:]):
        rows = tables.user_actions.where((F.col("received_at") >= start) & (F.col("received_at") < end))
        rows.write.parquet(f"{root}/in/{start}")
        live_ended_sessions(spark, f"{root}/in/*", tables.staff_accounts, f"{root}/out", f"{root}/checkpoint")
    assert_same(current_ended_sessions(spark, f"{root}/out"), duck(folder), SQL.LIVE_ENDED_SESSIONS_SQL)


def test_order_of_files_makes_no_difference_and_no_state_piles_up(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    staff = spark.createDataFrame([], "user_id bigint, kind string, added_at timestamp_ntz")
    # Made-up deliveries: the later one of action 1 arrives first and differs from the earlier one.
    files = [[(1, "late", "10:00:00", "2022-10-03"), (2, "b", "12:00:00", "2022-10-03")], [(1, "early", "09:00:00", "2022-10-02")]]
    for n, actions in enumerate(files):
        rows = [(a, 10, s, "2.7.0", "Feed", "Tap", f"2022-10-01 {t}", f"{day} 00:00:00", None) for a, s, t, day in actions]
        df = spark.createDataFrame(rows, SCHEMA).withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
        df.coalesce(1).write.parquet(f"{root}/in/{n}")
        found = live_ended_sessions(spark, f"{root}/in/*", staff, f"{root}/out", f"{root}/checkpoint")
    assert [(r.session_id, r.n_actions) for r in found.collect()] == [("early", 1)]
    assert not os.path.exists(f"{root}/checkpoint/state")
