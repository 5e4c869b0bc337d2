"""Jobs that write tables: ingesting the raw files, the session table, quarantine, batch merges and the report.

Each job takes ``(spark, folder)``, where ``folder`` holds the raw tables as
``<name>.parquet``, writes its output under a new run folder inside the
session's shared checkpoint folder, and returns the written table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import actions as A
from cohortlens.operators import checks as CK
from cohortlens.operators import churn as CH
from cohortlens.operators import activity as M
from cohortlens.operators import referrals as RF
from cohortlens.operators import reports as R
from cohortlens.operators import screens as SC
from cohortlens.operators import segments as S
from cohortlens.operators import sessions as SS
from cohortlens.plans.batches import ActionTable, folded_schema
from cohortlens.plans.ingested import write_typed_actions
from cohortlens.plans.inputs import Inputs
from cohortlens.plans.storage import materialize, run_folder, write_table
from cohortlens.sources import read_table
from cohortlens.sources.tables import SCHEMAS
from cohortlens.spec import DEFAULT_SPEC


def ingest_user_actions(spark: SparkSession, folder: str) -> DataFrame:
    """The typed action table written by ``write_typed_actions``, read back."""
    path = write_typed_actions(spark, folder)
    return spark.read.schema(folded_schema()).parquet(path)


def ingest_owned_events(spark: SparkSession, folder: str) -> DataFrame:
    """Fold exact copies of owned events and write the outcome table and the distinct owner list."""
    out = run_folder(spark, "owned_events")
    raw = read_table(spark, f"{folder.rstrip('/')}/owned_events.parquet", "owned_events")
    events = write_table(A.fold_owned_events(raw), f"{out}/events")
    write_table(A.event_owners(events), f"{out}/owners")
    return events


def quarantine_bad_times(spark: SparkSession, folder: str) -> DataFrame:
    """Write the actions whose client time cannot be read, with the text as stored, to their own folder."""
    raw = Inputs.load(spark, folder).tables.user_actions
    return write_table(A.bad_time_actions(raw), run_folder(spark, "quarantined_actions"))


def session_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Write one row per kept user and session, partitioned by the date of the session's first time."""
    i = Inputs.load(spark, folder)
    facts = SS.session_facts(i.actions, i.spec).withColumn("first_date", F.col("first_ts").cast("date"))
    written = write_table(facts, run_folder(spark, "session_facts"), partition_by=["first_date"])
    return written.drop("first_date")


def merge_action_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the raw log into a typed table one receipt month at a time, merging the first month twice.

    The repeated merge adds only rows that the table holds already, so the result
    equals a single ingest of the whole log.
    """
    raw = Inputs.load(spark, folder).tables.user_actions
    first, last = raw.agg(F.min("received_at"), F.max("received_at")).first()
    months = month_starts(first, last) if first else []
    table = ActionTable(run_folder(spark, "merged_actions"))
    for start, end in [*months, *months[:1]]:
        received = raw.where((F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(end)))
        table.merge(received, F.lit(f"received-{start:%Y-%m}"))
    return table.read(spark)


def month_starts(first: dt.datetime, last: dt.datetime) -> list[tuple[dt.datetime, dt.datetime]]:
    """Start and end of every month from that of ``first`` to that of ``last``."""
    starts = [dt.datetime(n // 12, n % 12 + 1, 1) for n in range(first.year * 12 + first.month - 1, last.year * 12 + last.month + 1)]
    return list(zip(starts, starts[1:]))


def referral_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Length and end of each user's chain of inviters."""
    return RF.referral_depth(Inputs.load(spark, folder).tables.app_users)


def inviter_reach(spark: SparkSession, folder: str) -> DataFrame:
    """The users each inviter brought in, directly and through those users' own invitations."""
    i = Inputs.load(spark, folder)
    return RF.inviter_reach(i.tables.app_users, i.owners)


def correct_client_clocks(spark: SparkSession, folder: str) -> DataFrame:
    """Write every action with its time set right where its session's client clock was whole hours off."""
    return write_table(CK.correct_clocks(Inputs.load(spark, folder).folded), run_folder(spark, "corrected_actions"))


def audit_usage_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing, distinct and dangling values in every column of the five tables, and write the dangling rows."""
    t, out = Inputs.load(spark, folder).tables, run_folder(spark, "table_audit")
    people = t.app_users.select("user_id").unionByName(t.staff_accounts.select("user_id"))
    leads = {
        ("user_actions", "user_id"): people,
        ("owned_events", "owner_id"): people,
        ("app_users", "invited_by"): people,
        ("user_actions", "app_version"): t.app_releases.select("app_version"),
    }
    counts = []
    for (table, column), known in leads.items():
        lost = write_table(CK.orphans(t.table(table), column, known), f"{out}/orphans/{table}.{column}")
        counts.append((table, column, lost.count()))
    found = spark.createDataFrame(counts, "table_name string, column_name string, n_orphans bigint")
    return CK.union_all([CK.column_audit(t.table(name), name) for name in SCHEMAS]).join(found, ["table_name", "column_name"], "left")


REPORT_ANSWERS = (
    "first_session_attempt_count",
    "session_count_shares",
    "mean_session_gap_days",
    "attempt_session_durations",
    "exit_screen_counts",
    "top_screen_counts",
    "last_interactions",
    "attempt_time_share",
)


def failed_attempt_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the segment once, write it, and write the eight answers about it beside it.

    Returns ``answer, path, n_rows``: one row per written answer. The four
    session-time answers leave out the catch-all account as well.
    """
    out = run_folder(spark, "failed_attempt_report")
    i = Inputs.load(spark, folder)
    j = i.with_spec(DEFAULT_SPEC.without_catch_all())
    segment = write_table(i.segment, f"{out}/segment")
    # Segment users' rows are saved once; only presses under first sessions and session durations need other users'.
    saved = write_table(SS.segment_rows(i.kept, segment), f"{out}/segment_rows")
    rest = j.without_internal(saved)
    actions = materialize(SC.in_version_actions(saved, segment, i.spec))
    attempt_ids = SS.attempt_sessions(rest, segment, j.spec)
    durations = materialize(SS.attempt_session_durations(j.kept, attempt_ids))
    answers = {
        "first_session_attempt_count": SS.first_session_attempt_count(
            i.typed, SS.first_sessions(saved, segment), i.spec
        ),
        "session_count_shares": SS.session_count_shares(saved, segment, i.spec),
        "mean_session_gap_days": SS.mean_gap_days(SS.session_gaps(saved, segment, i.spec)),
        "attempt_session_durations": durations.select("user_id", "minutes"),
        "exit_screen_counts": SC.exit_screen_counts(actions),
        "top_screen_counts": SC.top_screen_counts(actions),
        "last_interactions": R.last_interactions(actions),
        "attempt_time_share": SS.attempt_time_share(durations, SS.user_total_minutes(rest, segment)),
    }
    rows = []
    for name in REPORT_ANSWERS:
        path = f"{out}/{name}"
        n = write_table(answers[name], path).count()
        rows.append((name, path, n))
    return spark.createDataFrame(rows, "answer string, path string, n_rows bigint")


def default_rules() -> list:
    """The rules ``rule_segments`` applies when the caller gives none, in order."""
    return [
        ("failed_attempt", F.col("in_segment")),
        ("owner", F.col("owns_event")),
        ("never_active", F.col("n_actions") == 0),
        ("one_session", F.col("n_sessions") <= 1),
        ("frequent", F.col("active_days") >= 10),
        ("attempted", F.col("n_attempts") > 0),
        ("invited", F.col("invited_by").isNotNull()),
    ]


def rule_segments(spark: SparkSession, folder: str, rules=None) -> DataFrame:
    """Label every user (kept users with actions and registered users) with the first matching rule, else ``other``.

    Rules are ``(name, predicate)`` pairs over the per-user activity profile
    joined with the user's registration (``platform``, ``country``,
    ``invited_by``, ``signed_up_at``); users without actions have zero counts
    and false flags. ``default_rules()`` apply when none are given.
    """
    i = Inputs.load(spark, folder)
    profile = M.user_activity_profile(i.actions, i.owners, i.segment, i.spec)
    registered = i.tables.app_users.select("user_id", "platform", "country", "invited_by", "signed_up_at")
    internal = A.internal_accounts(i.tables.staff_accounts, i.spec)
    users = profile.select("user_id").unionByName(registered.select("user_id")).distinct()
    users = users.join(internal, "user_id", "left_anti")
    features = users.join(profile, "user_id", "left").join(registered, "user_id", "left").select(
        "user_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["n_actions", "n_sessions", "n_attempts", "active_days"]],
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ["owns_event", "in_segment"]],
        "first_ts", "last_ts", "platform", "country", "invited_by", "signed_up_at",
    )
    return S.user_segments(features, default_rules() if rules is None else rules)


CHURN_CUTOFF = dt.date(2022, 12, 1)


def churn_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each kept user (but the catch-all account) for not coming back from December on.

    Learned at the November cutoff from whether users returned in November,
    then applied to activity before December.
    """
    i = Inputs.load(spark, folder)
    return CH.churn_scores(i.actions, i.tables.owned_events, CHURN_CUTOFF, i.spec)


def behaviour_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Seven k-means clusters of kept users, without the catch-all account, over features of the whole log."""
    i = Inputs.load(spark, folder)
    last = i.kept.agg(F.max("ts")).first()[0]
    cutoff = (last.date() if last else dt.date.today()) + dt.timedelta(days=1)
    return CH.behaviour_clusters(CH.cluster_features(i.actions, i.tables.owned_events, cutoff, i.spec), k=7)
