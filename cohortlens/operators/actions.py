"""Typing the raw action log, folding redelivered copies and leaving out internal accounts.

The raw log keeps every delivery of an action: exact copies and later
redeliveries share an ``action_id`` and normally agree in every column but
``received_at``. Whatever counts actions folds copies with ``fold_copies``,
which takes the earliest delivery, so each action counts once even where its
copies disagree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import parse_client_time
from cohortlens.spec import SegmentSpec

ACTION_FIELDS = ["user_id", "session_id", "app_version", "screen_name", "interaction"]
NORMALIZED_COLUMNS = [*ACTION_FIELDS, "ts"]
TYPED_COLUMNS = ["action_id", *ACTION_FIELDS, "ts", "received_at"]
FOLDED_COLUMNS = ["action_id", *ACTION_FIELDS, "ts", "received_at", "n_copies"]

CATCH_ALL_KIND = "catch_all"
IDS_A_TASK = 500_000


def type_actions(raw: DataFrame, *more: Column) -> DataFrame:
    """One row per stored row: text columns as stored, ``created_at`` parsed to ``ts``, and ``more`` columns of ``raw``."""
    return raw.select(
        "action_id", *ACTION_FIELDS, parse_client_time(F.col("created_at")).alias("ts"), "received_at", *more
    )


def normalize_actions(raw: DataFrame) -> DataFrame:
    """The typed log without ids: ``user_id, session_id, app_version, screen_name, interaction, ts``."""
    return type_actions(raw).select(*NORMALIZED_COLUMNS)


def copies_together(typed: DataFrame) -> DataFrame:
    """The rows with all copies of an action in one task.

    Few actions have copies, so folding or counting before the shuffle would
    sort or hash the whole log without making it smaller.
    """
    return typed.repartition("action_id")


def sessions_together(typed: DataFrame) -> DataFrame:
    """The rows with each day of a user's session in one task, under a number ``_home``; without a session id, each action.

    Equal rows meet as well, and so do copies of an action that differ only in when they were received. Rows of a
    session repeat most of their text, so keeping them side by side makes what is shuffled and written much smaller.
    """
    session = F.coalesce("session_id", F.col("action_id").cast("string"))
    return typed.withColumn("_home", F.xxhash64("user_id", session, F.col("ts").cast("date"))).repartition("_home")


def actions_in_parts(folded: DataFrame) -> DataFrame:
    """``action_id`` of every action with more than one row.

    Ids take so few bytes in a shuffle that many millions would be gathered in one task, whose memory would grow with
    the table. So their number sets how many tasks there are. ``folded`` is read twice.
    """
    ids = folded.select("action_id")
    tasks = ids.count() // IDS_A_TASK + 1
    return ids.repartition(tasks, "action_id").groupBy("action_id").count().where("count > 1").select("action_id")


def fold_parts(folded: DataFrame, in_parts: DataFrame) -> DataFrame:
    """One row per ``action_id``, given the few actions that have more than one."""
    whole = folded.join(in_parts, "action_id", "left_anti")
    return whole.unionByName(fold_copies(folded.join(in_parts, "action_id", "left_semi")))


def fold_copies(typed: DataFrame, *within: str) -> DataFrame:
    """One row per ``action_id``: its values, the earliest ``received_at`` and ``n_copies`` stored rows.

    With columns ``within``, only copies that are equal in them are folded.

    Copies normally agree in every column but ``received_at``. Should they
    not, the values of the earliest delivery win (then the least values, NULLs
    first), so the fold is deterministic and the same in any batch order.
    ``typed`` may already carry ``n_copies`` (a folded table); counts are then summed.
    """
    copies = F.col("n_copies") if "n_copies" in typed.columns else F.lit(1).cast("long")
    first = F.min(F.struct("received_at", *ACTION_FIELDS, "ts")).alias("first")
    folded = typed.groupBy(*within, "action_id").agg(first, F.sum(copies).cast("long").alias("n_copies"))
    return folded.select("action_id", *[F.col(f"first.{c}").alias(c) for c in [*ACTION_FIELDS, "ts", "received_at"]],
                         "n_copies").select(*FOLDED_COLUMNS)


def internal_accounts(staff: DataFrame, spec: SegmentSpec) -> DataFrame:
    """Ids to leave out: every staff account, except the catch-all unless ``spec.drop_catch_all``."""
    listed = staff if spec.drop_catch_all else staff.where(F.col("kind") != CATCH_ALL_KIND)
    return listed.select("user_id").where(F.col("user_id").isNotNull())


def exclude_internal(typed: DataFrame, staff: DataFrame, spec: SegmentSpec) -> DataFrame:
    """Rows with a user that is not an internal account. Copies stay.

    The planner broadcasts the staff list while its table is small.
    """
    return typed.where(F.col("user_id").isNotNull()).join(internal_accounts(staff, spec), "user_id", "left_anti")


def kept_actions(raw: DataFrame, staff: DataFrame, spec: SegmentSpec) -> DataFrame:
    """Typed rows of non-internal users (with ``action_id`` and ``received_at``)."""
    return exclude_internal(type_actions(raw), staff, spec)


def bad_time_actions(raw: DataFrame) -> DataFrame:
    """One row per action whose client time cannot be read: ``action_id, user_id, created_at`` as stored."""
    parsed = raw.select("action_id", "user_id", "created_at", parse_client_time(F.col("created_at")).alias("ts"))
    return parsed.where(F.col("ts").isNull()).dropDuplicates(["action_id"]).select(
        "action_id", "user_id", "created_at"
    )


def fold_owned_events(raw: DataFrame) -> DataFrame:
    """One row per ``event_id``; copies agree in every column."""
    return raw.dropDuplicates(["event_id"]).select("event_id", "owner_id", "title", "status", "created_at")


def event_owners(owned_events: DataFrame) -> DataFrame:
    """Distinct non-null ``owner_id`` values, as ``user_id``."""
    return (
        owned_events.where(F.col("owner_id").isNotNull())
        .select(F.col("owner_id").alias("user_id"))
        .distinct()
    )
