"""Sessions reported as they end, while actions keep arriving.

A session has ended once any user's action is more than ``idle_minutes`` later
than the session's own last one. Whether it has ended therefore depends on all
users' actions: a session ends though its user sends nothing more, and late
actions may revise a reported session or open it again.

Each micro-batch only appends its typed actions to a table; nothing earlier is
read or rewritten, and the stream keeps no state beyond the files it has read.
``current_ended_sessions`` folds redelivered copies however late they came, adds
the actions up and lists the sessions that have ended by now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import whole_minutes
from cohortlens.operators import actions as A
from cohortlens.plans.batches import stored_rows
from cohortlens.sources.tables import USER_ACTIONS_SCHEMA
from cohortlens.spec import DEFAULT_SPEC, SegmentSpec
from cohortlens.streaming.live import file_stream, run

PARTS_SCHEMA = (
    "action_id bigint, received_at timestamp_ntz, user_id bigint, session_id string, app_version string, "
    "screen_name string, interaction string, ts timestamp_ntz, counts boolean, pressed boolean"
)
SESSION = ["user_id", "session_id"]


def current_ended_sessions(spark: SparkSession, root: str, idle_minutes: int = 30) -> DataFrame:
    """``user_id, session_id, first_ts, last_ts, minutes, n_actions, has_attempt`` of the sessions that have ended by now.

    A null session id is a session of its own for each user. An action counts
    with the values of its earliest delivery, by the rule of ``fold_copies``, so
    micro-batches written twice and files read again change nothing.
    """
    stored = A.copies_together(stored_rows(spark, root, PARTS_SCHEMA))
    first = F.min(F.struct("received_at", *A.ACTION_FIELDS, "ts", "counts", "pressed")).alias("action")
    actions = stored.groupBy("action_id").agg(first).select("action.*").where("counts")
    sessions = actions.groupBy(*SESSION).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).cast("long").alias("n_actions"),
        F.bool_or("pressed").alias("has_attempt"),
    )
    now = actions.agg(F.max("ts").alias("now"))  # one row
    idle = F.make_dt_interval(mins=F.lit(idle_minutes))
    ended = sessions.join(now, F.col("last_ts") + idle < F.col("now"))
    minutes = whole_minutes("first_ts", "last_ts").alias("minutes")
    return ended.select(*SESSION, "first_ts", "last_ts", minutes, "n_actions", "has_attempt")


def live_ended_sessions(
    spark: SparkSession,
    actions_source: str,
    staff: DataFrame,
    out_root: str,
    checkpoint: str,
    idle_minutes: int = 30,
    spec: SegmentSpec = DEFAULT_SPEC,
    **run_args,
) -> DataFrame:
    """Keep the ended sessions current as action files arrive, in any order; return them.

    Actions of accounts that are internal when they arrive and those without a
    readable client time do not count.
    """
    raw = file_stream(spark, actions_source, USER_ACTIONS_SCHEMA, run_args.pop("files_per_batch", None))
    internal = A.internal_accounts(staff, spec).distinct().withColumn("internal", F.lit(True))
    counts = F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("internal").isNull()
    pressed = F.coalesce(spec.is_press(), F.lit(False))

    def add(batch: DataFrame, batch_id: int) -> None:
        marked = batch.join(internal, "user_id", "left").select(*A.TYPED_COLUMNS, counts.alias("counts"), pressed.alias("pressed"))
        marked.write.mode("append").parquet(out_root)

    run(A.type_actions(raw).writeStream.foreachBatch(add), checkpoint, **run_args)
    return current_ended_sessions(spark, out_root, idle_minutes)
