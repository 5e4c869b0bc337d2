"""The typed action table: one row per action, written once and read by every report that counts actions."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import actions as A
from cohortlens.plans.storage import checkpoint_root, run_folder, write_table
from cohortlens.sources import read_table


def raw_actions_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/user_actions.parquet"


def write_typed_actions(spark: SparkSession, folder: str) -> str:
    """Type and fold the raw action files into one row per ``action_id``; return the typed table's folder.

    Writes ``actions/`` (the typed table) and ``bad_time_count/`` (one row:
    ``n_actions, n_bad_times``) in one run folder. Copies are folded session by
    session. Should copies of an action differ in user, session or day, their rows
    are folded once more, and the typed table is ``merged_actions/``.
    """
    out = run_folder(spark, "user_actions")
    raw = read_table(spark, raw_actions_path(folder), "user_actions")
    path = f"{out}/actions"
    typed = write_table(A.fold_copies(A.sessions_together(A.type_actions(raw)), "_home"), path)
    in_parts = write_table(A.actions_in_parts(typed), f"{out}/actions_in_parts")
    if not in_parts.isEmpty():
        path = f"{out}/merged_actions"
        typed = write_table(A.fold_parts(typed, in_parts), path)
    counts = typed.agg(
        F.count(F.lit(1)).cast("long").alias("n_actions"),
        F.count_if(F.col("ts").isNull()).cast("long").alias("n_bad_times"),
    )
    write_table(counts, f"{out}/bad_time_count")
    return path


def _state_of_files(files: DataFrame) -> str:
    """A name for the present state of some files, by their paths, sizes and times of change."""
    one = F.xxhash64("path", "length", "modificationTime")
    n, total, mixed = files.agg(F.count(F.lit(1)), F.sum("length"), F.bit_xor(one)).first()
    return f"{n}-{total or 0}-{(mixed or 0) & (1 << 64) - 1:016x}"


def typed_actions(spark: SparkSession, folder: str) -> str:
    """Folder of the typed table of the raw actions in ``folder``, written now unless it was for the same files.

    Where a typed table lies is noted beside it once it is complete, under the
    state of the raw files it was made from. New or changed files give another
    state and so another table.
    """
    files = spark.read.format("binaryFile").load(raw_actions_path(folder))
    note = f"{checkpoint_root(spark)}/cohortlens/typed_actions/{_state_of_files(files)}"
    try:
        known = spark.read.schema("path string").parquet(note).first()
    except AnalysisException:  # nothing noted yet
        known = None
    if known:
        return known.path
    path = write_typed_actions(spark, folder)
    spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("append").parquet(note)
    return path
