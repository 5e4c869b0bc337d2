"""Checks of the stored tables: missing and distinct values, ids that lead nowhere, and client clocks that are hours off."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import whole_seconds


def orphans(rows: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """The ``rows`` as stored whose ``column`` is not null and not among the values of ``known``, a one-column table."""
    targets = known.select(F.col(known.columns[0]).alias("_known")).where("_known IS NOT NULL").distinct()
    return rows.where(F.col(column).isNotNull()).join(targets, F.col(column) == F.col("_known"), "left_anti")


def column_audit(rows: DataFrame, table: str) -> DataFrame:
    """``table_name, column_name, n_rows, n_null, n_distinct`` of every column, in one pass over ``rows``.

    Values are counted as stored before the shuffle, so a frequent value costs one row a task. An empty table has its
    columns too.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in rows.columns]))
    values = rows.select(cells.alias("cell")).groupBy("cell.column_name", "cell.value").agg(F.count(F.lit(1)).alias("n"))
    counts = values.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("n_null"), F.count("value").alias("n_distinct")
    )
    names = rows.sparkSession.createDataFrame([(table, c) for c in rows.columns], "table_name string, column_name string")
    zeros = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_rows", "n_null", "n_distinct")]
    return names.join(counts, "column_name", "left").select("table_name", "column_name", *zeros)


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def correct_clocks(actions: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """``action_id, user_id, session_id, ts, offset_hours, corrected_ts``: client times moved by whole hours where all agree.

    An action points to a number of hours if it was received that long after its time, give or take
    ``tolerance_seconds``. A session's clock is off by the number to which more than half of its timed actions point,
    two at least having a time. Sessions need a user and an id; other actions keep their time. Only the sessions that
    are off are joined back.
    """
    hours = F.floor((whole_seconds("ts", "received_at") + 1800) / 3600).cast("int")
    due = F.col("ts") + F.make_dt_interval(hours=hours)
    slack = F.make_dt_interval(secs=F.lit(tolerance_seconds))
    points = F.when(F.col("received_at").between(due - slack, due + slack), hours)
    timed = actions.where("ts IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL")
    votes = timed.groupBy("user_id", "session_id", points.alias("hours")).agg(F.count(F.lit(1)).alias("n"))
    most = F.max(F.when(F.col("hours").isNotNull(), F.struct("n", "hours")))
    sessions = votes.groupBy("user_id", "session_id").agg(F.sum("n").alias("timed"), most.alias("most"))
    off = sessions.where("timed >= 2 AND 2 * most.n > timed AND most.hours != 0")
    off = off.select("user_id", "session_id", F.col("most.hours").alias("offset_hours"))
    joined = actions.join(off, ["user_id", "session_id"], "left").withColumn("offset_hours", F.coalesce("offset_hours", F.lit(0)))
    corrected = F.col("ts") + F.make_dt_interval(hours=F.col("offset_hours"))
    return joined.select("action_id", "user_id", "session_id", "ts", "offset_hours", corrected.alias("corrected_ts"))
