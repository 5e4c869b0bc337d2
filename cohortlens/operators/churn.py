"""Churn scores and behavioural clusters from per-user activity features.

Features for a cutoff use only rows with a client time before it, so a score
never looks at the period it predicts. The churn model is learned on an
earlier cutoff, whose label (no activity in the month after it) is itself
dated before the scoring cutoff, then applied to features at the scoring
cutoff. Both the features and the models (Spark ML logistic regression and
k-means) are distributed: one aggregate by user, then iterative passes over
the feature rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import wall_clock, whole_hours
from cohortlens.plans.storage import materialize
from cohortlens.spec import SegmentSpec

FEATURES = [
    "days_since_last",
    "days_since_first",
    "log_actions",
    "log_sessions",
    "active_days",
    "active_days_last_7",
    "active_days_last_30",
    "log_actions_last_14",
    "n_attempts",
    "owns_event",
]


def activity_features(actions: DataFrame, owned_events: DataFrame, cutoff: dt.date, spec: SegmentSpec) -> DataFrame:
    """One row per user with a timed row before ``cutoff``: ``user_id`` and the ``FEATURES`` as doubles.

    ``actions`` holds one row per action. A user's days are few, so they are gathered in a set and counted from it.
    """
    at = wall_clock(cutoff)
    before = actions.where(F.col("ts").isNotNull() & (F.col("ts") < at))
    back = F.datediff(at.cast("date"), F.col("ts").cast("date")).alias("back")
    days = before.groupBy("user_id", "session_id", back).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(spec.is_press()).alias("pressed"),
    )
    sessions = days.groupBy("user_id", "session_id").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("n").alias("n"),
        F.sum("pressed").alias("pressed"),
        F.sum(F.when(F.col("back") <= 14, F.col("n")).otherwise(0)).alias("recent"),
        F.collect_set("back").alias("days"),
    )
    active = F.array_distinct(F.flatten(F.collect_set("days")))

    def within(n: int):
        return F.size(F.filter("days", lambda d: d <= n)).cast("double")

    per_user = sessions.groupBy("user_id").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("n").alias("n_actions"),
        F.count("session_id").alias("n_sessions"),
        F.sum("recent").alias("n_actions_last_14"),
        F.sum("pressed").alias("n_attempts"),
        active.alias("days"),
    )
    owners = (
        owned_events.where(F.col("owner_id").isNotNull() & (F.col("created_at") < at))
        .select(F.col("owner_id").alias("user_id"))
        .distinct()
        .withColumn("owns_event", F.lit(1.0))
    )
    return per_user.join(owners, "user_id", "left").select(
        "user_id",
        (whole_hours("last_ts", at) / 24.0).alias("days_since_last"),
        (whole_hours("first_ts", at) / 24.0).alias("days_since_first"),
        F.log1p("n_actions").alias("log_actions"),
        F.log1p("n_sessions").alias("log_sessions"),
        F.size("days").cast("double").alias("active_days"),
        within(7).alias("active_days_last_7"),
        within(30).alias("active_days_last_30"),
        F.log1p("n_actions_last_14").alias("log_actions_last_14"),
        F.col("n_attempts").cast("double").alias("n_attempts"),
        F.coalesce("owns_event", F.lit(0.0)).alias("owns_event"),
    )


def not_back_label(kept: DataFrame, users: DataFrame, start: dt.date, end: dt.date | None) -> DataFrame:
    """``users`` with ``label`` 1.0 when they have no timed row from ``start`` up to ``end`` (open if None)."""
    lo = wall_clock(start)
    back = kept.where(F.col("ts") >= lo)
    if end is not None:
        back = back.where(F.col("ts") < wall_clock(end))
    seen = back.select("user_id").distinct().withColumn("seen", F.lit(1))
    return users.join(seen, "user_id", "left").withColumn(
        "label", F.when(F.col("seen").isNull(), 1.0).otherwise(0.0)
    ).drop("seen")


def _month_before(d: dt.date) -> dt.date:
    return (d.replace(day=1) - dt.timedelta(days=1)).replace(day=1)


def churn_scores(
    actions: DataFrame, owned_events: DataFrame, cutoff: dt.date, spec: SegmentSpec, leave_out: list[int] = (0,)
) -> DataFrame:
    """``user_id, score``: chance of no timed row on or after ``cutoff``, for users active before it.

    The model is trained at the cutoff one month earlier, labelled by whether
    the user came back within that month; every training row is dated before
    ``cutoff``. The features are written before the passes that fit on them.
    """
    train_cut = _month_before(cutoff)
    actions = actions.where(~F.col("user_id").isin(list(leave_out)))
    train = not_back_label(actions.where(F.col("ts") < wall_clock(cutoff)),
                           activity_features(actions, owned_events, train_cut, spec), train_cut, cutoff)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    )
    model = pipeline.fit(materialize(train))
    scored = model.transform(activity_features(actions, owned_events, cutoff, spec))
    return scored.select("user_id", vector_to_array("probability")[1].alias("score"))


SCREEN_FEATURES = ["attempt_screen_share", "distinct_screens", "mean_session_actions"]


def screen_features(actions: DataFrame, spec: SegmentSpec) -> DataFrame:
    """``user_id`` with the share of actions on the attempt screen, distinct screens and actions per session."""
    return actions.groupBy("user_id").agg(
        (F.count_if(F.col("screen_name") == spec.screen) / F.count(F.lit(1))).alias("attempt_screen_share"),
        F.count_distinct("screen_name").cast("double").alias("distinct_screens"),
        (F.count(F.lit(1)) / F.greatest(F.count_distinct("session_id"), F.lit(1))).alias("mean_session_actions"),
    )


def cluster_features(
    actions: DataFrame, owned_events: DataFrame, cutoff: dt.date, spec: SegmentSpec, leave_out: list[int] = (0,)
) -> DataFrame:
    """Activity and screen features of every user but those left out, written once.

    Users without a readable time get zero counts and the longest absence found
    among the others. Counts that a few users push very high enter as logarithms.
    """
    actions = actions.where(~F.col("user_id").isin(list(leave_out)))
    rows = screen_features(actions, spec).join(activity_features(actions, owned_events, cutoff, spec), "user_id", "left")
    rows = materialize(rows.withColumns({c: F.log1p(c) for c in ("n_attempts", "distinct_screens", "mean_session_actions")}))
    absent = ["days_since_last", "days_since_first"]
    longest = rows.agg(*[F.coalesce(F.max(c), F.lit(0.0)).alias(c) for c in absent]).first().asDict()
    return rows.fillna(longest).fillna(0.0)


def behaviour_clusters(features: DataFrame, k: int = 7, seed: int = 7) -> DataFrame:
    """``user_id, cluster``: k-means over the standardised feature columns; clusters numbered 0 to k-1."""
    columns = [c for c in features.columns if c != "user_id"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=columns, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", k=k, seed=seed, predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(features)
    return model.transform(features).select("user_id", F.col("cluster").cast("int").alias("cluster"))
