"""Whether something broke, and what failing does: shifts of the failure rate, and failed users beside successful ones."""

from __future__ import annotations

from math import log

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import exact_ratio
from cohortlens.operators.journeys import first_attempts
from cohortlens.plans.storage import materialize
from cohortlens.spec import SegmentSpec

#: Width of the cells of the score scale in which one successful user stands for all.
SCORE_CELL = 0.00005


def steady_runs(counts: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Split days into runs of one failure rate each; gives every run's first and last day number.

    ``counts`` has the users and failed users of each day. A run costs twice its negative log likelihood, and
    ``2 ln(days)`` more for being one; the split of least cost is found from the first day on.
    """
    n, k = (np.concatenate([[0], np.cumsum(c)]) for c in zip(*counts)) if counts else (np.zeros(1), np.zeros(1))
    best, start = np.zeros(len(n)), np.zeros(len(n), int)
    for end in range(1, len(n)):
        users, failed = n[end] - n[:end], k[end] - k[:end]
        with np.errstate(divide="ignore", invalid="ignore"):
            fit = np.where(failed > 0, failed * np.log(failed / users), 0.0)
            fit += np.where(failed < users, (users - failed) * np.log((users - failed) / users), 0.0)
        cost = best[:end] + 2 * log(len(counts)) - 2 * fit
        start[end] = int(np.argmin(cost))
        best[end] = cost[start[end]]
    runs, end = [], len(counts)
    while end:
        runs.append((int(start[end]), end - 1))
        end = int(start[end])
    return runs[::-1]


def failure_rate_shifts(kept: DataFrame, owners: DataFrame, releases: DataFrame, spec: SegmentSpec) -> DataFrame:
    """``first_day, last_day, n_users, n_failed, share, last_release``: stretches of days with one failure rate each.

    Every user counts on the day of their first press on the attempt screen, in any version, and failed if they own no
    event. Only the counts of each day go to the driver, a few hundred a year.
    """
    presses = kept.where((F.col("screen_name") == spec.screen) & spec.is_press() & F.col("ts").isNotNull())
    first = presses.groupBy("user_id").agg(F.min("ts").cast("date").alias("day"))
    flagged = first.join(owners.select("user_id", F.lit(True).alias("owner")), "user_id", "left")
    days = flagged.groupBy("day").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("owner").isNull()).alias("k")).orderBy("day").collect()
    runs = [
        (days[a].day, days[b].day, sum(d.n for d in days[a : b + 1]), sum(d.k for d in days[a : b + 1]))
        for a, b in steady_runs([(d.n, d.k) for d in days])
    ]
    found = kept.sparkSession.createDataFrame(runs, "first_day date, last_day date, n_users bigint, n_failed bigint")
    before = found.select("first_day").join(releases, F.col("released_at").cast("date") <= F.col("first_day"))
    last = before.groupBy("first_day").agg(F.max("released_at").alias("released_at"))
    named = before.join(last, ["first_day", "released_at"]).groupBy("first_day").agg(F.min("app_version").alias("last_release"))
    return found.join(named, "first_day", "left").select(
        "first_day", "last_day", "n_users", "n_failed", exact_ratio("n_failed", "n_users", 4).alias("share"), "last_release"
    )


def attempt_histories(kept: DataFrame, tried: DataFrame, owners: DataFrame, users: DataFrame, spec: SegmentSpec) -> DataFrame:
    """``user_id, failed, features, came_back`` of each user of ``tried``: what they were like before their first attempt.

    The features are the logarithms of one plus their actions and active days before it, and whether they are on ios
    or android. ``came_back`` tells of actions on a later day than the attempt's.
    """
    attempts = first_attempts(kept, spec).join(tried, "user_id", "left_semi").select("user_id", F.col("attempt.ts").alias("at"))
    rows = kept.where(F.col("ts").isNotNull()).select("user_id", "ts").join(attempts, "user_id")
    days = rows.groupBy("user_id", "at", F.col("ts").cast("date").alias("day")).agg(F.count_if(F.col("ts") < F.col("at")).alias("n"))
    past = days.groupBy("user_id").agg(
        F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("d"), F.bool_or(F.col("day") > F.col("at").cast("date")).alias("came_back")
    )
    platform = [F.coalesce((F.col("platform") == p).cast("double"), F.lit(0.0)) for p in ("ios", "android")]
    return (
        past.join(users.select("user_id", "platform"), "user_id", "left")
        .join(owners.select("user_id", F.lit(True).alias("owner")), "user_id", "left")
        .select("user_id", F.col("owner").isNull().alias("failed"), F.array(F.log1p("n"), F.log1p("d"), *platform).alias("features"), "came_back")
    )


def match_failed_users(histories: DataFrame) -> DataFrame:
    """``user_id, score, match_id, match_score, came_back, match_came_back``: each failed user with a successful one.

    ``score`` is the chance of failing, by a logistic model of the features with half the squared weights as penalty.
    The match has a score as near as any to within 0.0001 and may serve several failed users. Matches are looked up
    in cells of the score scale, each with one successful user, so their table has a fixed greatest size. Without
    successful users there are no rows.
    """
    rows = materialize(histories.select("*", F.col("failed").cast("double").alias("label"), array_to_vector("features").alias("x")))
    n, failed = rows.agg(F.count(F.lit(1)), F.count_if("failed")).first()
    scored = rows.withColumn("score", F.lit(1.0))
    if 0 < failed < n:
        model = LogisticRegression(featuresCol="x", regParam=1 / n, standardization=False, maxIter=500, tol=1e-12).fit(rows)
        z = sum((F.col("features")[i] * float(w) for i, w in enumerate(model.coefficients)), F.lit(float(model.intercept)))
        scored = rows.withColumn("score", 1 / (1 + F.exp(-z)))
    scored = scored.withColumn("cell", F.floor(F.col("score") / SCORE_CELL))
    match = F.struct("score", "user_id", "came_back")
    cells = scored.where("NOT failed").groupBy("cell").agg(F.min(match).alias("own"))
    by_cell = Window.orderBy("cell")  # at most one row a cell of the scale
    marked = scored.where("failed").select("cell").distinct().join(cells, "cell", "full")
    around = marked.select(
        "cell",
        F.last("own", ignorenulls=True).over(by_cell.rowsBetween(Window.unboundedPreceding, -1)).alias("below"),
        "own",
        F.first("own", ignorenulls=True).over(by_cell.rowsBetween(1, Window.unboundedFollowing)).alias("above"),
    )
    away = [F.when(F.col(c).isNotNull(), F.struct(F.abs(F.col(c)["score"] - F.col("score")).alias("away"), F.col(c).alias("match"))) for c in ("below", "own", "above")]
    nearest = scored.where("failed").join(around, "cell").withColumn("near", F.least(*away)["match"]).where("near IS NOT NULL")
    return nearest.select(
        "user_id", "score", F.col("near.user_id").alias("match_id"), F.col("near.score").alias("match_score"),
        "came_back", F.col("near.came_back").alias("match_came_back"),
    )
