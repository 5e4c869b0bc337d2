"""How users move towards an invitation: screen patterns before it, and the chance of getting there from each screen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import exact_ratio
from cohortlens.operators.ordering import time_bucket, with_next
from cohortlens.plans.storage import materialize
from cohortlens.spec import SegmentSpec

FLOW_BUCKET_SECONDS = 3600


def first_attempts(kept: DataFrame, spec: SegmentSpec) -> DataFrame:
    """``user_id, attempt``: each user's first attempt with a readable time, as ``(ts, action_id, session_id)``."""
    timed = kept.where(spec.is_attempt() & F.col("ts").isNotNull())
    return timed.groupBy("user_id").agg(F.min(F.struct("ts", "action_id", "session_id")).alias("attempt"))


def attempt_paths(kept: DataFrame, tried: DataFrame, owners: DataFrame, spec: SegmentSpec) -> DataFrame:
    """``user_id, failed, path``: the screens each user of ``tried`` saw in the attempt's session before the attempt.

    Screens are ordered by time and action id, and null ones left out, so a path may be empty. ``failed`` marks users
    who own no event. A path ends at its user's first attempt, so even the catch-all account has a short one.
    """
    attempts = first_attempts(kept, spec).join(tried, "user_id", "left_semi")
    same = kept["session_id"].eqNullSafe(F.col("attempt.session_id"))
    rows = kept.join(attempts, "user_id").where(same & F.col("ts").isNotNull())
    before = rows.where(F.struct("ts", "action_id") < F.struct("attempt.ts", "attempt.action_id")).where("screen_name IS NOT NULL")
    seen = before.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("ts", "action_id", "screen_name"))).alias("rows"))
    owner = owners.select("user_id", F.lit(False).alias("failed"))
    return (
        attempts.join(seen, "user_id", "left")
        .join(owner, "user_id", "left")
        .select("user_id", F.coalesce("failed", F.lit(True)).alias("failed"), F.coalesce("rows.screen_name", F.array().cast("array<string>")).alias("path"))
    )


def frequent_patterns(paths: DataFrame, min_percent: int = 5, longest: int = 4) -> DataFrame:
    """``pattern, n_failed, n_succeeded, share_failed, share_succeeded``: screens seen in order before attempts.

    A path (``failed, path``) holds a pattern if it has its screens in that order, with or without others between.
    Patterns of up to ``longest`` screens held by at least ``min_percent`` per cent of all paths are found by growing
    prefixes: each path keeps what follows the earliest match of a frequent pattern, and every screen found there
    makes it one longer.
    """
    paths = materialize(paths.select("failed", "path"))
    n_failed, n_succeeded = paths.agg(F.count_if("failed"), F.count_if(~F.col("failed"))).first()
    level = paths.select("failed", F.array().cast("array<string>").alias("pattern"), F.col("path").alias("rest"))
    found = []
    for _ in range(longest):
        grown = level.select("failed", "pattern", "rest", F.explode(F.array_distinct("rest")).alias("screen"))
        rest = F.slice("rest", F.array_position("rest", F.col("screen")).cast("int") + 1, F.size("rest"))
        grown = materialize(grown.select("failed", F.concat("pattern", F.array("screen")).alias("pattern"), rest.alias("rest")))
        counts = grown.groupBy("pattern").agg(
            F.count_if("failed").alias("n_failed"), F.count_if(~F.col("failed")).alias("n_succeeded")
        )
        frequent = materialize(counts.where((F.col("n_failed") + F.col("n_succeeded")) * 100 >= min_percent * (n_failed + n_succeeded)))
        found.append(frequent)
        level = grown.join(frequent, "pattern", "left_semi")
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    return rows.select(
        "*",
        exact_ratio("n_failed", F.lit(n_failed), 4).alias("share_failed"),
        exact_ratio("n_succeeded", F.lit(n_succeeded), 4).alias("share_succeeded"),
    )


def screen_moves(kept: DataFrame, spec: SegmentSpec) -> DataFrame:
    """``screen, next, pressed, n``: how often a screen is followed by another before the session's first press.

    Sessions count up to their first press, on any screen, by time and action id. A press (``pressed``) and a session's
    last action have no next screen. Screens are written ``=name``, so that the null one, an empty text, is one too.
    """
    timed = kept.where(F.col("ts").isNotNull()).withColumn("screen", F.coalesce(F.concat(F.lit("="), "screen_name"), F.lit("")))
    timed = timed.select("user_id", "session_id", "ts", "action_id", "screen", F.coalesce(spec.is_press(), F.lit(False)).alias("pressed"))
    press = timed.where("pressed").groupBy("user_id", "session_id").agg(F.min(F.struct("ts", "action_id")).alias("press"))
    press = press.select(F.col("user_id").alias("presser"), F.col("session_id").alias("press_session"), "press")
    same = (F.col("user_id") == F.col("presser")) & F.col("session_id").eqNullSafe(F.col("press_session"))
    until = timed.join(press, same, "left").where(F.col("press").isNull() | (F.struct("ts", "action_id") <= F.col("press")))
    until = until.select(*timed.columns)
    paired = with_next(
        until, ["user_id", "session_id"], [("ts", True), ("action_id", True)], ["screen"], time_bucket("ts", FLOW_BUCKET_SECONDS)
    )
    following = F.when(~F.col("_is_last"), F.col("next_screen"))
    return paired.groupBy("screen", following.alias("next"), "pressed").agg(F.count(F.lit(1)).alias("n"))


def invitation_chances(moves: DataFrame, tolerance: float = 1e-13) -> DataFrame:
    """``screen_name, n_actions, chance``: the chance that a session on a screen still gets to a press.

    Screens form an absorbing Markov chain: a session goes on to the next screen, presses, or ends. Chances of a press
    within 1, 2, 4, ... actions follow from each other by squaring the matrix of moves, until hardly any session could
    go on. The tables multiplied grow with the number of screens, not of actions.
    """
    sizes = materialize(moves.groupBy("screen").agg(F.sum("n").alias("n_actions")))
    shares = moves.join(sizes, "screen").select("screen", "next", "pressed", (F.col("n") / F.col("n_actions")).alias("p"))
    step = materialize(shares.where("NOT pressed AND next IS NOT NULL").groupBy("screen", "next").agg(F.sum("p").alias("p")))
    pressed = shares.groupBy("screen").agg(F.sum(F.when(F.col("pressed"), F.col("p")).otherwise(0.0)).alias("chance"))
    chance = materialize(pressed)
    while True:
        going_on = step.groupBy("screen").agg(F.sum("p").alias("p")).agg(F.max("p")).first()[0]
        if not going_on or going_on < tolerance:
            break
        later = chance.select(F.col("screen").alias("next"), F.col("chance").alias("then"))
        gained = step.join(later, "next").groupBy("screen").agg(F.sum(F.col("p") * F.col("then")).alias("more"))
        chance = materialize(chance.join(gained, "screen", "left").select("screen", (F.col("chance") + F.coalesce("more", F.lit(0.0))).alias("chance")))
        onward = step.select(F.col("screen").alias("next"), F.col("next").alias("far"), F.col("p").alias("q"))
        twice = step.join(onward, "next").groupBy("screen", F.col("far").alias("next")).agg(F.sum(F.col("p") * F.col("q")).alias("p"))
        step = materialize(twice)
    name = F.when(F.col("screen") != "", F.substr("screen", F.lit(2)))
    return chance.join(sizes, "screen").select(name.alias("screen_name"), "n_actions", F.least("chance", F.lit(1.0)).alias("chance"))
