"""Why invitations fail: factors shared by the users concerned, and names that exact matching misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import exact_ratio
from cohortlens.spec import SegmentSpec


def failed_attempt_causes(
    attempt_users: DataFrame, segment: DataFrame, raw: DataFrame, app_users: DataFrame, spec: SegmentSpec
) -> DataFrame:
    """``factor, value, n_users, n_failed, share``: of the users who tried to invite, how many failed, by factor.

    Factors are ``platform`` and ``country`` as registered, ``client_error``
    (some row of the user reports an error) and ``net`` (each network named in
    the user's presses, null if none is). ``raw`` holds the stored rows with
    their JSON ``details``; anything but a JSON object says nothing.
    """
    failed = segment.select("user_id", F.lit(True).alias("failed"))
    users = attempt_users.join(failed, "user_id", "left").select("user_id", F.coalesce("failed", F.lit(False)).alias("failed"))
    details = F.when(F.json_object_keys("details").isNotNull(), F.col("details"))
    told = raw.join(attempt_users, "user_id", "left_semi").groupBy("user_id").agg(
        F.bool_or(F.get_json_object(details, "$.error").isNotNull()).alias("error"),
        F.collect_set(F.when(spec.is_press(), F.get_json_object(details, "$.net"))).alias("nets"),
    )
    known = users.join(told, "user_id", "left").join(app_users.select("user_id", "platform", "country"), "user_id", "left")

    def values(name: str, found):
        return F.transform(found, lambda v: F.struct(F.lit(name).alias("factor"), v.alias("value")))

    nothing = F.array(F.lit(None).cast("string"))
    factors = F.concat(
        values("platform", F.array("platform")),
        values("country", F.array("country")),
        values("client_error", F.array(F.when(F.col("error"), "yes").otherwise("no"))),
        values("net", F.when(F.size("nets") > 0, F.col("nets")).otherwise(nothing)),
    )
    counts = known.select("failed", F.inline(factors)).groupBy("factor", "value").agg(
        F.count(F.lit(1)).alias("n_users"), F.count_if("failed").alias("n_failed")
    )
    return counts.withColumn("share", exact_ratio("n_failed", "n_users", 4))


def name_variants(actions: DataFrame, columns: tuple[str, ...] = ("screen_name", "interaction", "app_version")) -> DataFrame:
    """``column_name, value, usual_value, n_actions, n_users``: spellings that differ from the usual one in case or blanks.

    ``actions`` holds one row per action. Of the spellings that are equal without
    case and white space, the one with the most actions is usual, ties going to the least.
    """
    named = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    per_user = actions.select("user_id", named).where("value IS NOT NULL").groupBy("column_name", "value", "user_id")
    spellings = per_user.agg(F.count(F.lit(1)).alias("n")).groupBy("column_name", "value").agg(
        F.sum("n").cast("long").alias("n_actions"), F.count("user_id").alias("n_users")
    )
    bare = F.regexp_replace(F.lower("value"), r"[\p{IsWhite_Space}]+", "")
    usual = F.first("value").over(Window.partitionBy("column_name", bare).orderBy(F.desc("n_actions"), "value"))
    return spellings.withColumn("usual_value", usual).where("value != usual_value").select(
        "column_name", "value", "usual_value", "n_actions", "n_users"
    )
