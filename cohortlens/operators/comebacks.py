"""Whether users come back: waits between active days, and who was active in two date ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import exact_ratio


def comeback_curve(days: DataFrame, members: DataFrame, default: str = "other") -> DataFrame:
    """``segment, days, n_waiting, n_returned, share_back``: the chance of coming back within so many days.

    ``days`` has each active ``day`` of a ``user_id`` once, and ``members`` a user's ``segment``. A wait runs from an
    active day to the next one; after the last it stays open until the latest day of all. ``n_waiting`` waits of a
    segment last at least ``days``, and ``n_returned`` end then in a return. ``share_back`` is the Kaplan-Meier
    estimate, which counts open waits for as long as they were watched.
    """
    latest = days.agg(F.max("day").alias("latest"))
    back = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    waits = days.select("user_id", "day", back.alias("back")).crossJoin(latest)  # one row
    lengths = waits.select("user_id", F.datediff(F.coalesce("back", "latest"), "day").alias("days"), F.col("back").isNotNull().alias("returned"))
    counted = (
        lengths.join(members.select("user_id", "segment"), "user_id", "left")
        .groupBy(F.coalesce("segment", F.lit(default)).alias("segment"), "days")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("returned").alias("n_returned"))
    )
    longer = Window.partitionBy("segment").orderBy(F.desc("days"))
    rows = counted.select("segment", "days", F.sum("n").over(longer).alias("n_waiting"), "n_returned").where("n_returned > 0")
    up_to = Window.partitionBy("segment").orderBy("days")
    still_away = F.product(1 - F.col("n_returned") / F.col("n_waiting")).over(up_to)
    return rows.select("segment", "days", "n_waiting", "n_returned", (1 - still_away).alias("share_back"))


def release_ranges(releases: DataFrame) -> DataFrame:
    """``start, end``: the stretch of days from each release of a new version to the day before the next; the last has no end."""
    first = releases.groupBy("app_version").agg(F.min("released_at").cast("date").alias("start"))
    later = F.lead("start").over(Window.orderBy("start"))  # one row a release
    return first.select("start").distinct().select("start", F.date_sub(later, 1).alias("end"))


def range_overlap(days: DataFrame, ranges: DataFrame) -> DataFrame:
    """``first_from, second_from, n_first, n_second, n_both, rate``: users active in both of any two date ranges.

    ``days`` has each active ``day`` of a ``user_id`` once. ``ranges`` has a few distinct rows ``start, end``, both days
    included and a null ``end`` being open; every two of them give a row, the earlier start first. Users are gathered by
    the set of ranges in which they were active before pairs are counted, so no user is repeated for every pair.
    """
    inside = (F.col("day") >= F.col("start")) & (F.col("end").isNull() | (F.col("day") <= F.col("end")))
    placed = days.select("day").distinct().join(F.broadcast(ranges), inside).select("day", F.struct("start", "end").alias("range"))
    per_user = days.join(placed, "day").groupBy("user_id").agg(F.sort_array(F.collect_set("range")).alias("active"))
    sets = per_user.groupBy("active").agg(F.count(F.lit(1)).alias("n"))
    single = sets.select(F.explode("active").alias("range"), "n").groupBy("range").agg(F.sum("n").alias("n"))
    pair = F.explode(F.expr("flatten(transform(active, (a, i) -> transform(slice(active, i + 2, size(active)), b -> struct(a, b))))"))
    both = sets.select(pair.alias("pair"), "n").groupBy("pair").agg(F.sum("n").alias("n_both"))

    def side(name: str) -> DataFrame:
        sized = ranges.select(F.struct("start", "end").alias("range")).join(single, "range", "left")
        return sized.select(F.col("range").alias(name), F.coalesce("n", F.lit(0)).cast("long").alias(f"n_{name}"))

    pairs = side("first").join(side("second"), F.col("first") < F.col("second"))
    found = pairs.withColumn("pair", F.struct("first", "second")).join(both, "pair", "left")
    n_both = F.coalesce("n_both", F.lit(0)).cast("long")
    return found.select(
        F.col("first.start").alias("first_from"), F.col("second.start").alias("second_from"),
        "n_first", "n_second", n_both.alias("n_both"), exact_ratio(n_both, "n_first", 4).alias("rate"),
    )


def active_days(kept: DataFrame) -> DataFrame:
    """``user_id, day``: every day on which a user has a row with a readable time, once."""
    return kept.where(F.col("ts").isNotNull()).select("user_id", F.col("ts").cast("date").alias("day")).distinct()
