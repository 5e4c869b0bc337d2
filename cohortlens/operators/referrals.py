"""Invitation chains: from each user, follow ``invited_by`` back to the earliest inviter.

The inviter links form a functional graph (each user names at most one
inviter), so chains can end, or run into a loop. Walking them one step per
round would take as many rounds as the longest chain. Instead the walk uses
pointer jumping: every round each user's pointer jumps to its pointer's
pointer, so a chain of length ``n`` is resolved in about ``log2(n)`` rounds,
each one distributed join over the users still walking.

A user whose pointer has not reached the end after more steps than there are
links is on a loop or leads into one. Those users get a second, equally
short walk that stops at the first loop member; loops themselves are labelled
by their least member and measured by counting members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.plans.storage import materialize


def _jump(state: DataFrame, max_rounds: int | None) -> DataFrame:
    """Pointer jumping over ``v, ptr, d, m, done`` until every row is done or ``max_rounds`` pass.

    A row that is not done points at ``ptr`` after ``d`` steps; ``m`` is the
    least id among the ``d`` users from ``v`` up to, not including, ``ptr``.
    A done row's ``ptr`` is where its walk ends.
    """
    rounds = 0
    state = materialize(state)
    while max_rounds is None or rounds < max_rounds:
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
        a = state.alias("a")
        b = state.select(
            F.col("v").alias("b_v"), F.col("ptr").alias("b_ptr"), F.col("d").alias("b_d"),
            F.col("m").alias("b_m"), F.col("done").alias("b_done"),
        )
        moved = a.join(b, (~F.col("a.done")) & (F.col("a.ptr") == F.col("b_v")), "left").select(
            F.col("v"),
            F.when(F.col("done"), F.col("ptr")).otherwise(F.col("b_ptr")).alias("ptr"),
            F.when(F.col("done"), F.col("d")).otherwise(F.col("d") + F.col("b_d")).alias("d"),
            F.when(F.col("done"), F.col("m")).otherwise(F.least(F.col("m"), F.col("b_m"))).alias("m"),
            F.when(F.col("done"), F.col("done")).otherwise(F.col("b_done")).alias("done"),
        )
        state = materialize(moved)
        rounds += 1
    return state


def _walk(app_users: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """All users, the links between them, where long walks along these end, and the loop members with their loop's least id."""
    users = app_users.select(F.col("user_id").alias("v"), F.col("invited_by").alias("w"))
    ids = app_users.select(F.col("user_id").alias("w"))
    links = users.where(F.col("w").isNotNull()).join(ids, "w", "left_semi")
    linked = users.select("v").join(links, "v", "left").select(
        "v",
        F.coalesce("w", "v").alias("ptr"),
        F.when(F.col("w").isNull(), 0).otherwise(1).cast("long").alias("d"),
        F.col("v").alias("m"),
        F.col("w").isNull().alias("done"),
    )
    # After more steps than there are links a walk that has not ended must have repeated a user.
    walked = _jump(linked, max(1, links.count()).bit_length() + 1)
    # The pointers of looping users sit on loops and cover every loop member; a
    # member's window of steps spans its whole loop, so its least id labels the loop.
    looping = walked.where(~F.col("done"))
    members = looping.select(F.col("ptr").alias("v")).distinct().join(looping.select("v", "m"), "v")
    return users, links, walked, members


def referral_depth(app_users: DataFrame) -> DataFrame:
    """``user_id, depth, root_id, in_cycle`` for every user.

    From a user, step to the user named by ``invited_by``; stop at a null, at
    an id that is not a user, or at a user already on the chain. ``depth``
    counts the distinct users reached after the start, ``root_id`` is the last
    of them (the user itself at depth 0), and ``in_cycle`` says the walk
    stopped on a repeat.
    """
    users, links, walked, members = _walk(app_users)

    ended = walked.where(F.col("done")).select(
        F.col("v").alias("user_id"), F.col("d").alias("depth"), F.col("ptr").alias("root_id"),
        F.lit(False).alias("in_cycle"),
    )
    looping = walked.where(~F.col("done"))

    sizes = members.groupBy("m").agg(F.count(F.lit(1)).alias("size"))
    member_links = links.join(members.select("v"), "v", "left_semi")
    entry_info = (
        members.join(sizes, "m")
        .join(member_links.select(F.col("w").alias("v"), F.col("v").alias("pred")), "v")
        .select(F.col("v").alias("entry"), "size", "pred")
    )

    tails = looping.select("v").join(members.select("v"), "v", "left_anti")
    member_ids = members.select(F.col("v").alias("w"), F.lit(True).alias("at_loop"))
    tail_state = (
        tails.join(links, "v")
        .join(member_ids, "w", "left")
        .select(
            "v", F.col("w").alias("ptr"), F.lit(1).cast("long").alias("d"), F.col("v").alias("m"),
            F.coalesce("at_loop", F.lit(False)).alias("done"),
        )
    )
    loop_state = members.select(
        "v", F.col("v").alias("ptr"), F.lit(0).cast("long").alias("d"), "m", F.lit(True).alias("done")
    )
    to_loop = _jump(tail_state.unionByName(loop_state), None)
    looped = to_loop.join(entry_info, to_loop["ptr"] == entry_info["entry"]).select(
        F.col("v").alias("user_id"),
        (F.col("d") + F.col("size") - 1).cast("long").alias("depth"),
        F.col("pred").alias("root_id"),
        F.lit(True).alias("in_cycle"),
    )
    return ended.unionByName(looped)


def inviter_reach(app_users: DataFrame, owners: DataFrame) -> DataFrame:
    """``user_id, n_direct, n_total, n_owners`` of every user who brought in others, directly or through invited users.

    ``n_owners`` of them own an event. Users who invited each other in a circle each brought in all others of it and
    all whom these brought in; an invitation of oneself counts for nothing. Totals flow up the invitation trees in
    strides that double, so a chain of length ``n`` takes about ``log2(n)`` rounds.
    """
    users, links, _, members = _walk(app_users)
    members = materialize(members)
    flags = users.select("v").join(owners.select(F.col("user_id").alias("v"), F.lit(1).alias("owner")), "v", "left")
    up = links.join(members.select("v"), "v", "left_anti").select("v", F.col("w").alias("ptr"))
    state = flags.join(up, "v", "left").select(
        "v", "ptr", F.lit(1).cast("long").alias("n"), F.coalesce("owner", F.lit(0)).cast("long").alias("o"), F.coalesce("owner", F.lit(0)).alias("own")
    )
    state = materialize(state)
    while not state.where("ptr IS NOT NULL").isEmpty():
        gained = state.where("ptr IS NOT NULL").groupBy(F.col("ptr").alias("v")).agg(F.sum("n").alias("more_n"), F.sum("o").alias("more_o"))
        further = state.select(F.col("v").alias("ptr"), F.col("ptr").alias("next"))
        state = materialize(
            state.join(gained, "v", "left").join(further, "ptr", "left").select(
                "v", F.col("next").alias("ptr"),
                (F.col("n") + F.coalesce("more_n", F.lit(0))).alias("n"), (F.col("o") + F.coalesce("more_o", F.lit(0))).alias("o"), "own",
            )
        )
    in_loops = state.join(members, "v")
    loops = in_loops.groupBy("m").agg(F.sum("n").alias("loop_n"), F.sum("o").alias("loop_o"))
    looped = members.join(loops, "m").select("v", "loop_n", "loop_o")
    direct = links.where("v != w").groupBy(F.col("w").alias("v")).agg(F.count(F.lit(1)).alias("n_direct"))
    return (
        state.join(looped, "v", "left")
        .join(direct, "v")
        .select(
            F.col("v").alias("user_id"), "n_direct",
            (F.coalesce("loop_n", "n") - 1).alias("n_total"), (F.coalesce("loop_o", "o") - F.col("own")).alias("n_owners"),
        )
    )
