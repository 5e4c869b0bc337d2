"""The inviter walk agrees with a plain step-by-step walk, loops and missing inviters included."""

from __future__ import annotations

import random

from cohortlens.operators.referrals import referral_depth


def walk(rows):
    nxt = dict(rows)
    out = {}
    for u in nxt:
        chain, seen, cur, loop = [u], {u}, u, False
        while True:
            w = nxt.get(cur)
            if w is None or w not in nxt:
                break
            if w in seen:
                loop = True
                break
            chain.append(w)
            seen.add(w)
            cur = w
        out[u] = (len(chain) - 1, chain[-1], loop)
    return out


def test_matches_step_by_step_walk(spark):
    rng = random.Random(3)
    n = 80
    rows = [(i, rng.randrange(n + 5) if rng.random() < 0.8 else None) for i in range(n)]
    # A self-inviter, a two-user loop with a tail into it, a missing inviter and a long chain.
    rows += [(100, 100), (101, 102), (102, 101), (103, 101), (104, 999)]
    rows += [(200 + i, 201 + i) for i in range(40)] + [(240, None)]
    df = spark.createDataFrame(rows, "user_id bigint, invited_by bigint")
    got = {r.user_id: (r.depth, r.root_id, r.in_cycle) for r in referral_depth(df).collect()}
    assert got == walk(rows)


def test_no_inviters(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "user_id bigint, invited_by bigint")
    got = sorted(tuple(r) for r in referral_depth(df).collect())
    assert got == [(1, 0, 1, False), (2, 0, 2, False)]
