"""Approximate answers stay within their stated error of the exact ones, computed here by brute force."""

from __future__ import annotations

import math

from cohortlens.plans import queries as Q
from cohortlens.plans.inputs import Inputs
from cohortlens.operators.sessions import gaps_between_ends, session_bounds


def _rank_ok(values, q, p):
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == q]
    return any(abs(r - target) <= 0.01 * n + 1e-9 for r in ranks)


def test_daily_active_users_within_two_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = {r.period: r.n_users for r in Q.daily_active_users(spark, folder).collect()}
    approx = {r.period: r.n_users for r in Q.approx_daily_active_users(spark, folder).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= round(0.02 * n)


def test_session_gap_quantiles(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    kept = Inputs.load(spark, folder).kept
    ends = session_bounds(kept).where("last_ts IS NOT NULL").select("user_id", "last_ts")
    gaps = [r.gap_minutes for r in gaps_between_ends(ends).where("gap_minutes IS NOT NULL").collect()]
    row = Q.approx_session_gap_quantiles(spark, folder).first()
    assert row.n == len(gaps)
    for p, q in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.9, row.p90)]:
        assert _rank_ok(gaps, q, p)


def test_session_minutes_quantiles(spark, data_dir):
    folder = f"{data_dir}/odd"
    kept = Inputs.load(spark, folder).kept
    sessions = session_bounds(kept).where("minutes IS NOT NULL")
    versions = kept.select("user_id", "session_id", "app_version").distinct()
    by_version = {}
    for r in sessions.join(versions, ["user_id", "session_id"], "inner").collect():
        by_version.setdefault(r.app_version, []).append(r.minutes)
    # A null session id joins nothing above, so its sessions are added back null-safely.
    for r in sessions.where("session_id IS NULL").join(
        versions.where("session_id IS NULL").drop("session_id"), "user_id"
    ).collect():
        by_version.setdefault(r.app_version, []).append(r.minutes)
    got = {r.app_version: r for r in Q.approx_session_minutes_quantiles(spark, folder).collect()}
    assert set(got) == set(by_version)
    for v, minutes in by_version.items():
        assert got[v].n_sessions == len(minutes)
        assert _rank_ok(minutes, got[v].p50, 0.5) and _rank_ok(minutes, got[v].p90, 0.9)
