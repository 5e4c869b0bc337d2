"""Reports on how users behave, against plain versions, on a random log made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations
from math import exp, log

import numpy as np
import pytest

from cohortlens.operators import comebacks, failures, referrals
from cohortlens.plans import dashboard, jobs, queries
from cohortlens.sources.tables import SCHEMAS

PRESS, SCREEN = "Send Invitation", "New Invitation"
START = dt.datetime(2022, 9, 28)
STAFF = 5


def write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


def random_log(n=1500, users=60):
    """Action rows in which some users press the attempt, clocks are hours off in some sessions, and copies arrive."""
    rng = random.Random(12)
    rows = []
    for i in range(n):
        user = rng.choice([None, STAFF, 0, *range(10, 10 + users)])
        session = rng.choice([None, f"s{user}a", f"s{user}a", f"s{user}b"])
        at = START + dt.timedelta(days=rng.choice([0, 0, 1, 2, 5, 9, 35, 40]), seconds=rng.randrange(0, 3000, 300))
        text = rng.choice([f"{at:%Y-%m-%d %H:%M:%S}"] * 20 + ["junk", None])
        late = dt.timedelta(hours=3 if session and hash_of(session) % 4 == 0 else 0, seconds=rng.choice([0, 60, 61]))
        version = rng.choice(["2.7.0", "2.7.1", "2.6.0", None])
        screen, press = rng.choice([SCREEN, SCREEN, "Feed", "Chat", "Chat", "Profile", None]), rng.choice([PRESS, "Tap", "", " ", None])
        rows.append((i, user, session, version, screen, press, text, at + late, "{}"))
    return rows + [(*r[:7], r[7] + dt.timedelta(hours=1), r[8]) for r in rows[::9]] + rows[::50]


def hash_of(text):
    return sum(map(ord, text))


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("usage"))
    rows = random_log()
    events = [(i, owner, "t", "active", START + dt.timedelta(days=i)) for i, owner in enumerate([None, 11, 12, 12, 15, 18, *range(30, 50), 999])]
    users = [(u, START, ("ios", "android", "web")[u % 3], "DE", "n", {10: 11, 11: 12, 12: 10, 13: 10, 14: 13, 15: 15, 16: 15, 17: 999}.get(u)) for u in range(10, 70)]
    releases = [("2.7.0", "ios", START, None), ("2.7.0", "android", START - dt.timedelta(days=1), None), ("2.7.1", "ios", START + dt.timedelta(days=5), None),
                ("2.6.0", "ios", START - dt.timedelta(days=90), None), ("2.6.1", "ios", START + dt.timedelta(days=5, hours=3), None)]
    write(spark, folder, "user_actions", rows)
    write(spark, folder, "owned_events", events)
    write(spark, folder, "app_users", users)
    write(spark, folder, "staff_accounts", [(0, "catch_all", START), (STAFF, "staff", START)])
    write(spark, folder, "app_releases", releases)
    actions = []
    for r in {r[0]: r for r in sorted(rows, key=lambda r: r[7], reverse=True)}.values():
        ts = dt.datetime.strptime(r[6], "%Y-%m-%d %H:%M:%S") if r[6] and r[6] != "junk" else None
        actions.append(dict(id=r[0], user=r[1], session=r[2], version=r[3], screen=r[4], press=r[5], ts=ts, received=r[7]))
    kept = [a for a in actions if a["user"] is not None and a["user"] != STAFF]
    return folder, actions, kept, {e[1] for e in events if e[1] is not None}, users, releases


def is_attempt(a):
    return (a["version"] or "").startswith("2.7") and a["screen"] == SCREEN and a["press"] == PRESS


def tried_users(kept):
    sessions = defaultdict(set)
    for a in kept:
        sessions[a["user"]].add(a["session"])
    return {a["user"] for a in kept if is_attempt(a) and len(sessions[a["user"]] - {None}) > 1}


def active_days(kept):
    days = defaultdict(set)
    for a in kept:
        if a["ts"]:
            days[a["user"]].add(a["ts"].date())
    return days


def half_up(n, d, places=4):
    return (2 * 10**places * n + d) // (2 * d) / 10**places if d else None


def same(found, wanted):
    """Equal rows in any order, doubles to nine places."""
    rounded = lambda rows: sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in rows), key=str)
    assert rounded(found) == rounded(wanted)


def test_comeback_curve(spark, world):
    folder, _, kept, owners, *_ = world
    days, failed = active_days(kept), tried_users(kept) - owners
    latest = max(d for found in days.values() for d in found)
    waits = defaultdict(list)
    for user, found in days.items():
        found = sorted(found)
        for day, back in zip(found, [*found[1:], None]):
            waits["failed_attempt" if user in failed else "other"].append((((back or latest) - day).days, back is not None))
    wanted = []
    for segment, lengths in waits.items():
        away = 1.0
        for n in sorted({n for n, returned in lengths if returned}):
            waiting, returned = sum(m >= n for m, _ in lengths), sum(m == n and r for m, r in lengths)
            away *= 1 - returned / waiting
            wanted.append((segment, n, waiting, returned, 1 - away))
    assert len(waits) == 2
    same(queries.comeback_curve(spark, folder).collect(), wanted)


def test_comeback_curve_by_hand(spark):
    day = lambda n: dt.date(2022, 9, n)
    days = spark.createDataFrame([(1, day(1)), (1, day(3)), (2, day(1)), (3, day(5))], "user_id bigint, day date")
    members = spark.createDataFrame([], "user_id bigint, segment string")
    # Waits: 2 days with a return; open ones of 2, 4 and 0 days.
    same(comebacks.comeback_curve(days, members).collect(), [("other", 2, 3, 1, 1 / 3)])


def test_date_range_overlap(spark, world):
    folder, _, kept, *_ = world
    days = active_days(kept)
    starts = [START.date() + dt.timedelta(days=n) for n in (-90, -1, 5)]
    ranges = list(zip(starts, [*(s - dt.timedelta(days=1) for s in starts[1:]), None]))

    def pairs(ranges):
        inside = {r: {u for u, found in days.items() if any(r[0] <= d and (r[1] is None or d <= r[1]) for d in found)} for r in ranges}
        for a, b in combinations(ranges, 2):
            yield a[0], b[0], len(inside[a]), len(inside[b]), len(inside[a] & inside[b]), half_up(len(inside[a] & inside[b]), len(inside[a]))

    same(queries.date_range_overlap(spark, folder).collect(), pairs(ranges))
    other = [(starts[1], starts[2]), (starts[2], starts[2]), (dt.date(2030, 1, 1), None)]  # the first two share a day
    asked = spark.createDataFrame(other, "start date, end date")
    same(queries.date_range_overlap(spark, folder, asked).collect(), pairs(other))


def first_attempt(kept, user):
    return min(((a["ts"], a["id"], a["session"]) for a in kept if a["user"] == user and a["ts"] and is_attempt(a)), key=lambda x: x[:2], default=None)


def test_attempt_paths(spark, world):
    folder, _, kept, owners, *_ = world
    held, kinds = Counter(), Counter()
    for user in tried_users(kept):
        if attempt := first_attempt(kept, user):
            before = [a for a in kept if a["user"] == user and a["ts"] and a["session"] == attempt[2] and (a["ts"], a["id"]) < attempt[:2]]
            path = [a["screen"] for a in sorted(before, key=lambda a: (a["ts"], a["id"])) if a["screen"]]
            kinds[user in owners] += 1
            held.update((user in owners, p) for p in {p for n in range(1, 5) for p in combinations(path, n)})
    wanted = []
    for p in {p for _, p in held}:
        n, m = held[False, p], held[True, p]
        if 20 * (n + m) >= sum(kinds.values()):
            wanted.append((list(p), n, m, half_up(n, kinds[False]), half_up(m, kinds[True])))
    assert len(wanted) > 20 and all(kinds.values())
    same(queries.attempt_paths(spark, folder).collect(), wanted)


def test_screen_invitation_chance(spark, world):
    folder, _, kept, *_ = world
    sessions = defaultdict(list)
    for a in sorted((a for a in kept if a["ts"]), key=lambda a: (a["ts"], a["id"])):
        rows = sessions[a["user"], a["session"]]
        if not rows or rows[-1]["press"] != PRESS:
            rows.append(a)
    screens = sorted({a["screen"] for rows in sessions.values() for a in rows}, key=str)
    at = {s: i for i, s in enumerate(screens)}
    matrix, gain, n = np.zeros((len(at), len(at))), np.zeros(len(at)), np.zeros(len(at))
    for rows in sessions.values():
        for a, b in zip(rows, [*rows[1:], None]):
            n[at[a["screen"]]] += 1
            gain[at[a["screen"]]] += a["press"] == PRESS
            if b:
                matrix[at[a["screen"]], at[b["screen"]]] += 1
    chance = np.linalg.solve(np.eye(len(at)) - matrix / n[:, None], gain / n)
    same(queries.screen_invitation_chance(spark, folder).collect(), [(s, int(n[i]), float(chance[i])) for s, i in at.items()])


def cost(runs, counts):
    total = 0.0
    for a, b in runs:
        n, k = (sum(c[i] for c in counts[a : b + 1]) for i in (0, 1))
        total += 2 * log(len(counts)) - 2 * sum(x * log(x / n) for x in (k, n - k) if x)
    return total


def test_steady_runs_are_the_cheapest():
    rng = random.Random(3)
    for size in range(1, 9):
        counts = [(n, rng.choice([0, n, rng.randint(0, n)])) for n in (rng.randint(1, 40) for _ in range(size))]
        splits = [
            [(a, b - 1) for a, b in zip((0, *cuts), (*cuts, size))] for m in range(size) for cuts in combinations(range(1, size), m)
        ]
        assert cost(failures.steady_runs(counts), counts) == pytest.approx(min(cost(s, counts) for s in splits))
    assert failures.steady_runs([]) == []
    assert failures.steady_runs([(50, 2)] * 3 + [(50, 40)] * 3) == [(0, 2), (3, 5)]


def test_failure_rate_shifts(spark, world):
    folder, _, kept, owners, _, releases = world
    first = {}
    for a in kept:
        if a["ts"] and a["screen"] == SCREEN and a["press"] == PRESS:
            first[a["user"]] = min(first.get(a["user"], a["ts"]), a["ts"])
    days = sorted({t.date() for t in first.values()})
    counts = [(sum(t.date() == d for t in first.values()), sum(t.date() == d and u not in owners for u, t in first.items())) for d in days]
    wanted = []
    for a, b in failures.steady_runs(counts):
        n, k = (sum(c[i] for c in counts[a : b + 1]) for i in (0, 1))
        last = min(((-r[2].timestamp(), r[0]) for r in releases if r[2].date() <= days[a]), default=(0, None))[1]
        wanted.append((days[a], days[b], n, k, half_up(k, n), last))
    same(queries.failure_rate_shifts(spark, folder).collect(), wanted)


def test_match_failed_users(spark, world):
    folder, _, kept, owners, users, _ = world
    platform = {u[0]: u[2] for u in users}
    x, failed, back = {}, {}, {}
    for user in tried_users(kept):
        if attempt := first_attempt(kept, user):
            own = [a["ts"] for a in kept if a["user"] == user and a["ts"]]
            before = [t for t in own if t < attempt[0]]
            x[user] = [log(1 + len(before)), log(1 + len({t.date() for t in before})), platform.get(user) == "ios", platform.get(user) == "android"]
            failed[user], back[user] = user not in owners, any(t.date() > attempt[0].date() for t in own)
    rows = np.array([[1.0, *map(float, x[u])] for u in x])
    label, weights, penalty = np.array([float(failed[u]) for u in x]), np.zeros(5), np.diag([0.0, 1, 1, 1, 1])
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(-rows @ weights))
        weights -= np.linalg.solve(rows.T @ (rows * (p * (1 - p))[:, None]) + penalty, rows.T @ (p - label) + penalty @ weights)
    score = {u: 1 / (1 + exp(-float(r @ weights))) for u, r in zip(x, rows)}
    found = queries.match_failed_users(spark, folder).collect()
    assert {r.user_id for r in found} == {u for u in failed if failed[u]} and len(found) > 5
    for r in found:
        nearest = min(abs(score[r.user_id] - score[u]) for u in failed if not failed[u])
        assert not failed[r.match_id] and abs(r.score - r.match_score) <= nearest + 1e-4
        assert r.score == pytest.approx(score[r.user_id], abs=1e-5) and r.match_score == pytest.approx(score[r.match_id], abs=1e-5)
        assert (r.came_back, r.match_came_back) == (back[r.user_id], back[r.match_id])


def test_nobody_to_match(spark, world):
    folder = world[0]
    everyone = queries.failed_attempt_segment(spark, folder)
    i = queries.Inputs.load(spark, folder).by_action()
    histories = failures.attempt_histories(i.kept, everyone, i.owners, i.tables.app_users, i.spec)
    assert histories.count() > 0 and failures.match_failed_users(histories).count() == 0


def reach(users, owners):
    inviter = {u[0]: u[5] for u in users}
    brought = defaultdict(set)
    for user in inviter:
        passed, at = {user}, inviter[user]
        while at in inviter and at not in passed:
            passed.add(at)
            brought[at].add(user)
            at = inviter[at]
    return [(u, sum(w == u and v != u for v, w in inviter.items()), len(found), len(found & owners)) for u, found in brought.items()]


def test_inviter_reach(spark, world):
    folder, _, _, owners, users, _ = world
    same(jobs.inviter_reach(spark, folder).collect(), reach(users, owners))
    rng = random.Random(7)
    people = [(u, START, "ios", None, None, rng.choice([None, rng.randrange(80), max(u - 1, 0)])) for u in range(75)]
    table = spark.createDataFrame(people, SCHEMAS["app_users"])
    known = spark.createDataFrame([(u,) for u in range(0, 75, 2)], "user_id bigint")
    found = referrals.inviter_reach(table, known).collect()
    same(found, reach(people, set(range(0, 75, 2))))
    assert sum(r.n_total for r in found) == sum(r.depth for r in referrals.referral_depth(table).collect())


def test_correct_client_clocks(spark, world):
    folder, actions, *_ = world
    votes = defaultdict(list)
    for a in actions:
        if a["ts"] and a["user"] is not None and a["session"] is not None:
            late = (a["received"] - a["ts"]).total_seconds()
            votes[a["user"], a["session"]].append(round(late / 3600) if abs(late - 3600 * round(late / 3600)) <= 60 else None)
    wanted = []
    for a in actions:
        found = votes.get((a["user"], a["session"]), [])
        offset = next((h for h, n in Counter(found).items() if h is not None and len(found) > 1 and 2 * n > len(found)), 0)
        wanted.append((a["id"], a["user"], a["session"], a["ts"], offset, a["ts"] and a["ts"] + dt.timedelta(hours=offset)))
    assert {w[4] for w in wanted} == {0, 3}
    same(jobs.correct_client_clocks(spark, folder).collect(), wanted)


def test_audit_usage_tables(spark, world):
    folder, _, _, _, users, releases = world
    people, versions = {u[0] for u in users} | {0, STAFF}, {r[0] for r in releases}
    leads = {("user_actions", "user_id"): people, ("owned_events", "owner_id"): people, ("app_users", "invited_by"): people, ("user_actions", "app_version"): versions}
    wanted = []
    for table, schema in SCHEMAS.items():
        rows = spark.read.parquet(f"{folder}/{table}.parquet").collect()
        for c in schema.fieldNames():
            values = [r[c] for r in rows if r[c] is not None]
            lost = sum(v not in leads[table, c] for v in values) if (table, c) in leads else None
            wanted.append((table, c, len(rows), len(rows) - len(values), len(set(values)), lost))
    same(jobs.audit_usage_tables(spark, folder).collect(), wanted)


def test_refresh_dashboard(spark, world, tmp_path):
    folder, _, kept, *_ = world
    days = active_days(kept)
    months = {u: {d.replace(day=1) for d in found} for u, found in days.items()}
    all_months = sorted(set().union(*months.values()))
    conversion = {r.period: r.conversion_rate for r in queries.conversion_by_period(spark, folder).collect() if r.grain == "month"}
    wanted = []
    for month in all_months:
        users = [m for m in months.values() if month in m]
        following = (month + dt.timedelta(days=32)).replace(day=1)
        new = [m for m in users if min(m) == month]
        uses = sum(bool(a["press"]) for a in kept if a["ts"] and a["ts"].date().replace(day=1) == month)
        last = month == all_months[-1]
        stayed = None if last else half_up(sum(following in m for m in new), len(new))
        gone = None if last else half_up(sum(following not in m for m in users), len(users))
        wanted.append((month, len(users), len(new), stayed, gone, conversion[month], half_up(uses, len(users))))
    for _ in range(2):  # a repeated run changes nothing
        same(dashboard.refresh_dashboard(spark, folder).collect(), wanted)
    tables = dashboard.current_tables(spark, folder)
    same(tables["headline"].collect(), wanted)
    same(tables["daily_active_users"].collect(), queries.daily_active_users(spark, folder).collect())

    # Late rows: the dashboard takes them in with the next run.
    extra = str(tmp_path)
    for name in SCHEMAS:
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{extra}/{name}.parquet")
    before = {r.month: r.n_users for r in dashboard.refresh_dashboard(spark, extra).collect()}
    late = [(10**6, 500, "x", "2.7.0", "Feed", "Tap", f"{START:%Y-%m-%d} 08:00:00", START + dt.timedelta(days=90), None)]
    spark.createDataFrame(late, SCHEMAS["user_actions"]).write.mode("append").parquet(f"{extra}/user_actions.parquet")
    after = {r.month: r.n_users for r in dashboard.refresh_dashboard(spark, extra).collect()}
    assert after == {m: n + (m == START.date().replace(day=1)) for m, n in before.items()}
