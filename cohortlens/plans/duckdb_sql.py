"""Independent DuckDB statements of what the jobs in ``queries`` return, used to test them.

Each constant is one SQL statement over views named after the tables
(``user_actions``, ``owned_events``, ``staff_accounts``, ``app_users``,
``app_releases``). They are written from the definitions, in plain SQL with
windows and subqueries, and share only the common first steps below.
"""

from __future__ import annotations

PREFIX = "2.7"
SCREEN = "New Invitation"
PRESS = "Send Invitation"


def ratio(n: str, d: str, places: int) -> str:
    """Exact ``n / d`` rounded half up to ``places``, as DOUBLE; NULL for a zero or NULL divisor."""
    s = 10**places
    return (
        f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 THEN NULL ELSE "
        f"CAST(((2 * {s} * CAST({n} AS HUGEINT) + CAST({d} AS HUGEINT)) // (2 * CAST({d} AS HUGEINT))) AS DOUBLE) / {s} END)"
    )


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


TYPED = (
    "typed AS (SELECT action_id, user_id, session_id, app_version, screen_name, interaction, created_at, "
    "try_cast(nullif(regexp_extract(created_at, '^\\s*(\\d{4}-\\d{1,2}-\\d{1,2} \\d{1,2}:\\d{1,2}:\\d{1,2})', 1), '') "
    "AS TIMESTAMP) AS ts, received_at FROM user_actions)"
)
KEPT = (
    "kept AS (SELECT * FROM typed WHERE user_id IS NOT NULL AND user_id NOT IN "
    "(SELECT user_id FROM staff_accounts WHERE kind <> 'catch_all'))"
)
KEPT_NO_CATCH_ALL = (
    "kept AS (SELECT * FROM typed WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM staff_accounts))"
)
IN_VERSION = f"starts_with(app_version, '{PREFIX}')"
SEGMENT = (
    "repeaters AS (SELECT user_id FROM kept GROUP BY user_id HAVING count(DISTINCT session_id) >= 2)",
    f"attempters AS (SELECT user_id FROM repeaters WHERE user_id IN (SELECT user_id FROM kept WHERE {IN_VERSION} "
    f"AND screen_name = '{SCREEN}' AND interaction = '{PRESS}'))",
    "segment AS (SELECT user_id FROM attempters WHERE user_id NOT IN "
    "(SELECT owner_id FROM owned_events WHERE owner_id IS NOT NULL))",
)
SEG_ROWS = "seg_rows AS (SELECT * FROM kept WHERE user_id IN (SELECT user_id FROM segment))"
SEG_ACTIONS = (
    f"seg_actions AS (SELECT DISTINCT ON (action_id) * FROM seg_rows WHERE {IN_VERSION} ORDER BY action_id)"
)
BASE = (TYPED, KEPT, *SEGMENT, SEG_ROWS)
BASE_NO_CATCH_ALL = (TYPED, KEPT_NO_CATCH_ALL, *SEGMENT, SEG_ROWS)

NORMALIZE_ACTIONS_SQL = _with(TYPED) + (
    "SELECT user_id, session_id, app_version, screen_name, interaction, ts FROM typed"
)
EXCLUDE_INTERNAL_USERS_SQL = _with(TYPED, KEPT) + (
    "SELECT user_id, session_id, app_version, screen_name, interaction, ts FROM kept"
)
REPEAT_USERS_SQL = _with(TYPED, KEPT, SEGMENT[0]) + "SELECT user_id FROM repeaters"
ATTEMPT_USERS_SQL = _with(TYPED, KEPT, *SEGMENT[:2]) + "SELECT user_id FROM attempters"
SEGMENT_SQL = _with(TYPED, KEPT, *SEGMENT) + "SELECT user_id FROM segment"

SESSION_BOUNDS_SQL = _with(TYPED, KEPT) + (
    "SELECT user_id, session_id, min(ts) AS first_ts, max(ts) AS last_ts, "
    "date_sub('minute', min(ts), max(ts)) AS minutes FROM kept GROUP BY user_id, session_id"
)

FIRSTS = (
    "starts AS (SELECT user_id, session_id, min(ts) AS first_ts FROM seg_rows GROUP BY user_id, session_id)",
    "firsts AS (SELECT user_id, session_id, first_ts FROM (SELECT *, rank() OVER "
    "(PARTITION BY user_id ORDER BY first_ts ASC NULLS FIRST) AS rk FROM starts) WHERE rk = 1)",
)
FIRST_SESSIONS_SQL = _with(*BASE, *FIRSTS) + "SELECT user_id, session_id, first_ts FROM firsts"
FIRST_SESSION_ATTEMPT_COUNT_SQL = _with(*BASE, *FIRSTS) + (
    f"SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS n_users FROM typed WHERE interaction = '{PRESS}' "
    "AND session_id IN (SELECT session_id FROM firsts WHERE session_id IS NOT NULL)"
)
FIRST_SPLIT = (
    "split_counts AS (SELECT (SELECT count(*) FROM segment) AS n_cohort, "
    f"(SELECT count(DISTINCT r.user_id) FROM seg_rows r JOIN firsts f ON r.user_id = f.user_id "
    f"AND r.session_id = f.session_id WHERE r.interaction = '{PRESS}') AS n_first)"
)
FIRST_SESSION_SPLIT_SQL = _with(*BASE, *FIRSTS, FIRST_SPLIT) + (
    "SELECT CAST(n_cohort AS BIGINT) AS n_cohort, CAST(n_first AS BIGINT) AS n_first, "
    f"{ratio('n_first', 'n_cohort', 2)} AS share_first, {ratio('n_cohort - n_first', 'n_cohort', 2)} AS share_later "
    "FROM split_counts"
)

GAPS = (
    f"ends AS (SELECT user_id, session_id, max(ts) AS last_ts FROM seg_rows WHERE {IN_VERSION} "
    "GROUP BY user_id, session_id)",
    "ordered AS (SELECT user_id, last_ts, lead(last_ts) OVER w AS next_ts, row_number() OVER w AS rn, "
    "count(*) OVER (PARTITION BY user_id) AS n FROM ends WINDOW w AS (PARTITION BY user_id ORDER BY last_ts ASC NULLS FIRST))",
    "gaps AS (SELECT user_id, last_ts, CASE WHEN rn < n THEN next_ts END AS next_ts, "
    "CASE WHEN rn < n THEN date_sub('minute', last_ts, next_ts) END AS gap_minutes, "
    "CASE WHEN rn < n THEN date_sub('hour', last_ts, next_ts) END AS gap_hours FROM ordered WHERE rn < n OR n = 1)",
)
SESSION_GAPS_SQL = _with(*BASE, *GAPS) + "SELECT user_id, last_ts, next_ts, gap_minutes, gap_hours FROM gaps"
MEAN_SESSION_GAP_DAYS_SQL = _with(*BASE, *GAPS) + (
    f"SELECT {ratio('sum(gap_minutes)', 'count(gap_minutes) * 1440', 2)} AS avg_gap_days FROM gaps"
)


def _trimmed(values: str) -> str:
    return (
        f"vals AS (SELECT v FROM ({values}) WHERE v IS NOT NULL), "
        "bounds AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM vals), "
        "flagged AS (SELECT v, v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1) AS keep FROM vals, bounds), "
        "trimmed AS (SELECT CAST(count(*) AS BIGINT) AS n, CAST(count_if(keep) AS BIGINT) AS n_kept, "
        f"{ratio('sum(v)', 'count(*)', 2)} AS mean_all, "
        f"{ratio('sum(CASE WHEN keep THEN v END)', 'count_if(keep)', 2)} AS mean_kept FROM flagged)"
    )


TRIMMED_GAP_MEAN_SQL = _with(*BASE, *GAPS, _trimmed("SELECT gap_minutes AS v FROM gaps")) + (
    "SELECT n, n_kept, mean_all, mean_kept FROM trimmed"
)

SHARES = (
    "in_version_counts AS (SELECT s.user_id, count(DISTINCT r.session_id) AS n FROM segment s "
    f"LEFT JOIN seg_rows r ON r.user_id = s.user_id AND starts_with(r.app_version, '{PREFIX}') GROUP BY s.user_id)"
)
SESSION_COUNT_SHARES_SQL = _with(*BASE, SHARES) + (
    f"SELECT {ratio('count_if(n < 2)', 'count(*)', 2)} AS share_once, "
    f"{ratio('count_if(n = 2)', 'count(*)', 2)} AS share_twice, "
    f"{ratio('count_if(n > 2)', 'count(*)', 2)} AS share_more FROM in_version_counts"
)

ATTEMPT_IDS = (
    f"attempt_ids AS (SELECT DISTINCT session_id FROM seg_rows WHERE {IN_VERSION} AND interaction = '{PRESS}' "
    "AND session_id IS NOT NULL)"
)
DURATIONS = (
    ATTEMPT_IDS,
    "durations AS (SELECT user_id, session_id, date_sub('minute', min(ts), max(ts)) AS minutes FROM kept "
    "WHERE session_id IN (SELECT session_id FROM attempt_ids) GROUP BY user_id, session_id)",
)
TOTALS = (
    "totals AS (SELECT user_id, CAST(sum(m) AS BIGINT) AS total_minutes FROM (SELECT user_id, session_id, "
    "date_sub('minute', min(ts), max(ts)) AS m FROM seg_rows GROUP BY user_id, session_id) GROUP BY user_id)",
)
ATTEMPT_SESSIONS_SQL = _with(*BASE_NO_CATCH_ALL, ATTEMPT_IDS) + "SELECT session_id FROM attempt_ids"
ATTEMPT_SESSION_DURATIONS_SQL = _with(*BASE_NO_CATCH_ALL, *DURATIONS) + "SELECT user_id, minutes FROM durations"
USER_TOTAL_MINUTES_SQL = _with(*BASE_NO_CATCH_ALL, *TOTALS) + "SELECT user_id, total_minutes FROM totals"
ATTEMPT_TIME_SHARE_SQL = _with(*BASE_NO_CATCH_ALL, *DURATIONS, *TOTALS) + (
    "SELECT "
    + ratio("sum(q)", "count(q) * 10000", 2)
    + " AS avg_ratio FROM (SELECT CASE WHEN t.total_minutes IS NULL OR t.total_minutes = 0 OR d.minutes IS NULL "
    "THEN NULL ELSE (20000 * CAST(d.minutes AS HUGEINT) + t.total_minutes) // (2 * t.total_minutes) END AS q "
    "FROM durations d LEFT JOIN totals t ON d.user_id = t.user_id)"
)
MEAN_ATTEMPT_SESSION_MINUTES_SQL = _with(*BASE_NO_CATCH_ALL, *DURATIONS) + (
    f"SELECT {ratio('sum(minutes)', 'count(minutes)', 0)} AS avg_minutes FROM durations"
)
TRIMMED_DURATION_MEAN_SQL = _with(
    *BASE_NO_CATCH_ALL, *DURATIONS, _trimmed("SELECT minutes AS v FROM durations")
) + "SELECT n, n_kept, mean_all, mean_kept FROM trimmed"

EXITS = (
    "session_exits AS (SELECT user_id, session_id, screen_name, ts FROM (SELECT *, rank() OVER "
    "(PARTITION BY user_id, session_id ORDER BY ts DESC NULLS LAST) AS rk FROM seg_actions) WHERE rk = 1)",
    "user_exit AS (SELECT user_id, screen_name FROM (SELECT *, row_number() OVER (PARTITION BY user_id "
    "ORDER BY ts DESC NULLS LAST, screen_name ASC NULLS LAST) AS rn FROM session_exits) WHERE rn = 1)",
    "exit_counts AS (SELECT screen_name, CAST(count(screen_name) AS BIGINT) AS n_users FROM user_exit GROUP BY screen_name)",
)
SESSION_EXIT_SCREENS_SQL = _with(*BASE, SEG_ACTIONS, EXITS[0]) + (
    "SELECT user_id, session_id, screen_name, ts FROM session_exits"
)
EXIT_SCREEN_COUNTS_SQL = _with(*BASE, SEG_ACTIONS, *EXITS) + "SELECT screen_name, n_users FROM exit_counts"

TOPS = (
    "visits AS (SELECT user_id, screen_name, count(screen_name) AS visits FROM seg_actions GROUP BY user_id, screen_name)",
    "tops AS (SELECT user_id, screen_name FROM (SELECT *, rank() OVER (PARTITION BY user_id ORDER BY visits DESC) AS rk "
    "FROM visits) WHERE rk = 1)",
    "top_counts AS (SELECT screen_name, CAST(count(screen_name) AS BIGINT) AS n_users FROM tops GROUP BY screen_name)",
)
TOP_SCREEN_COUNTS_SQL = _with(*BASE, SEG_ACTIONS, *TOPS) + "SELECT screen_name, n_users FROM top_counts"

LAST = (
    "last_rows AS (SELECT user_id, interaction, ts FROM (SELECT *, rank() OVER (PARTITION BY user_id ORDER BY ts DESC "
    "NULLS LAST) AS rk FROM seg_actions WHERE interaction IS NOT NULL AND interaction <> '') WHERE rk = 1)"
)
LAST_INTERACTIONS_SQL = _with(*BASE, SEG_ACTIONS, LAST) + "SELECT user_id, interaction, ts FROM last_rows"
LAST_ACTIVE_MONTHS_SQL = _with(*BASE, SEG_ACTIONS, LAST) + (
    "SELECT month, CAST(count(*) AS BIGINT) AS n_users, "
    + ratio("count(*)", "(SELECT count(DISTINCT user_id) FROM last_rows)", 2)
    + " AS share FROM (SELECT DISTINCT user_id, strftime(ts, '%Y-%m') AS month FROM last_rows) GROUP BY month"
)

SCREEN_TIME_SHARE_SQL = _with(*BASE, SEG_ACTIONS) + (
    ", credited AS (SELECT screen_name, date_sub('second', ts, nts) AS s FROM (SELECT screen_name, ts, lead(ts) OVER "
    "(PARTITION BY user_id, session_id ORDER BY ts, screen_name ASC NULLS LAST) AS nts FROM seg_actions "
    "WHERE ts IS NOT NULL) WHERE nts IS NOT NULL)\n"
    "SELECT screen_name, CAST(sum(s) AS BIGINT) AS seconds, CASE WHEN (SELECT sum(s) FROM credited) = 0 THEN NULL "
    "ELSE CAST(sum(s) AS DOUBLE) / (SELECT sum(s) FROM credited) END AS share FROM credited GROUP BY screen_name"
)

POTENTIAL_POWER_USERS_SQL = _with(*BASE, SEG_ACTIONS, SHARES, *EXITS[:2], *TOPS[:2]) + (
    "SELECT s.user_id, (c.n >= 2 AND s.user_id IN (SELECT user_id FROM tops WHERE screen_name = "
    f"'{SCREEN}') AND coalesce((SELECT e.screen_name = '{SCREEN}' FROM user_exit e WHERE e.user_id = s.user_id), false))"
    " AS is_candidate FROM segment s JOIN in_version_counts c ON c.user_id = s.user_id"
)


def _top_name(counts: str) -> str:
    return (
        f"(SELECT screen_name FROM {counts} WHERE screen_name IS NOT NULL AND n_users > 0 "
        "ORDER BY n_users DESC, screen_name ASC LIMIT 1)"
    )


SEGMENT_SUMMARY_SQL = (
    _with(*BASE, SEG_ACTIONS, *FIRSTS, FIRST_SPLIT, SHARES, *GAPS, *EXITS, *TOPS)
    + ", gap_trim AS (SELECT mean_kept FROM (WITH "
    + _trimmed("SELECT gap_minutes AS v FROM gaps")
    + " SELECT mean_kept FROM trimmed))"
    + ", dur_trim AS (SELECT mean_kept FROM (WITH kept0 AS (SELECT * FROM typed WHERE user_id IS NOT NULL AND user_id "
    "NOT IN (SELECT user_id FROM staff_accounts)), "
    f"ids0 AS (SELECT DISTINCT session_id FROM kept0 WHERE user_id IN (SELECT user_id FROM segment0) AND {IN_VERSION} "
    f"AND interaction = '{PRESS}' AND session_id IS NOT NULL), "
    "dur0 AS (SELECT date_sub('minute', min(ts), max(ts)) AS minutes FROM kept0 WHERE session_id IN "
    "(SELECT session_id FROM ids0) GROUP BY user_id, session_id), "
    + _trimmed("SELECT minutes AS v FROM dur0")
    + " SELECT mean_kept FROM trimmed))\n"
    "SELECT CAST(n_cohort AS BIGINT) AS n_cohort, "
    + ratio("n_first", "n_cohort", 2)
    + " AS share_first, (SELECT "
    + ratio("count_if(n >= 2)", "count(*)", 2)
    + " FROM in_version_counts) AS share_repeat, (SELECT mean_kept FROM gap_trim) AS trimmed_gap_minutes, "
    "(SELECT mean_kept FROM dur_trim) AS trimmed_session_minutes, "
    + _top_name("exit_counts")
    + " AS top_exit_screen, "
    + _top_name("top_counts")
    + " AS top_screen FROM split_counts"
)
# The duration branch needs the segment built from rows without the catch-all account.
SEGMENT_SUMMARY_SQL = SEGMENT_SUMMARY_SQL.replace(
    "WITH typed AS",
    "WITH typed AS",
    1,
).replace(
    "seg_rows AS (SELECT * FROM kept WHERE user_id IN (SELECT user_id FROM segment))",
    "seg_rows AS (SELECT * FROM kept WHERE user_id IN (SELECT user_id FROM segment)),\n"
    "kept_nc AS (SELECT * FROM typed WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM staff_accounts)),\n"
    "segment0 AS (SELECT user_id FROM kept_nc GROUP BY user_id HAVING count(DISTINCT session_id) >= 2 "
    f"INTERSECT SELECT user_id FROM kept_nc WHERE {IN_VERSION} AND screen_name = '{SCREEN}' AND interaction = '{PRESS}' "
    "EXCEPT SELECT owner_id FROM owned_events WHERE owner_id IS NOT NULL)",
    1,
)

INGEST_USER_ACTIONS_SQL = _with(TYPED) + (
    "SELECT action_id, user_id, session_id, app_version, screen_name, interaction, ts, received_at, n_copies FROM ("
    "SELECT *, count(*) OVER (PARTITION BY action_id) AS n_copies, row_number() OVER (PARTITION BY action_id "
    "ORDER BY received_at, user_id NULLS FIRST, session_id NULLS FIRST, app_version NULLS FIRST, "
    "screen_name NULLS FIRST, interaction NULLS FIRST, ts NULLS FIRST) AS r FROM typed) WHERE r = 1"
)
INGEST_OWNED_EVENTS_SQL = "SELECT DISTINCT event_id, owner_id, title, status, created_at FROM owned_events"
QUARANTINE_BAD_TIMES_SQL = _with(TYPED) + "SELECT DISTINCT action_id, user_id, created_at FROM typed WHERE ts IS NULL"
SESSION_FACTS_SQL = _with(TYPED, KEPT) + (
    "SELECT user_id, session_id, min(ts) AS first_ts, max(ts) AS last_ts, "
    "date_sub('minute', min(ts), max(ts)) AS minutes, count(DISTINCT action_id) AS n_actions, "
    f"count(DISTINCT app_version) AS n_versions, coalesce(bool_or(interaction = '{PRESS}'), false) AS has_attempt "
    "FROM kept GROUP BY user_id, session_id"
)
LIVE_HOURLY_ATTEMPTS_SQL = _with(TYPED, KEPT) + (
    "SELECT date_trunc('hour', ts) AS hour, app_version, count(DISTINCT action_id) AS n_presses, "
    f"count(DISTINCT user_id) AS n_users FROM kept WHERE ts IS NOT NULL AND interaction = '{PRESS}' "
    "GROUP BY 1, 2"
)

# Log-wide metrics over kept rows with a readable time.
TIMED = "timed AS (SELECT * FROM kept WHERE ts IS NOT NULL)"


def _active(grain: str) -> str:
    return _with(TYPED, KEPT, TIMED) + (
        f"SELECT CAST(date_trunc('{grain}', ts) AS DATE) AS period, count(DISTINCT user_id) AS n_users "
        "FROM timed GROUP BY 1"
    )


DAILY_ACTIVE_USERS_SQL = _active("day")
WEEKLY_ACTIVE_USERS_SQL = _active("week")
MONTHLY_ACTIVE_USERS_SQL = _active("month")


def _retention(grain: str) -> str:
    step = "(date_diff('week', c.cohort_period, a.period))" if grain == "week" else (
        "(date_diff('month', c.cohort_period, a.period))"
    )
    return _with(
        TYPED,
        KEPT,
        TIMED,
        f"act AS (SELECT DISTINCT user_id, CAST(date_trunc('{grain}', ts) AS DATE) AS period FROM timed)",
        "cohort AS (SELECT user_id, min(period) AS cohort_period FROM act GROUP BY user_id)",
        "sizes AS (SELECT cohort_period, count(*) AS size FROM cohort GROUP BY 1)",
        f"cells AS (SELECT c.cohort_period, {step} AS period_index, count(*) AS n_users FROM act a "
        "JOIN cohort c USING (user_id) GROUP BY 1, 2)",
    ) + (
        f"SELECT cohort_period, CAST(period_index AS BIGINT) AS period_index, n_users, "
        f"{ratio('n_users', 'size', 4)} AS rate FROM cells JOIN sizes USING (cohort_period)"
    )


WEEKLY_RETENTION_SQL = _retention("week")
MONTHLY_RETENTION_SQL = _retention("month")


def _churn(grain: str) -> str:
    nxt = "a.period + INTERVAL 7 DAY" if grain == "week" else "a.period + INTERVAL 1 MONTH"
    return _with(
        TYPED,
        KEPT,
        TIMED,
        f"act AS (SELECT DISTINCT user_id, CAST(date_trunc('{grain}', ts) AS DATE) AS period FROM timed)",
        f"flags AS (SELECT a.period, a.user_id, EXISTS (SELECT 1 FROM act b WHERE b.user_id = a.user_id "
        f"AND b.period = CAST({nxt} AS DATE)) AS back FROM act a)",
    ) + (
        "SELECT period, count(*) AS n_active, count_if(NOT back) AS n_churned, "
        f"{ratio('count_if(NOT back)', 'count(*)', 4)} AS rate FROM flags "
        "WHERE period < (SELECT max(period) FROM act) GROUP BY period"
    )


WEEKLY_CHURN_SQL = _churn("week")
MONTHLY_CHURN_SQL = _churn("month")

CONVERSION_FUNNEL_SQL = _with(
    TYPED,
    KEPT,
    "s1 AS (SELECT DISTINCT user_id FROM kept)",
    f"s2 AS (SELECT DISTINCT user_id FROM kept WHERE {IN_VERSION} AND screen_name = '{SCREEN}' "
    f"AND interaction = '{PRESS}')",
    "s3 AS (SELECT user_id FROM s2 WHERE user_id IN (SELECT owner_id FROM owned_events WHERE owner_id IS NOT NULL))",
    "c AS (SELECT (SELECT count(*) FROM s1) AS n1, (SELECT count(*) FROM s2) AS n2, (SELECT count(*) FROM s3) AS n3)",
) + (
    "SELECT 'active' AS step, CAST(1 AS BIGINT) AS step_index, n1 AS n_users, CAST(NULL AS DOUBLE) AS rate FROM c "
    f"UNION ALL SELECT 'attempted', 2, n2, {ratio('n2', 'n1', 4)} FROM c "
    f"UNION ALL SELECT 'owns_outcome', 3, n3, {ratio('n3', 'n2', 4)} FROM c"
)

DAILY_INTERACTIVITY_SQL = _with(
    TYPED,
    KEPT,
    TIMED,
    "acts AS (SELECT DISTINCT ON (action_id) * FROM timed ORDER BY action_id, received_at)",
    "d AS (SELECT CAST(ts AS DATE) AS day, count(DISTINCT user_id) AS n_users, "
    "count(DISTINCT (user_id, coalesce(session_id, '<none>'), session_id IS NULL)) AS n_sessions, "
    "count_if(interaction IS NOT NULL AND interaction <> '') AS n_interactions FROM acts GROUP BY 1)",
) + (
    f"SELECT day, n_users, n_sessions, n_interactions, {ratio('n_interactions', 'n_users', 4)} AS per_user, "
    f"{ratio('n_interactions', 'n_sessions', 4)} AS per_session FROM d"
)

NEW_VS_RETURNING_DAILY_SQL = _with(
    TYPED,
    KEPT,
    TIMED,
    "days AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM timed)",
    "firsts AS (SELECT user_id, min(day) AS first_day FROM days GROUP BY 1)",
) + (
    "SELECT day, count(*) AS n_users, count_if(day = first_day) AS n_new, count_if(day <> first_day) AS n_returning "
    "FROM days JOIN firsts USING (user_id) GROUP BY day"
)

DAILY_STICKINESS_SQL = _with(
    TYPED,
    KEPT,
    TIMED,
    "days AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM timed)",
    "dau AS (SELECT day, count(*) AS dau FROM days GROUP BY day)",
    "mau AS (SELECT d.day, count(DISTINCT u.user_id) AS mau FROM dau d JOIN days u "
    "ON u.day BETWEEN d.day - INTERVAL 29 DAY AND d.day GROUP BY d.day)",
) + f"SELECT day, dau, mau, {ratio('dau', 'mau', 4)} AS ratio FROM dau JOIN mau USING (day)"

HOURLY_ACTIVITY_HEATMAP_SQL = _with(TYPED, KEPT, TIMED) + (
    "SELECT CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour, "
    "count(DISTINCT action_id) AS n_actions, count(DISTINCT user_id) AS n_users FROM timed GROUP BY 1, 2"
)

LATE_ARRIVAL_REPORT_SQL = _with(
    TYPED,
    "acts AS (SELECT action_id, min(ts) AS ts, min(received_at) AS received_at FROM typed WHERE ts IS NOT NULL "
    "GROUP BY action_id)",
) + (
    "SELECT CAST(ts AS DATE) AS day, count(*) AS n_actions, "
    "count_if(received_at >= ts + INTERVAL 1 HOUR) AS n_late FROM acts GROUP BY 1"
)

VERSION_ADOPTION_SQL = _with(
    TYPED,
    KEPT,
    TIMED,
    "per AS (SELECT CAST(ts AS DATE) AS day, app_version, count(DISTINCT user_id) AS n_users FROM timed GROUP BY 1, 2)",
    "tot AS (SELECT CAST(ts AS DATE) AS day, count(DISTINCT user_id) AS n FROM timed GROUP BY 1)",
) + (
    f"SELECT day, app_version, n_users, {ratio('n_users', 'n', 4)} AS share, "
    "coalesce(app_version IN (SELECT app_version FROM app_releases), false) AS listed FROM per JOIN tot USING (day)"
)

FAILED_ATTEMPT_SHARE_BY_VERSION_SQL = _with(
    TYPED,
    KEPT,
    f"att AS (SELECT DISTINCT app_version, user_id FROM kept WHERE screen_name = '{SCREEN}' "
    f"AND interaction = '{PRESS}')",
    "own AS (SELECT DISTINCT owner_id FROM owned_events WHERE owner_id IS NOT NULL)",
    "c AS (SELECT app_version, count(*) AS n_users, count_if(user_id NOT IN (SELECT owner_id FROM own)) AS n_failed "
    "FROM att GROUP BY app_version)",
) + f"SELECT app_version, n_users, n_failed, {ratio('n_failed', 'n_users', 4)} AS share FROM c"

ATTEMPT_TO_OUTCOME_LAG_SQL = _with(
    TYPED,
    KEPT,
    f"firsts AS (SELECT user_id, min(ts) AS first_attempt_ts FROM kept WHERE interaction = '{PRESS}' "
    "AND ts IS NOT NULL GROUP BY user_id)",
    "outs AS (SELECT f.user_id, min(o.created_at) AS first_outcome_at FROM firsts f JOIN owned_events o "
    "ON o.owner_id = f.user_id AND o.created_at >= f.first_attempt_ts GROUP BY f.user_id)",
) + (
    "SELECT f.user_id, f.first_attempt_ts, o.first_outcome_at, "
    "date_sub('minute', f.first_attempt_ts, o.first_outcome_at) AS lag_minutes "
    "FROM firsts f LEFT JOIN outs o USING (user_id)"
)

SHARED_SESSION_IDS_SQL = (
    "SELECT session_id, count(DISTINCT user_id) AS n_users, count(DISTINCT action_id) AS n_actions "
    "FROM user_actions WHERE session_id IS NOT NULL AND user_id IS NOT NULL GROUP BY session_id "
    "HAVING count(DISTINCT user_id) >= 2"
)

USER_ACTIVITY_PROFILE_SQL = _with(
    TYPED,
    KEPT,
    *SEGMENT,
    "acts AS (SELECT DISTINCT ON (user_id, action_id) * FROM kept ORDER BY user_id, action_id, received_at)",
) + (
    "SELECT user_id, count(*) AS n_actions, count(DISTINCT session_id) AS n_sessions, "
    f"count_if(coalesce(interaction = '{PRESS}', false)) AS n_attempts, min(ts) AS first_ts, max(ts) AS last_ts, "
    "count(DISTINCT CAST(ts AS DATE)) AS active_days, "
    "user_id IN (SELECT owner_id FROM owned_events WHERE owner_id IS NOT NULL) AS owns_event, "
    "user_id IN (SELECT user_id FROM segment) AS in_segment FROM acts GROUP BY user_id"
)

SCREEN_TRANSITIONS_SQL = _with(
    TYPED,
    KEPT,
    TIMED,
    "acts AS (SELECT DISTINCT ON (user_id, action_id) * FROM timed ORDER BY user_id, action_id, received_at)",
    "seq AS (SELECT user_id, screen_name AS from_screen, lead(screen_name) OVER (PARTITION BY user_id, session_id "
    "ORDER BY ts, screen_name COLLATE \"C\" NULLS LAST, action_id) AS to_screen, lead(action_id) OVER "
    "(PARTITION BY user_id, session_id ORDER BY ts, screen_name COLLATE \"C\" NULLS LAST, action_id) AS nxt FROM acts)",
) + (
    "SELECT from_screen, to_screen, count(*) AS n_moves, count(DISTINCT user_id) AS n_users FROM seq "
    "WHERE nxt IS NOT NULL GROUP BY 1, 2"
)

def _segment_size(grain: str, step: str) -> str:
    return _with(
        TYPED,
        KEPT,
        TIMED,
        f"periods AS (SELECT DISTINCT CAST(date_trunc('{grain}', ts) AS DATE) AS {grain} FROM timed)",
        f"ends AS (SELECT {grain}, CAST({grain} + INTERVAL {step} AS TIMESTAMP) AS upto FROM periods)",
        f"sized AS (SELECT e.{grain}, (SELECT count(*) FROM (SELECT t.user_id FROM timed t WHERE t.ts < e.upto "
        "GROUP BY t.user_id HAVING count(DISTINCT t.session_id) >= 2 "
        f"AND bool_or({IN_VERSION} AND screen_name = '{SCREEN}' AND interaction = '{PRESS}') "
        "AND t.user_id NOT IN (SELECT owner_id FROM owned_events WHERE owner_id IS NOT NULL AND created_at < e.upto))"
        ") AS n_users FROM ends e)",
    ) + f"SELECT {grain}, n_users FROM sized"


SEGMENT_SIZE_BY_MONTH_SQL = _segment_size("month", "1 MONTH")
SEGMENT_SIZE_BY_WEEK_SQL = _segment_size("week", "7 DAY")

SESSION_EXIT_RATES_SQL = _with(
    TYPED,
    KEPT,
    TIMED,
    "ex AS (SELECT user_id, session_id, screen_name FROM (SELECT *, row_number() OVER (PARTITION BY user_id, "
    "session_id ORDER BY ts DESC, screen_name ASC NULLS LAST) AS r FROM timed) WHERE r = 1)",
    "vis AS (SELECT DISTINCT user_id, session_id, screen_name FROM timed)",
    "c AS (SELECT v.screen_name, count(*) AS n_sessions, count(e.user_id) AS n_exits FROM vis v LEFT JOIN ex e "
    "ON e.user_id = v.user_id AND e.session_id IS NOT DISTINCT FROM v.session_id "
    "AND e.screen_name IS NOT DISTINCT FROM v.screen_name GROUP BY v.screen_name)",
) + f"SELECT screen_name, n_sessions, n_exits, {ratio('n_exits', 'n_sessions', 4)} AS exit_rate FROM c"

REFERRAL_DEPTH_SQL = """WITH RECURSIVE walk(start, cur, path) AS (
  SELECT user_id, user_id, [user_id] FROM app_users
  UNION ALL
  SELECT w.start, u.invited_by, list_append(w.path, u.invited_by)
  FROM walk w JOIN app_users u ON u.user_id = w.cur
  WHERE u.invited_by IS NOT NULL
    AND u.invited_by IN (SELECT user_id FROM app_users)
    AND NOT list_contains(w.path, u.invited_by)
),
ends AS (
  SELECT start, arg_max(path, len(path)) AS path FROM walk GROUP BY start
)
SELECT e.start AS user_id, CAST(len(e.path) - 1 AS BIGINT) AS depth, e.path[len(e.path)] AS root_id,
  coalesce(u.invited_by IN (SELECT user_id FROM app_users) AND list_contains(e.path, u.invited_by), false)
    AS in_cycle
FROM ends e JOIN app_users u ON u.user_id = e.path[len(e.path)]"""

# Over actions counted once: the earliest delivery of each.
FOLDED = f"folded AS ({INGEST_USER_ACTIONS_SQL})"
FOLDED_KEPT = (
    "kept AS (SELECT * FROM folded WHERE user_id IS NOT NULL AND user_id NOT IN "
    "(SELECT user_id FROM staff_accounts WHERE kind <> 'catch_all'))"
)
ATTEMPT = f"coalesce({IN_VERSION} AND screen_name = '{SCREEN}' AND interaction = '{PRESS}', false)"

CONVERSION_BY_PERIOD_SQL = _with(
    FOLDED,
    FOLDED_KEPT,
    "grains AS (SELECT unnest(['week', 'month']) AS grain)",
    f"users AS (SELECT grain, CAST(date_trunc(grain, ts) AS DATE) AS period, user_id, bool_or({ATTEMPT}) AS tried "
    "FROM kept, grains WHERE ts IS NOT NULL GROUP BY ALL)",
    "flagged AS (SELECT *, tried AND EXISTS (SELECT 1 FROM owned_events o WHERE o.owner_id = users.user_id AND o.created_at < "
    "users.period + CASE grain WHEN 'week' THEN INTERVAL 7 DAY ELSE INTERVAL 1 MONTH END) AS owns FROM users)",
    "counts AS (SELECT grain, period, count(*) AS n_active, count_if(tried) AS n_attempted, count_if(owns) AS n_converted "
    "FROM flagged GROUP BY ALL)",
) + (
    f"SELECT *, {ratio('n_attempted', 'n_active', 4)} AS attempt_rate, {ratio('n_converted', 'n_attempted', 4)} AS conversion_rate FROM counts"
)
# The segment is built anew for the end of every week, and compared with the week before.
WEEKLY_SEGMENT_FLOW_SQL = _with(
    FOLDED,
    FOLDED_KEPT,
    "timed AS (SELECT * FROM kept WHERE ts IS NOT NULL)",
    "weeks AS (SELECT *, row_number() OVER (ORDER BY week) AS n FROM (SELECT DISTINCT CAST(date_trunc('week', ts) AS DATE) AS week FROM timed))",
    "tried AS (SELECT n, week, user_id FROM timed JOIN weeks ON ts < week + INTERVAL 7 DAY GROUP BY n, week, user_id "
    f"HAVING count(DISTINCT session_id) >= 2 AND bool_or({ATTEMPT}))",
    "members AS (SELECT * FROM tried WHERE NOT EXISTS "
    "(SELECT 1 FROM owned_events o WHERE o.owner_id = tried.user_id AND o.created_at < tried.week + INTERVAL 7 DAY))",
) + (
    "SELECT week, (SELECT count(*) FROM members m WHERE m.n = w.n) AS n_users, "
    "(SELECT count(*) FROM members m WHERE m.n = w.n AND user_id NOT IN (SELECT user_id FROM members p WHERE p.n = w.n - 1)) AS n_entered, "
    "(SELECT count(*) FROM members p WHERE p.n = w.n - 1 AND user_id NOT IN (SELECT user_id FROM members m WHERE m.n = w.n)) AS n_left_as_owner "
    "FROM weeks w"
)
SESSION_FACTS_BY_VERSION_SQL = _with(FOLDED, FOLDED_KEPT) + (
    "SELECT user_id, session_id, app_version, min(ts) AS first_ts, max(ts) AS last_ts, date_sub('minute', min(ts), max(ts)) AS minutes, "
    f"count(*) AS n_actions, coalesce(bool_or(interaction = '{PRESS}'), false) AS has_attempt, "
    "coalesce(app_version IN (SELECT app_version FROM app_releases), false) AS listed FROM kept GROUP BY user_id, session_id, app_version"
)
NAME_VARIANTS_SQL = _with(
    FOLDED,
    "named AS (SELECT 'screen_name' AS column_name, screen_name AS value, user_id FROM folded UNION ALL "
    "SELECT 'interaction', interaction, user_id FROM folded UNION ALL SELECT 'app_version', app_version, user_id FROM folded)",
    "counts AS (SELECT column_name, value, count(*) AS n_actions, count(DISTINCT user_id) AS n_users FROM named WHERE value IS NOT NULL GROUP BY ALL)",
    "told AS (SELECT *, first_value(value) OVER (PARTITION BY column_name, regexp_replace(lower(value), '[\\s\\x{85}\\p{Z}]+', '', 'g') "
    "ORDER BY n_actions DESC, value) AS usual_value FROM counts)",
) + "SELECT column_name, value, usual_value, n_actions, n_users FROM told WHERE value <> usual_value"

# Sessions whose last action is more than half an hour before the latest action of any user.
LIVE_ENDED_SESSIONS_SQL = _with(
    FOLDED,
    FOLDED_KEPT,
    TIMED,
    "sessions AS (SELECT user_id, session_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_actions, "
    f"coalesce(bool_or(interaction = '{PRESS}'), false) AS has_attempt FROM timed GROUP BY user_id, session_id)",
) + (
    "SELECT user_id, session_id, first_ts, last_ts, date_sub('minute', first_ts, last_ts) AS minutes, n_actions, has_attempt "
    "FROM sessions WHERE last_ts + INTERVAL 30 MINUTE < (SELECT max(ts) FROM timed)"
)
