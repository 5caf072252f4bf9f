-- uses: requests
asked AS (SELECT * FROM checked_requests WHERE endpoint = '/api/game-stats'),
periods AS (SELECT DISTINCT period_date FROM asked WHERE status = 200),
activity AS (
    SELECT p.period_date, count(s.user_id) AS active_users, count(DISTINCT s.user_id) AS distinct_users,
           coalesce(sum(s.session_count), 0) AS sessions
    FROM periods p LEFT JOIN session_data_t s ON s.session_count > 0 AND (p.period_date IS NULL OR s.date = p.period_date)
    GROUP BY p.period_date
),
totals AS (
    SELECT p.period_date, m.user_id, sum(m.total_points_home + m.total_points_away) AS points
    FROM periods p JOIN match_data_t m ON p.period_date IS NULL OR m.date = p.period_date
    GROUP BY p.period_date, m.user_id
),
leaders AS (
    SELECT t.period_date, list_sort(list(t.user_id)) AS users FROM totals t
    WHERE t.points = (SELECT max(x.points) FROM totals x WHERE x.period_date IS NOT DISTINCT FROM t.period_date)
    GROUP BY t.period_date
),
answer AS (
    SELECT a.request_id, a.status,
           CASE WHEN a.status = 200 THEN CAST(v.active_users AS BIGINT) END AS active_users,
           CASE WHEN a.status = 200 THEN CAST(v.distinct_users AS BIGINT) END AS distinct_active_users,
           CASE WHEN a.status = 200 THEN CAST(v.sessions AS BIGINT) END AS number_of_sessions,
           CASE WHEN a.status = 200 AND v.active_users > 0
                THEN CAST((200 * v.sessions + v.active_users) // (2 * v.active_users) AS DOUBLE) / 100 END AS avg_sessions_for_users,
           CASE WHEN a.status = 200 THEN coalesce(l.users, []) END AS user_with_most_points
    FROM asked a
    LEFT JOIN activity v ON a.status = 200 AND v.period_date IS NOT DISTINCT FROM a.period_date
    LEFT JOIN leaders l ON a.status = 200 AND l.period_date IS NOT DISTINCT FROM a.period_date
)
