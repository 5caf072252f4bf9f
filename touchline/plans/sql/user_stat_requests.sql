-- uses: requests
asked AS (SELECT * FROM checked_requests WHERE endpoint = '/api/user-stats'),
s_sums AS (
    SELECT a.request_id, sum(s.session_count) AS sessions, sum(s.time_spent_in_game) AS seconds
    FROM asked a JOIN session_data_t s ON s.user_id = a.user_id AND (a.period_date IS NULL OR s.date = a.period_date)
    WHERE a.status = 200 GROUP BY a.request_id
),
m_sums AS (
    SELECT a.request_id, sum(m.total_points_home) AS home, sum(m.total_points_away) AS away, sum(m.total_duration) AS match_seconds
    FROM asked a JOIN match_data_t m ON m.user_id = a.user_id AND (a.period_date IS NULL OR m.date = a.period_date)
    WHERE a.status = 200 GROUP BY a.request_id
),
logins AS (
    SELECT a.request_id, max(s.date) AS last_login
    FROM asked a JOIN session_data_t s ON s.user_id = a.user_id AND s.date < a.lookback_date
    WHERE a.status = 200 GROUP BY a.request_id
),
answer AS (
    SELECT a.request_id, a.status, a.user_id,
           CASE WHEN a.status = 200 THEN r.country END AS country,
           CASE WHEN a.status = 200 THEN strftime(r.registration_date_local_timezone, '%Y-%m-%d %H:%M:%S') END
               AS registration_date_local_timezone,
           CASE WHEN a.status = 200 THEN CAST(a.lookback_date - l.last_login AS INTEGER) END AS days_since_last_login,
           CASE WHEN a.status = 200 THEN CAST(coalesce(s.sessions, 0) AS BIGINT) END AS number_of_sessions,
           CASE WHEN a.status = 200 THEN CAST(coalesce(s.seconds, 0) AS BIGINT) END AS time_spent_in_game,
           CASE WHEN a.status = 200 THEN CAST(coalesce(m.home, 0) AS BIGINT) END AS total_points_won_home,
           CASE WHEN a.status = 200 THEN CAST(coalesce(m.away, 0) AS BIGINT) END AS total_points_won_away,
           CASE WHEN a.status <> 200 THEN NULL
                WHEN coalesce(s.seconds, 0) = 0 THEN 0.0
                ELSE CAST((200 * 100 * CAST(coalesce(m.match_seconds, 0) AS HUGEINT) + s.seconds) // (2 * s.seconds) AS DOUBLE) / 100
           END AS percentage_time_spent_in_match
    FROM asked a
    LEFT JOIN registration_data_t r ON r.user_id = a.user_id
    LEFT JOIN s_sums s ON s.request_id = a.request_id
    LEFT JOIN m_sums m ON m.request_id = a.request_id
    LEFT JOIN logins l ON l.request_id = a.request_id
)
