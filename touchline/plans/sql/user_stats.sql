report_users AS (
    SELECT user_id FROM registration_data_t UNION SELECT user_id FROM session_data_t UNION SELECT user_id FROM match_data_t
),
s_sum AS (
    SELECT user_id, sum(session_count) AS sessions, sum(time_spent_in_game) AS seconds
    FROM session_data_t WHERE true GROUP BY user_id
),
m_sum AS (
    SELECT user_id, sum(total_points_home) AS home, sum(total_points_away) AS away, sum(total_duration) AS match_seconds
    FROM match_data_t WHERE true GROUP BY user_id
),
logins AS (
    SELECT user_id, max(date) AS last_login FROM session_data_t WHERE date < DATE '2024-11-15' GROUP BY user_id
),
answer AS (
    SELECT u.user_id, r.country,
           strftime(r.registration_date_local_timezone, '%Y-%m-%d %H:%M:%S') AS registration_date_local_timezone,
           CAST(DATE '2024-11-15' - l.last_login AS INTEGER) AS days_since_last_login,
           CAST(coalesce(s.sessions, 0) AS BIGINT) AS number_of_sessions,
           CAST(coalesce(s.seconds, 0) AS BIGINT) AS time_spent_in_game,
           CAST(coalesce(m.home, 0) AS BIGINT) AS total_points_won_home,
           CAST(coalesce(m.away, 0) AS BIGINT) AS total_points_won_away,
           CASE WHEN coalesce(s.seconds, 0) = 0 THEN 0.0
                ELSE CAST((200 * 100 * CAST(coalesce(m.match_seconds, 0) AS HUGEINT) + s.seconds) // (2 * s.seconds) AS DOUBLE) / 100
           END AS percentage_time_spent_in_match
    FROM report_users u
    LEFT JOIN registration_data_t r ON r.user_id = u.user_id
    LEFT JOIN s_sum s ON s.user_id = u.user_id
    LEFT JOIN m_sum m ON m.user_id = u.user_id
    LEFT JOIN logins l ON l.user_id = u.user_id
)
