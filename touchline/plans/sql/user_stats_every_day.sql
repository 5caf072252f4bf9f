days AS (
    SELECT user_id, date FROM session_data_t UNION SELECT user_id, date FROM match_data_t
),
answer AS (
    SELECT d.user_id, d.date, r.country,
           strftime(r.registration_date_local_timezone, '%Y-%m-%d %H:%M:%S') AS registration_date_local_timezone,
           CAST(d.date - (SELECT max(x.date) FROM session_data_t x WHERE x.user_id = d.user_id AND x.date < d.date) AS INTEGER)
               AS days_since_last_login,
           CAST(coalesce(s.session_count, 0) AS BIGINT) AS number_of_sessions,
           CAST(coalesce(s.time_spent_in_game, 0) AS BIGINT) AS time_spent_in_game,
           CAST(coalesce(m.total_points_home, 0) AS BIGINT) AS total_points_won_home,
           CAST(coalesce(m.total_points_away, 0) AS BIGINT) AS total_points_won_away,
           CASE WHEN coalesce(s.time_spent_in_game, 0) = 0 THEN 0.0
                ELSE CAST((200 * 100 * CAST(coalesce(m.total_duration, 0) AS HUGEINT) + s.time_spent_in_game) // (2 * s.time_spent_in_game) AS DOUBLE) / 100
           END AS percentage_time_spent_in_match
    FROM days d
    LEFT JOIN registration_data_t r ON r.user_id = d.user_id
    LEFT JOIN session_data_t s ON s.user_id = d.user_id AND s.date = d.date
    LEFT JOIN match_data_t m ON m.user_id = d.user_id AND m.date = d.date
)
