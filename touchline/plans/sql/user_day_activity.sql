days AS (
    SELECT user_id, date FROM session_data_t UNION SELECT user_id, date FROM match_data_t
),
answer AS (
    SELECT d.user_id, d.date,
           CAST(coalesce(s.session_count, 0) AS BIGINT) AS session_count,
           CAST(coalesce(s.time_spent_in_game, 0) AS BIGINT) AS time_spent_in_game,
           CAST(coalesce(m.total_duration, 0) AS BIGINT) AS total_duration,
           CAST(coalesce(m.total_points_home, 0) AS BIGINT) AS total_points_home,
           CAST(coalesce(m.total_points_away, 0) AS BIGINT) AS total_points_away
    FROM days d
    LEFT JOIN session_data_t s ON s.user_id = d.user_id AND s.date = d.date
    LEFT JOIN match_data_t m ON m.user_id = d.user_id AND m.date = d.date
)
