answer AS (
    SELECT r.country, s.date, CAST(count(*) AS BIGINT) AS active_users,
           CAST(sum(s.session_count) AS BIGINT) AS number_of_sessions, CAST(sum(s.time_spent_in_game) AS BIGINT) AS time_spent_in_game
    FROM session_data_t s LEFT JOIN registration_data_t r ON r.user_id = s.user_id
    GROUP BY r.country, s.date
)
