answer AS (
    SELECT user_id, CAST(sum(session_count) AS BIGINT) AS number_of_sessions, CAST(sum(time_spent_in_game) AS BIGINT) AS time_spent_in_game
    FROM session_data_t GROUP BY user_id
)
