answer AS (
    SELECT date, CAST(count(*) AS BIGINT) AS active_users, CAST(sum(session_count) AS BIGINT) AS number_of_sessions
    FROM session_data_t WHERE session_count > 0 GROUP BY date
)
