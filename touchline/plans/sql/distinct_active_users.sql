answer AS (
    SELECT date, CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_active_users FROM session_data_t WHERE session_count > 0 GROUP BY date
    UNION ALL
    SELECT NULL, CAST(count(DISTINCT user_id) AS BIGINT) FROM session_data_t WHERE session_count > 0
)
