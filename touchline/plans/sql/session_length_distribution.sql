answer AS (
    SELECT date,
           CASE WHEN session_duration >= 1800 THEN '30m_plus' WHEN session_duration >= 300 THEN '5m_to_30m'
                WHEN session_duration >= 1 THEN 'under_5m' ELSE '0s' END AS band,
           CAST(count(*) AS BIGINT) AS sessions, CAST(sum(session_duration) AS BIGINT) AS total_seconds
    FROM session_bounds_t GROUP BY ALL
)
