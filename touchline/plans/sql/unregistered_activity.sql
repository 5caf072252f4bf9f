days AS (
    SELECT user_id, date, 1 AS s, 0 AS m FROM session_data_t
    UNION ALL
    SELECT user_id, date, 0, 1 FROM match_data_t
),
answer AS (
    SELECT user_id, CAST(sum(s) AS BIGINT) AS session_days, CAST(sum(m) AS BIGINT) AS match_days, min(date) AS first_active_date
    FROM days WHERE user_id NOT IN (SELECT user_id FROM registration_data_t) GROUP BY user_id
)
