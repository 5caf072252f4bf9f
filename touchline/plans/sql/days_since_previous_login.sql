answer AS (
    SELECT user_id, date, previous_date, CAST(date - previous_date AS INTEGER) AS days_since_last_login FROM (
        SELECT user_id, date, lag(date) OVER (PARTITION BY user_id ORDER BY date) AS previous_date FROM session_data_t
    )
)
