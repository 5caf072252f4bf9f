answer AS (
    SELECT user_id, date, session_count, time_spent_in_game FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY date DESC) AS rn
        FROM session_data_t WHERE date < DATE '2024-11-01'
    ) WHERE rn = 1
)
