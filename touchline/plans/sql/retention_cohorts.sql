cohort AS (
    SELECT user_id, DATE '1970-01-01' + CAST(floor(event_timestamp / 86400) AS INTEGER) AS registration_date
    FROM first_registration_t
),
answer AS (
    SELECT c.registration_date, CAST(count(*) AS BIGINT) AS cohort_users,
           CASE WHEN c.registration_date + 1 <= (SELECT max(date) FROM session_data_t)
                THEN CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM session_data_t s WHERE s.user_id = c.user_id AND s.date = c.registration_date + 1)) AS BIGINT) END AS day_1_users,
           CASE WHEN c.registration_date + 7 <= (SELECT max(date) FROM session_data_t)
                THEN CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM session_data_t s WHERE s.user_id = c.user_id AND s.date = c.registration_date + 7)) AS BIGINT) END AS day_7_users,
           CASE WHEN c.registration_date + 30 <= (SELECT max(date) FROM session_data_t)
                THEN CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM session_data_t s WHERE s.user_id = c.user_id AND s.date = c.registration_date + 30)) AS BIGINT) END AS day_30_users
    FROM cohort c GROUP BY c.registration_date
)
