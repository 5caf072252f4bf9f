answer AS (
    SELECT DATE '1970-01-01' + CAST(floor(event_timestamp / 86400) AS INTEGER) AS date, device,
           CAST(count(*) AS BIGINT) AS new_users
    FROM first_registration_t GROUP BY ALL
)
