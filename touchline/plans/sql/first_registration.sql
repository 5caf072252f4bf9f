answer AS (SELECT user_id, event_id, event_timestamp, country, device, CAST(registrations AS BIGINT) AS registrations FROM first_registration_t)
