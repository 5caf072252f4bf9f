answer AS (
    SELECT r.event_id, r.user_id, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(r.event_timestamp) AS utc_time,
           CASE WHEN z.timezone IS NOT NULL
                THEN strftime(timezone(z.timezone, to_timestamp(r.event_timestamp)), '%Y-%m-%d %H:%M:%S') END AS local_time
    FROM registrations_t r LEFT JOIN country_zones z ON r.country = z.country
)
