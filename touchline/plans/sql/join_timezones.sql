answer AS (
    SELECT r.event_id, r.user_id, r.country, z.timezone FROM registrations_t r LEFT JOIN country_zones z ON r.country = z.country
)
