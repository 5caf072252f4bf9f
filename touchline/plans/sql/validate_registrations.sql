answer AS (
    SELECT event_id, event_timestamp, user_id, country, device FROM valid WHERE event_type = 'registration'
)
