answer AS (
    SELECT event_id, event_timestamp, user_id, marker FROM valid WHERE event_type = 'session_ping'
)
