answer AS (
    SELECT event_id, event_type, event_timestamp, event_data FROM game_events WHERE event_type = 'session_ping'
)
