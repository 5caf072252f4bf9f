-- The event log as stored.
source_events AS (
    SELECT event_id, event_type, event_timestamp, event_data FROM game_events
)
