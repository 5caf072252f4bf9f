-- The stored event log plus the events of the JSON Lines delivery.
source_events AS (
    SELECT event_id, event_type, event_timestamp, event_data FROM game_events
    UNION ALL
    SELECT event_id, event_type, event_timestamp, event_data FROM delivery_events
)
