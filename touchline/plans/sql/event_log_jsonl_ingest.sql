-- uses: delivery
answer AS (
    SELECT source_file, line_no, event_id, event_type, event_timestamp, event_data FROM delivery_events
)
