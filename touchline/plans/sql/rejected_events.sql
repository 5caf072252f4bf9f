answer AS (
    SELECT event_id, event_type, event_timestamp, reason FROM reasoned WHERE reason IS NOT NULL
)
