answer AS (
    SELECT user_id, event_id, event_timestamp, prev_timestamp, event_timestamp - prev_timestamp AS time_diff FROM ping_seq
)
