answer AS (SELECT user_id, event_id, event_timestamp, CAST(session_id AS BIGINT) AS session_id FROM ping_seq)
