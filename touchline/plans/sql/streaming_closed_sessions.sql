newest AS (SELECT max(event_timestamp) AS ts FROM valid WHERE event_type = 'session_ping'),
answer AS (
    SELECT user_id, session_start, session_end, session_duration, date
    FROM session_bounds_t, newest
    WHERE newest.ts - session_end > 7 * 86400 + 60
)
