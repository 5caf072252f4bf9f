errors AS (
    SELECT event_id, event_timestamp, build, user_id, DATE '1970-01-01' + CAST(floor(event_timestamp / 86400) AS INTEGER) AS date
    FROM (
        SELECT event_id, event_timestamp, event_data['build'] AS build, event_data['user_id'] AS user_id,
               row_number() OVER (PARTITION BY event_id
                   ORDER BY event_timestamp, event_data['build'] NULLS FIRST, event_data['user_id'] NULLS FIRST) AS rn
        FROM game_events
        WHERE event_type = 'app_error' AND event_id IS NOT NULL AND event_timestamp BETWEEN -62135596800 AND 253402300799
    ) WHERE rn = 1
),
interrupted AS (
    SELECT DISTINCT e.date, e.build, s.user_id, s.session_id
    FROM errors e JOIN session_bounds_t s
      ON e.user_id = s.user_id AND e.event_timestamp BETWEEN s.session_start AND s.session_end + 60
),
days AS (
    SELECT DATE '1970-01-01' + CAST(day AS INTEGER) AS date, count(*) AS sessions
    FROM (SELECT unnest(range(CAST(floor(session_start / 86400) AS BIGINT), CAST(floor((session_end + 60) / 86400) AS BIGINT) + 1)) AS day
          FROM session_bounds_t) GROUP BY 1
),
answer AS (
    SELECT r.date, r.build, r.errors, r.interrupted_sessions, coalesce(d.sessions, 0) AS sessions,
           r.interrupted_sessions / nullif(coalesce(d.sessions, 0), 0) AS interrupted_share
    FROM (
        SELECT e.date, e.build, count(*) AS errors,
               (SELECT count(*) FROM interrupted i WHERE i.date = e.date AND i.build IS NOT DISTINCT FROM e.build) AS interrupted_sessions
        FROM errors e GROUP BY e.date, e.build
    ) r LEFT JOIN days d ON d.date = r.date
)
