match_events AS (SELECT * FROM clean WHERE event_type = 'match'),
starts AS (
    SELECT match_id, min(event_timestamp) AS start_ts FROM match_events
    WHERE home_goals IS NULL AND away_goals IS NULL GROUP BY match_id
),
timed AS (
    SELECT match_id, start_ts, event_timestamp AS end_ts, home_user, away_user FROM (
        SELECT e.*, s.start_ts, row_number() OVER (PARTITION BY e.match_id ORDER BY e.event_timestamp, e.event_id) AS rn
        FROM match_events e JOIN starts s ON e.match_id = s.match_id
        WHERE e.home_goals IS NOT NULL AND e.away_goals IS NOT NULL AND e.event_timestamp >= s.start_ts
    ) WHERE rn = 1
),
played AS (
    SELECT match_id, start_ts, end_ts, home_user AS user_id FROM timed
    UNION
    SELECT match_id, start_ts, end_ts, away_user FROM timed
),
met AS (
    SELECT s.user_id, s.session_id, p.match_id, greatest(p.start_ts, s.session_start) AS first, least(p.end_ts, s.session_end) AS last
    FROM session_bounds_t s JOIN played p ON p.user_id = s.user_id AND p.start_ts <= s.session_end AND p.end_ts >= s.session_start
),
-- Each second on its own, so that none counts twice.
seconds AS (
    SELECT user_id, session_id, count(DISTINCT second) AS match_seconds
    FROM (SELECT user_id, session_id, unnest(range(first, last)) AS second FROM met) GROUP BY user_id, session_id
),
counts AS (SELECT user_id, session_id, count(*) AS matches FROM met GROUP BY user_id, session_id),
answer AS (
    SELECT s.user_id, s.session_id, s.session_duration, coalesce(c.matches, 0) AS matches, coalesce(m.match_seconds, 0) AS match_seconds
    FROM session_bounds_t s
    LEFT JOIN counts c ON c.user_id = s.user_id AND c.session_id = s.session_id
    LEFT JOIN seconds m ON m.user_id = s.user_id AND m.session_id = s.session_id
)
