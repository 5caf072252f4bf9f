match_events AS (SELECT * FROM clean WHERE event_type = 'match'),
starts AS (
    SELECT match_id, min(event_timestamp) AS start_ts FROM match_events
    WHERE home_goals IS NULL AND away_goals IS NULL GROUP BY match_id
),
timed AS (
    SELECT match_id, event_timestamp AS end_ts, home_user, away_user, home_goals, away_goals FROM (
        SELECT e.*, row_number() OVER (PARTITION BY e.match_id ORDER BY e.event_timestamp, e.event_id) AS rn
        FROM match_events e JOIN starts s ON e.match_id = s.match_id
        WHERE e.home_goals IS NOT NULL AND e.away_goals IS NOT NULL AND e.event_timestamp >= s.start_ts
    ) WHERE rn = 1
),
steps AS (
    SELECT user_id, device, event_timestamp AS since,
        (SELECT min(session_start) FROM session_bounds_t s
         WHERE s.user_id = f.user_id AND s.session_start BETWEEN f.event_timestamp AND f.event_timestamp + 604800) AS played_at
    FROM first_registration_t f
),
reached AS (
    SELECT *,
        EXISTS (SELECT 1 FROM timed t WHERE (t.home_user = steps.user_id OR t.away_user = steps.user_id)
                AND t.end_ts BETWEEN steps.played_at AND steps.since + 604800) AS matched,
        EXISTS (SELECT 1 FROM timed t
                WHERE ((t.home_user = steps.user_id AND home_goals > away_goals) OR (t.away_user = steps.user_id AND home_goals < away_goals))
                AND t.end_ts BETWEEN steps.played_at AND steps.since + 604800) AS won
    FROM steps
),
answer AS (
    SELECT DATE '1970-01-01' + CAST(floor(since / 86400) AS INTEGER) AS date, device, count(*) AS registered,
           count(played_at) AS played, count(*) FILTER (matched) AS matched, count(*) FILTER (won) AS won
    FROM reached GROUP BY ALL
)
