match_events AS (SELECT * FROM clean WHERE event_type = 'match'),
starts AS (
    SELECT match_id, min(event_timestamp) AS start_ts FROM match_events
    WHERE home_goals IS NULL AND away_goals IS NULL GROUP BY match_id
),
ends AS (
    SELECT e.*, s.start_ts, row_number() OVER (PARTITION BY e.match_id ORDER BY e.event_timestamp, e.event_id) AS rn
    FROM match_events e JOIN starts s ON e.match_id = s.match_id
    WHERE e.home_goals IS NOT NULL AND e.away_goals IS NOT NULL AND e.event_timestamp >= s.start_ts
),
answer AS (
    SELECT match_id, DATE '1970-01-01' + CAST(floor(event_timestamp / 86400) AS INTEGER) AS date,
           home_user, away_user, home_goals, away_goals, event_timestamp - start_ts AS duration,
           CASE WHEN home_goals > away_goals THEN '1' WHEN home_goals < away_goals THEN '2' ELSE 'x' END AS result,
           CASE WHEN home_goals > away_goals THEN 3 WHEN home_goals < away_goals THEN 0 ELSE 1 END AS home_points,
           CASE WHEN home_goals > away_goals THEN 0 WHEN home_goals < away_goals THEN 3 ELSE 1 END AS away_points
    FROM ends WHERE rn = 1
)
