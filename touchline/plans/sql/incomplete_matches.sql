answer AS (
    SELECT match_id, CAST(count(*) AS BIGINT) AS start_events, min(event_timestamp) AS first_start
    FROM clean WHERE event_type = 'match' GROUP BY match_id
    HAVING count(*) FILTER (WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL) = 0
)
