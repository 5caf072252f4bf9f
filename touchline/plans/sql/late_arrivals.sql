-- source: delivery_only
-- uses: delivery
loaded AS (
    SELECT DISTINCT event_type, event_id FROM game_events
    WHERE event_type IN ('registration', 'session_ping', 'match') AND event_id IS NOT NULL
      AND event_timestamp BETWEEN -62135596800 AND 253402300799
      AND (
        (event_type = 'registration' AND event_data['user_id'] IS NOT NULL AND event_data['country'] IS NOT NULL
             AND event_data['device_os'] IS NOT NULL)
        OR (event_type = 'session_ping' AND event_data['user_id'] IS NOT NULL)
        OR (event_type = 'match' AND event_data['match_id'] IS NOT NULL AND event_data['home_user_id'] IS NOT NULL
            AND event_data['away_user_id'] IS NOT NULL
            AND ((event_data['home_goals_scored'] IS NULL AND event_data['away_goals_scored'] IS NULL)
                 OR (coalesce(regexp_full_match(event_data['home_goals_scored'], '-?[0-9]{1,9}'), false)
                     AND coalesce(regexp_full_match(event_data['away_goals_scored'], '-?[0-9]{1,9}'), false))))
      )
),
answer AS (
    SELECT DATE '1970-01-01' + CAST(floor(c.event_timestamp / 86400) AS INTEGER) AS date,
           CAST(count(*) AS BIGINT) AS events, CAST(count(l.event_id) AS BIGINT) AS already_loaded
    FROM clean c LEFT JOIN loaded l ON l.event_type = c.event_type AND l.event_id = c.event_id
    GROUP BY 1
)
