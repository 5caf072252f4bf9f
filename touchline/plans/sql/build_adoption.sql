seen AS (
    SELECT DATE '1970-01-01' + CAST(floor(event_timestamp / 86400) AS INTEGER) AS date,
           event_data['user_id'] AS user_id, event_data['build'] AS build
    FROM source_events
    WHERE event_id IS NOT NULL AND event_timestamp BETWEEN -62135596800 AND 253402300799
),
answer AS (
    SELECT date, build, CAST(count(DISTINCT user_id) AS BIGINT) AS active_players,
           count(DISTINCT user_id) / (SELECT count(DISTINCT d.user_id) FROM seen d WHERE d.date = s.date AND d.build IS NOT NULL) AS player_share
    FROM seen s WHERE user_id IS NOT NULL AND build IS NOT NULL GROUP BY date, build
)
