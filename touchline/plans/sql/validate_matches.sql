answer AS (
    SELECT event_id, event_timestamp, match_id, home_user, away_user, home_goals, away_goals
    FROM valid WHERE event_type = 'match'
)
