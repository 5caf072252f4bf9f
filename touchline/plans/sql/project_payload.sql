answer AS (
    SELECT event_id, event_type, event_timestamp, user_id, country, device, marker, match_id, home_user, away_user,
           home_goals, away_goals
    FROM projected WHERE event_type IN ('registration', 'session_ping', 'match')
)
