-- Shared steps of the reference SQL (DuckDB): the event log cleaned, and the three daily tables.
-- Written the direct way, with ranking and lag windows over whole users and matches, so that it
-- checks the Spark plans independently.
projected AS (
    SELECT
        event_id,
        event_type,
        event_timestamp,
        event_data,
        event_data['user_id'] AS user_id,
        event_data['country'] AS country,
        event_data['device_os'] AS device,
        event_data['type'] AS marker,
        event_data['match_id'] AS match_id,
        event_data['home_user_id'] AS home_user,
        event_data['away_user_id'] AS away_user,
        event_data['home_goals_scored'] AS home_goals_text,
        event_data['away_goals_scored'] AS away_goals_text,
        CASE WHEN regexp_full_match(event_data['home_goals_scored'], '-?[0-9]{1,9}')
             THEN CAST(event_data['home_goals_scored'] AS INTEGER) END AS home_goals,
        CASE WHEN regexp_full_match(event_data['away_goals_scored'], '-?[0-9]{1,9}')
             THEN CAST(event_data['away_goals_scored'] AS INTEGER) END AS away_goals
    FROM source_events
),
reasoned AS (
    SELECT *,
        CASE
            WHEN event_type IS NULL OR event_type NOT IN ('registration', 'session_ping', 'match') THEN 'unknown_type'
            WHEN event_id IS NULL THEN 'null_id'
            WHEN event_timestamp IS NULL OR event_timestamp < -62135596800 OR event_timestamp > 253402300799 THEN 'bad_timestamp'
            WHEN event_type = 'registration' AND (user_id IS NULL OR country IS NULL OR device IS NULL) THEN 'missing_field'
            WHEN event_type = 'session_ping' AND user_id IS NULL THEN 'missing_field'
            WHEN event_type = 'match' AND (match_id IS NULL OR home_user IS NULL OR away_user IS NULL) THEN 'missing_field'
            WHEN event_type = 'match' AND NOT (
                (home_goals_text IS NULL AND away_goals_text IS NULL)
                OR (coalesce(regexp_full_match(home_goals_text, '-?[0-9]{1,9}'), false)
                    AND coalesce(regexp_full_match(away_goals_text, '-?[0-9]{1,9}'), false))
            ) THEN 'bad_goals'
        END AS reason
    FROM projected
),
valid AS (
    SELECT * FROM reasoned WHERE reason IS NULL
),
clean AS (
    SELECT event_type, event_id, event_timestamp, user_id, country, device, marker, match_id,
           home_user, away_user, home_goals, away_goals
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY event_type, event_id
            ORDER BY event_timestamp, user_id NULLS FIRST, country NULLS FIRST, device NULLS FIRST,
                     marker NULLS FIRST, match_id NULLS FIRST, home_user NULLS FIRST, away_user NULLS FIRST,
                     home_goals NULLS FIRST, away_goals NULLS FIRST
        ) AS rn
        FROM valid
    ) WHERE rn = 1
),
ping_seq AS (
    SELECT user_id, event_id, event_timestamp, prev_timestamp,
           sum(CASE WHEN prev_timestamp IS NULL OR event_timestamp - prev_timestamp > 60 THEN 1 ELSE 0 END)
               OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id ROWS UNBOUNDED PRECEDING) AS session_id
    FROM (
        SELECT user_id, event_id, event_timestamp,
               lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id) AS prev_timestamp
        FROM clean WHERE event_type = 'session_ping'
    )
),
session_bounds_t AS (
    SELECT user_id, CAST(session_id AS BIGINT) AS session_id, min(event_timestamp) AS session_start,
           max(event_timestamp) AS session_end, max(event_timestamp) - min(event_timestamp) AS session_duration,
           DATE '1970-01-01' + CAST(floor(min(event_timestamp) / 86400) AS INTEGER) AS date
    FROM ping_seq GROUP BY user_id, session_id
),
session_data_t AS (
    SELECT user_id, date, CAST(count(*) AS BIGINT) AS session_count,
           CAST(sum(session_duration) AS BIGINT) AS time_spent_in_game
    FROM session_bounds_t GROUP BY user_id, date
),
match_seq AS (
    SELECT *, lag(event_timestamp) OVER (
        PARTITION BY match_id
        ORDER BY event_timestamp, CASE WHEN home_goals IS NULL AND away_goals IS NULL THEN 0 ELSE 1 END, event_id
    ) AS prev_timestamp
    FROM clean WHERE event_type = 'match'
),
match_results_t AS (
    SELECT match_id, event_id AS end_event_id,
           DATE '1970-01-01' + CAST(floor(event_timestamp / 86400) AS INTEGER) AS date,
           home_user, away_user, home_goals, away_goals, event_timestamp - prev_timestamp AS duration,
           CASE WHEN home_goals > away_goals THEN '1' WHEN home_goals < away_goals THEN '2' ELSE 'x' END AS result,
           CASE WHEN home_goals > away_goals THEN 3 WHEN home_goals < away_goals THEN 0 ELSE 1 END AS home_points,
           CASE WHEN home_goals > away_goals THEN 0 WHEN home_goals < away_goals THEN 3 ELSE 1 END AS away_points
    FROM match_seq WHERE prev_timestamp IS NOT NULL
),
match_player_rows_t AS (
    SELECT end_event_id, 'home' AS side, match_id, home_user AS user_id, date, duration,
           home_points AS points_home, 0 AS points_away
    FROM match_results_t
    UNION ALL
    SELECT end_event_id, 'away' AS side, match_id, away_user AS user_id, date, duration,
           0 AS points_home, away_points AS points_away
    FROM match_results_t
),
match_data_t AS (
    SELECT user_id, date, CAST(sum(duration) AS BIGINT) AS total_duration,
           CAST(sum(points_home) AS BIGINT) AS total_points_home, CAST(sum(points_away) AS BIGINT) AS total_points_away
    FROM match_player_rows_t GROUP BY user_id, date
),
registrations_t AS (
    SELECT event_id, event_timestamp, user_id, country, device FROM clean WHERE event_type = 'registration'
),
first_registration_t AS (
    SELECT user_id, event_id, event_timestamp, country, device, registrations FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id) AS rn,
               count(*) OVER (PARTITION BY user_id) AS registrations
        FROM registrations_t
    ) WHERE rn = 1
),
registration_data_t AS (
    SELECT f.user_id, f.country,
           CASE WHEN z.timezone IS NOT NULL THEN timezone(z.timezone, to_timestamp(f.event_timestamp)) END
               AS registration_date_local_timezone,
           f.device
    FROM first_registration_t f LEFT JOIN country_zones z ON f.country = z.country
)
