-- Each minute of a session on its own: clocks never change within a minute.
minutes AS (
    SELECT user_id, session_start, session_end, unnest(range(session_start // 60, session_end // 60 + 1)) AS minute
    FROM session_bounds_t WHERE session_end > session_start
),
placed AS (
    SELECT m.user_id, z.timezone, least(session_end, minute * 60 + 60) - greatest(session_start, minute * 60) AS seconds,
           timezone(coalesce(z.timezone, 'UTC'), to_timestamp(minute * 60)) AS clock
    FROM minutes m
    LEFT JOIN registration_data_t r ON r.user_id = m.user_id
    LEFT JOIN country_zones z ON z.country = r.country
),
answer AS (
    SELECT timezone, CAST(isodow(clock) AS INTEGER) AS weekday, CAST(hour(clock) AS INTEGER) AS hour,
           CAST(sum(seconds) AS BIGINT) AS play_seconds, count(DISTINCT user_id) AS players
    FROM placed WHERE seconds > 0 GROUP BY ALL
)
