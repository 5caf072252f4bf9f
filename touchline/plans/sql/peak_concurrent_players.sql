moments AS (
    -- The number online only rises when a session starts or a date begins.
    SELECT DISTINCT second FROM (
        SELECT session_start AS second FROM session_bounds_t
        UNION ALL
        SELECT unnest(range(CAST(floor(session_start / 86400) AS BIGINT) + 1, CAST(floor(session_end / 86400) AS BIGINT) + 1)) * 86400 FROM session_bounds_t
    )
),
online AS (
    SELECT m.second, count(DISTINCT s.user_id) AS players
    FROM moments m JOIN session_bounds_t s ON m.second BETWEEN s.session_start AND s.session_end
    GROUP BY m.second
),
answer AS (
    SELECT date, players AS peak_players, TIMESTAMP '1970-01-01' + to_seconds(second) AS peak_time
    FROM (
        SELECT *, DATE '1970-01-01' + CAST(floor(second / 86400) AS INTEGER) AS date,
               row_number() OVER (PARTITION BY floor(second / 86400) ORDER BY players DESC, second) AS rn
        FROM online
    ) WHERE rn = 1
)
