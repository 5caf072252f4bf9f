valid_ranked AS (
    SELECT event_type, row_number() OVER (PARTITION BY event_type, event_id ORDER BY event_timestamp) AS rn FROM valid
),
answer AS (
    SELECT event_type, reason AS outcome, CAST(count(*) AS BIGINT) AS events
    FROM reasoned WHERE reason IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT event_type, CASE WHEN rn = 1 THEN 'clean' ELSE 'duplicate' END, CAST(count(*) AS BIGINT)
    FROM valid_ranked GROUP BY ALL
)
