answer AS (
    SELECT 'registration_data' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM registration_data_t
    UNION ALL SELECT 'session_data', CAST(count(*) AS BIGINT) FROM session_data_t
    UNION ALL SELECT 'match_data', CAST(count(*) AS BIGINT) FROM match_data_t
)
