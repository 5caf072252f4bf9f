-- source: log_and_delivery
-- uses: delivery
-- earlier: log
compared AS (
    SELECT 'registration_data' AS table_name, b.user_id IS NOT NULL AS was, a.user_id IS NOT NULL AS is_now, b IS NOT DISTINCT FROM a AS same
    FROM earlier_registration_data b FULL JOIN registration_data_t a ON b.user_id = a.user_id
    UNION ALL
    SELECT 'session_data', b.user_id IS NOT NULL, a.user_id IS NOT NULL, b IS NOT DISTINCT FROM a
    FROM earlier_session_data b FULL JOIN session_data_t a ON b.user_id = a.user_id AND b.date = a.date
    UNION ALL
    SELECT 'match_data', b.user_id IS NOT NULL, a.user_id IS NOT NULL, b IS NOT DISTINCT FROM a
    FROM earlier_match_data b FULL JOIN match_data_t a ON b.user_id = a.user_id AND b.date = a.date
),
answer AS (
    SELECT table_name,
           count(*) FILTER (WHERE NOT was) AS inserted,
           count(*) FILTER (WHERE was AND is_now AND NOT same) AS updated,
           count(*) FILTER (WHERE NOT is_now) AS deleted,
           count(*) FILTER (WHERE was AND is_now AND same) AS unchanged,
           count(*) FILTER (WHERE is_now) AS row_count
    FROM compared GROUP BY table_name
)
