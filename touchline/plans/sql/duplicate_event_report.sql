whole_rows AS (
    SELECT DISTINCT event_type, event_id, event_timestamp, list_sort(map_entries(event_data)) AS entries FROM valid
),
versions AS (
    SELECT event_type, event_id, count(*) AS n FROM whole_rows GROUP BY ALL
),
typed_ids AS (
    SELECT DISTINCT event_type, event_id FROM valid
),
shared AS (
    SELECT a.event_type, count(*) AS shared_ids FROM typed_ids a
    WHERE EXISTS (SELECT 1 FROM typed_ids b WHERE b.event_id = a.event_id AND b.event_type <> a.event_type)
    GROUP BY ALL
),
per_type AS (
    SELECT event_type, count(*) AS valid_rows, count(DISTINCT event_id) AS distinct_ids FROM valid GROUP BY ALL
),
answer AS (
    SELECT t.event_type,
           CAST(coalesce(p.valid_rows, 0) AS BIGINT) AS valid_rows,
           CAST(coalesce(p.distinct_ids, 0) AS BIGINT) AS distinct_ids,
           CAST(coalesce(p.valid_rows, 0) - coalesce((SELECT count(*) FROM whole_rows w WHERE w.event_type = t.event_type), 0) AS BIGINT) AS exact_repeats,
           CAST(coalesce((SELECT count(*) FROM versions v WHERE v.event_type = t.event_type AND v.n >= 2), 0) AS BIGINT) AS conflicting_ids,
           CAST(coalesce(s.shared_ids, 0) AS BIGINT) AS shared_ids
    FROM (VALUES ('registration'), ('session_ping'), ('match')) t(event_type)
    LEFT JOIN per_type p ON p.event_type = t.event_type
    LEFT JOIN shared s ON s.event_type = t.event_type
)
