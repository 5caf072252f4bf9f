-- Events of the JSON Lines delivery in event_lines: lines that are JSON objects, with the
-- envelope fields taken only when they have the right JSON type. Text that is not valid JSON
-- is replaced by NULL before any JSON function sees it.
delivery_text AS (
    SELECT source_file, line_no, line, text, CASE WHEN json_valid(text) THEN text END AS json_text
    FROM (SELECT source_file, line_no, line, regexp_replace(line, '^\s+|\s+$', '', 'g') AS text FROM event_lines)
),
delivery_events AS (
    SELECT
        source_file,
        line_no,
        CASE WHEN json_type(json_text, '$.event_id') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract_string(json_text, '$.event_id') AS BIGINT) END AS event_id,
        CASE WHEN json_type(json_text, '$.event_type') = 'VARCHAR'
             THEN json_extract_string(json_text, '$.event_type') END AS event_type,
        CASE WHEN json_type(json_text, '$.event_timestamp') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract_string(json_text, '$.event_timestamp') AS BIGINT) END AS event_timestamp,
        CASE WHEN json_type(json_text, '$.event_data') = 'OBJECT'
             THEN CAST(json_extract(json_text, '$.event_data') AS MAP(VARCHAR, VARCHAR)) END AS event_data
    FROM delivery_text
    WHERE json_type(json_text) = 'OBJECT'
)
