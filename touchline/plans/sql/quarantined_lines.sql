-- uses: delivery
answer AS (
    SELECT source_file, line_no, line FROM delivery_text
    WHERE text <> '' AND coalesce(json_type(json_text), '') <> 'OBJECT'
)
