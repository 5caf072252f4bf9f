answer AS (
    SELECT event_type, event_id, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(event_timestamp) AS event_time,
           DATE '1970-01-01' + CAST(floor(event_timestamp / 86400) AS INTEGER) AS event_date
    FROM clean
)
