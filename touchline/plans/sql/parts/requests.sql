-- The statistics requests with the checks of their arguments.
request_args AS (
    SELECT request_id, endpoint, user_id, requested_at,
           date IS NULL OR date = '' AS absent,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)?')
                 AND strftime(try_strptime(substr(date, 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(date, 1, 10)
                THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day
    FROM stat_requests
),
request_status AS (
    SELECT *,
           CASE WHEN NOT absent AND day IS NULL THEN 400
                WHEN endpoint = '/api/user-stats' AND (user_id IS NULL OR user_id = '') THEN 400
                ELSE 200 END AS status,
           CASE WHEN NOT absent AND day IS NULL THEN 'bad_date'
                WHEN endpoint = '/api/user-stats' AND (user_id IS NULL OR user_id = '') THEN 'no_user' END AS error
    FROM request_args
),
checked_requests AS (
    SELECT request_id, endpoint, CAST(status AS INTEGER) AS status, error,
           CASE WHEN endpoint = '/api/user-stats' THEN user_id END AS user_id,
           CASE WHEN status = 200 AND NOT absent THEN day END AS period_date,
           CASE WHEN status = 200 THEN coalesce(CASE WHEN NOT absent THEN day END, CAST(requested_at AS DATE)) END AS lookback_date
    FROM request_status
)
