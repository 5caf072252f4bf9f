-- uses: requests
answer AS (
    SELECT r.user_id, r.country,
           strftime(r.registration_date_local_timezone, '%Y-%m-%d %H:%M:%S') AS registration_date_local_timezone
    FROM registration_data_t r
    WHERE r.user_id IN (SELECT user_id FROM checked_requests WHERE endpoint = '/api/user-stats' AND status = 200)
)
