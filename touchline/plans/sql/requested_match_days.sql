-- uses: requests
answer AS (
    SELECT c.request_id, m.date, m.total_duration, m.total_points_home, m.total_points_away
    FROM checked_requests c JOIN match_data_t m ON m.user_id = c.user_id AND (c.period_date IS NULL OR m.date = c.period_date)
    WHERE c.endpoint = '/api/user-stats' AND c.status = 200
)
