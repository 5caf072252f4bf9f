-- uses: requests
answer AS (
    SELECT c.request_id, s.date, s.session_count, s.time_spent_in_game
    FROM checked_requests c JOIN session_data_t s ON s.user_id = c.user_id AND (c.period_date IS NULL OR s.date = c.period_date)
    WHERE c.endpoint = '/api/user-stats' AND c.status = 200
)
