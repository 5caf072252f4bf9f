answer AS (SELECT * FROM session_bounds_t)
