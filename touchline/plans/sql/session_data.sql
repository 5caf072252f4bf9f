answer AS (SELECT * FROM session_data_t)
