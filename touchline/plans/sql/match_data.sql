answer AS (SELECT * FROM match_data_t)
