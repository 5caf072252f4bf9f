answer AS (SELECT * FROM match_results_t)
