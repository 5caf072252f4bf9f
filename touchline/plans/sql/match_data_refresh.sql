-- source: log_and_delivery
-- uses: delivery
answer AS (SELECT * FROM match_data_t)
