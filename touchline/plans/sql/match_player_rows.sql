answer AS (SELECT * FROM match_player_rows_t)
