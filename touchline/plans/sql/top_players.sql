totals AS (
    SELECT user_id, CAST(sum(total_points_home + total_points_away) AS BIGINT) AS total_points FROM match_data_t GROUP BY user_id
),
answer AS (
    SELECT user_id, total_points FROM totals WHERE total_points = (SELECT max(total_points) FROM totals)
)
