answer AS (
    SELECT user_id, CAST(sum(total_points_home) AS BIGINT) AS total_points_won_home,
           CAST(sum(total_points_away) AS BIGINT) AS total_points_won_away, CAST(sum(total_duration) AS BIGINT) AS time_in_match
    FROM match_data_t GROUP BY user_id
)
