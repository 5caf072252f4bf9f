daily AS (
    SELECT date, user_id, CAST(total_points_home + total_points_away AS BIGINT) AS total_points FROM match_data_t
),
answer AS (
    SELECT d.date, d.user_id, d.total_points FROM daily d
    WHERE d.total_points = (SELECT max(total_points) FROM daily x WHERE x.date = d.date)
)
