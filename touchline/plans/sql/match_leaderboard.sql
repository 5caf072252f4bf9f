totals AS (
    SELECT user_id, CAST(sum(total_points_home + total_points_away) AS BIGINT) AS total_points FROM match_data_t GROUP BY user_id
),
ranked AS (
    SELECT user_id, CAST(rank() OVER (ORDER BY total_points DESC) AS INTEGER) AS rank, total_points FROM totals
),
played AS (
    SELECT user_id, count(*) AS matches FROM (
        SELECT end_event_id, home_user AS user_id FROM match_results_t
        UNION
        SELECT end_event_id, away_user FROM match_results_t
    ) GROUP BY user_id
),
answer AS (
    SELECT r.user_id, r.rank, r.total_points, CAST(coalesce(p.matches, 0) AS BIGINT) AS matches
    FROM ranked r LEFT JOIN played p ON p.user_id = r.user_id WHERE r.rank <= 10
)
