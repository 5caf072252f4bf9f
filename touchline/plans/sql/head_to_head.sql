pairs AS (
    SELECT least(home_user, away_user) AS user_a, greatest(home_user, away_user) AS user_b,
           CASE WHEN result = '1' THEN home_user WHEN result = '2' THEN away_user END AS winner, result, duration
    FROM match_results_t WHERE home_user <> away_user
),
answer AS (
    SELECT user_a, user_b, CAST(count(*) AS BIGINT) AS matches,
           CAST(count(*) FILTER (WHERE winner = user_a) AS BIGINT) AS a_wins,
           CAST(count(*) FILTER (WHERE winner = user_b) AS BIGINT) AS b_wins,
           CAST(count(*) FILTER (WHERE result = 'x') AS BIGINT) AS draws,
           CAST(sum(duration) AS BIGINT) AS total_duration
    FROM pairs GROUP BY user_a, user_b
)
