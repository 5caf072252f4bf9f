answer AS (
    SELECT match_id, CAST(count(*) AS BIGINT) AS results,
           CAST(count(*) FILTER (WHERE home_goals IS NULL OR away_goals IS NULL) AS BIGINT) AS goalless_results,
           CAST(sum(duration) AS BIGINT) AS total_duration
    FROM match_results_t GROUP BY match_id HAVING count(*) >= 2
)
