active AS (SELECT * FROM session_data_t WHERE session_count > 0 AND true),
totals AS (
    SELECT user_id, sum(total_points_home + total_points_away) AS total_points FROM match_data_t WHERE true GROUP BY user_id
),
answer AS (
    SELECT CAST(count(*) AS BIGINT) AS active_users, CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_active_users,
           CAST(coalesce(sum(session_count), 0) AS BIGINT) AS number_of_sessions,
           CASE WHEN count(*) > 0 THEN CAST((200 * sum(session_count) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END
               AS avg_sessions_for_users,
           (SELECT coalesce(list_sort(list(user_id)), []) FROM totals WHERE total_points = (SELECT max(total_points) FROM totals))
               AS user_with_most_points
    FROM active
)
