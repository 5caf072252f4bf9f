dates AS (SELECT date FROM session_data_t UNION SELECT date FROM match_data_t),
daily_totals AS (SELECT date, user_id, total_points_home + total_points_away AS total_points FROM match_data_t),
leaders AS (
    SELECT date, list_sort(list(user_id)) AS users FROM daily_totals d
    WHERE total_points = (SELECT max(total_points) FROM daily_totals x WHERE x.date = d.date) GROUP BY date
),
activity AS (
    SELECT date, count(*) AS active_users, sum(session_count) AS sessions FROM session_data_t WHERE session_count > 0 GROUP BY date
),
answer AS (
    SELECT d.date, CAST(coalesce(a.active_users, 0) AS BIGINT) AS active_users,
           CAST(coalesce(a.sessions, 0) AS BIGINT) AS number_of_sessions,
           CASE WHEN a.active_users > 0 THEN CAST((200 * a.sessions + a.active_users) // (2 * a.active_users) AS DOUBLE) / 100 END
               AS avg_sessions_for_users,
           coalesce(l.users, []) AS user_with_most_points
    FROM dates d LEFT JOIN activity a ON a.date = d.date LEFT JOIN leaders l ON l.date = d.date
)
