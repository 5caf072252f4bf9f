answer AS (
    SELECT user_id, CAST(count(*) AS BIGINT) AS registrations,
           list_sort(list_distinct(list(country))) AS countries, list_sort(list_distinct(list(device))) AS devices
    FROM registrations_t GROUP BY user_id
    HAVING count(DISTINCT country) > 1 OR count(DISTINCT device) > 1
)
