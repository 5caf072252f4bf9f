answer AS (
    SELECT country, CAST(count(*) AS BIGINT) AS users FROM registration_data_t r
    WHERE NOT EXISTS (SELECT 1 FROM country_zones z WHERE z.country = r.country)
    GROUP BY country
)
