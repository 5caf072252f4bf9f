answer AS (SELECT * FROM clean)
