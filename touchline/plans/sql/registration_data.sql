answer AS (SELECT * FROM registration_data_t)
