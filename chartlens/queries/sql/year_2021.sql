SELECT 2021 AS year
