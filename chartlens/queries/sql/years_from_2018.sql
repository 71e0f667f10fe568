SELECT unnest(range(2018, 2022)) AS year
