SELECT unnest(range(2017, 2022)) AS year
